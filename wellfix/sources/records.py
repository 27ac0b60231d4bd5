"""Pivot records with varying field names into a single table schema.

Each record is a row with two parallel arrays, `names` and `values`. This format represents both JSON
objects and rows from CSV files with different headers.
"""

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.functions.text import quoted

# Up to this many columns, one array lookup per column is faster than sorting each record's fields.
_NARROW_TABLE_MAX_COLUMNS = 64


def collect_field_names(
    records_df: DataFrame, order_by: Sequence[str] = ()
) -> list[str]:
    """Collect the distinct field names in order of first occurrence, by `order_by` and then array position."""
    # Spark uses hash aggregation for the min of a number, but the min of a struct sorts every field of every record.
    sort_key = F.struct(*order_by, "position") if order_by else F.col("position")
    first_seen_df = (
        records_df.selectExpr(*order_by, "posexplode(names) AS (position, name)")
        .groupBy("name")
        .agg(F.min(sort_key).alias("first_seen"))
    )
    return [
        row.name
        for row in first_seen_df.orderBy("first_seen", "name").select("name").collect()
    ]


def _add_hash_suffix(name: str) -> str:
    return f"{name}~{zlib.crc32(name.encode()):08x}"


def resolve_column_names(
    names: Iterable[str],
    reserved_cols: Sequence[str],
    existing_cols: Sequence[str] = (),
) -> dict[str, str]:
    """Map each field name to a column name, given a table's reserved and existing columns.

    A field keeps its name unless it collides with another column under Spark's case-insensitive
    resolution. In that case it gets a hash suffix, which `field_name` strips.
    """
    column_mapping = {field_name(column): column for column in existing_cols}
    used_names = {
        "",
        "_batch",
        *(column.lower() for column in [*reserved_cols, *existing_cols]),
    }
    for name in names:
        if name not in column_mapping:
            column_mapping[name] = (
                _add_hash_suffix(name) if name.lower() in used_names else name
            )
            used_names.add(column_mapping[name].lower())
    return column_mapping


def field_name(column: str) -> str:
    """Return the source field name for a stored column, stripping any hash suffix."""
    name = re.sub(r"~[0-9a-f]{8}\Z", "", column)
    return name if column == _add_hash_suffix(name) else column


def get_field_value(name: str) -> Column:
    """Return the record's first value for a field name, or null if it is missing or empty."""
    position = F.array_position("names", name).cast("int")
    return F.nullif(F.get("values", position - 1), F.lit(""))


def pivot_fields_to_columns(
    records_df: DataFrame, column_mapping: dict[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Select `keep_cols` and one string column per field.

    `column_mapping` comes from `resolve_column_names` and must cover every field in the records.
    """
    if len(column_mapping) <= _NARROW_TABLE_MAX_COLUMNS:
        return records_df.select(
            *keep_cols,
            *(
                get_field_value(name).alias(column)
                for name, column in column_mapping.items()
            ),
        )

    # Add a null placeholder per column that sorts after the record's own fields, then keep the first entry per name.
    sorted_names = sorted(column_mapping)
    fields_expr = "transform(names, (name, place) -> struct(name, place, nullif(get(values, place), '') AS value))"
    placeholders_expr = "transform(wanted, name -> struct(name, size(names) AS place, string(NULL) AS value))"
    first_values_expr = "filter(fields, (field, i) -> i = 0 OR fields[i - 1].name != field.name).value AS values"
    aligned_df = (
        records_df.select(
            *keep_cols, F.expr("coalesce(names, array()) AS names"), "values"
        )
        .withColumn(
            "wanted", F.from_json(F.lit(json.dumps(sorted_names)), "array<string>")
        )
        .selectExpr(
            *keep_cols,
            f"sort_array(concat({fields_expr}, {placeholders_expr})) AS fields",
        )
        .selectExpr(*keep_cols, first_values_expr)
    )
    index_by_name = {name: i for i, name in enumerate(sorted_names)}
    return aligned_df.selectExpr(
        *keep_cols,
        *(
            f"values[{index_by_name[name]}] AS {quoted(column)}"
            for name, column in column_mapping.items()
        ),
    )


def replace_spaces_in_names(names: Sequence[str]) -> dict[str, str]:
    """Map each name to one with spaces replaced by underscores. Raise `ValueError` if the results collide."""
    renamed = {name: name.replace(" ", "_") for name in names}
    name_counts = Counter(renamed.values())
    collisions = [name for name in names if name_counts[renamed[name]] > 1]
    if collisions:
        raise ValueError(f"These headers would get the same column name: {collisions}")
    return renamed


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `ordinal`, `filled_rows`, `null_rows` and `total_chars` for each string column in a single pass."""
    lengths_expr = f"CAST(array({', '.join(f'length({quoted(column)})' for column in columns)}) AS array<int>)"
    lengths_df = df.selectExpr(
        f"posexplode({lengths_expr}) AS (position, chars)", "true AS is_stored"
    )
    placeholders_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "false"
    )
    return (
        lengths_df.union(placeholders_df)
        .groupBy(F.expr("position + 1 AS ordinal"))
        .agg(
            F.expr("count(chars) AS filled_rows"),
            F.expr("count_if(is_stored AND chars IS NULL) AS null_rows"),
            F.expr("coalesce(sum(chars), 0) AS total_chars"),
        )
    )
