"""Profile the member paths and value types in JSON lines with an unknown schema."""

import json
import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.operators.shaping import with_pushdown_barrier, union_all
from wellfix.scratch import staged
from wellfix.session import temporary_settings
from wellfix.sources.json_text import (
    JSON_TOKEN_PATTERN,
    is_json_object,
    wrap_with_checksum,
)

_ALLOW_DUPLICATE_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Spark builds and reads variants recursively, so lines with more opening brackets use the iterative parser.
_MAX_SHALLOW_BRACKETS = 100

_JSON_TYPE_SQL = """CASE left(schema_of_variant(value), 3)
    WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' WHEN 'STR' THEN 'string'
    WHEN 'BOO' THEN 'boolean' WHEN 'VOI' THEN 'null' ELSE 'number' END"""


def profile_json_members(lines: DataFrame) -> DataFrame:
    """Return the `line_count` and `first_seen` time for each `feed`, `member_path` and `json_type`.

    `lines` must have `feed`, `line_id` (unique per feed), `seen_at` and `json_text`. Objects are flattened
    level by level; arrays are not. Duplicate keys resolve to the last value, and malformed lines are skipped.
    """
    bracket_count = F.expr(
        "octet_length(json_text) - octet_length(replace(replace(json_text, '{'), '['))"
    )
    parsed = F.when(
        bracket_count <= _MAX_SHALLOW_BRACKETS,
        F.try_parse_json(wrap_with_checksum("json_text")),
    )
    is_fully_parsed = r"""try_variant_get(parsed, '$.end', 'bigint') = xxhash64(json_text)
        AND try_variant_get(parsed, '$.values[1]') IS NULL AND json_text RLIKE r'\A[ \t\r\n]*+\{'"""
    # A line can only produce duplicate paths if a key contains a dot, so only such lines need their `line_id`.
    may_repeat_path = r"""contains(json_text, '\\u') OR json_text RLIKE r'[.](?:[^".\\]++|\\.)*+"\s*+:'"""
    with temporary_settings(lines.sparkSession, _ALLOW_DUPLICATE_KEYS):
        root_df = staged(
            with_pushdown_barrier(lines.withColumn("parsed", parsed), "parsed")
            .withColumn(
                "object",
                F.expr(
                    f"CASE WHEN {is_fully_parsed} THEN variant_get(parsed, '$.values[0]') END"
                ),
            )
            .withColumn(
                "deep_text",
                F.when(
                    F.expr("object IS NULL") & is_json_object("json_text"),
                    F.col("json_text"),
                ),
            )
            .selectExpr(
                "feed",
                f"if({may_repeat_path}, line_id, NULL) AS line_id",
                "seen_at",
                "object",
                "deep_text",
            )
        )

    origin_cols = ["feed", "line_id", "seen_at"]
    member_dfs = []
    objects = root_df.selectExpr(*origin_cols, "'' AS prefix", "object")
    while not member_dfs or not objects.isEmpty():
        members = objects.lateralJoin(
            lines.sparkSession.tvf.variant_explode(F.col("object").outer())
        )
        members = members.selectExpr(
            *origin_cols,
            "prefix || key AS member_path",
            f"{_JSON_TYPE_SQL} AS json_type",
            "value",
        )
        member_dfs.append(members.drop("value"))
        nested_objects = members.filter("json_type = 'object'")
        objects = staged(
            nested_objects.selectExpr(
                *origin_cols, "member_path || '.' AS prefix", "value AS object"
            )
        )
    deep_lines = root_df.filter("deep_text IS NOT NULL")
    if not deep_lines.isEmpty():
        member_dfs.append(
            deep_lines.select(
                *origin_cols, F.inline(_make_iterative_member_extractor()("deep_text"))
            )
        )

    group_cols = ["feed", "member_path", "json_type"]
    by_line = (
        union_all(member_dfs)
        .groupBy(*group_cols, "line_id")
        .agg(F.expr("count(*) AS lines"), F.min("seen_at").alias("at"))
    )
    line_count = F.expr("sum(if(line_id IS NULL, lines, 1)) AS line_count")
    return by_line.groupBy(*group_cols).agg(line_count, F.min("at").alias("first_seen"))


def _make_iterative_member_extractor() -> Callable[[str], Column]:
    """Build a UDF, pickled by value, that returns the distinct paths and types in a valid object of any depth."""
    token_types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    pattern = JSON_TOKEN_PATTERN

    def build_type_tree(text: str) -> dict:
        """Map each member name to its JSON type and, for an object, its subtree."""
        tokens = [
            token.strip() for token in re.findall(pattern, text) if not token.isspace()
        ]
        stack = [root := {}]
        for name, separator, token in zip([None, *tokens], tokens, tokens[1:]):
            children = {}
            if separator == ":":
                stack[-1][json.loads(name)] = (
                    token_types.get(token[0], "number"),
                    children,
                )
            if token in ("{", "["):
                stack.append(children)
            elif token in ("}", "]"):
                stack.pop()
        return root

    def iter_paths(text: str) -> Iterator[tuple[str, str]]:
        stack = [("", build_type_tree(text))]
        while stack:
            prefix, members = stack.pop()
            for name, (json_type, children) in members.items():
                path = prefix + name.encode(errors="replace").decode()
                stack.append((f"{path}.", children))
                yield path, json_type

    return_type = "array<struct<member_path string, json_type string>>"
    return F.udf(lambda text: list(set(iter_paths(text))), return_type, useArrow=True)
