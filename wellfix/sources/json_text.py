"""Strict parsing of JSON objects from a string column, with no limit on depth or length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.operators.shaping import with_pushdown_barrier

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}
MEMBERS_TYPE = "map<string, string>"

# Matches a string literal, a bracket or separator, or the text between those tokens.
JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^"\[\]{},:]++'


def wrap_with_checksum(json_expr: str) -> Column:
    """Wrap the JSON text in an envelope that ends with a checksum of that text.

    Spark's parsers stop after the first value and return partial results for malformed input. The
    envelope's `end` field is only populated if the parser consumed the entire text.
    """
    return F.expr(
        f"""concat('{{"values":[', {json_expr}, '],"end":', xxhash64({json_expr}), '}}')"""
    )


def _parse_wrapped(json_expr: str, schema: str) -> Column:
    return F.from_json(
        wrap_with_checksum(json_expr),
        f"values array<{schema}>, end bigint",
        _STRICT_PARSER_OPTIONS,
    )


def _is_fully_parsed(parsed: Column, json_expr: str) -> Column:
    starts_with_brace = F.expr(json_expr).rlike(r"\A[ \t\r\n]*+\{")
    return (
        (parsed["end"] == F.xxhash64(F.expr(json_expr)))
        & (F.size(parsed["values"]) == 1)
        & starts_with_brace
    )


def is_json_object(json_expr: str) -> Column:
    """Return whether the text is a single well-formed JSON object. The result is never null."""
    return F.exists(
        F.array(_parse_wrapped(json_expr, "struct<>")),
        lambda parsed: _is_fully_parsed(parsed, json_expr),
    ).eqNullSafe(True)


def with_json_object(
    df: DataFrame, output_col: str, json_expr: str, schema: str = MEMBERS_TYPE
) -> DataFrame:
    """Parse `json_expr` into `output_col` using a map or struct `schema`; null unless it is one well-formed object.

    The result is also null if a value read as a string is nested more than 1,000 levels deep.
    """
    parsed_df = with_pushdown_barrier(
        df.withColumn("_json", _parse_wrapped(json_expr, schema)), "_json"
    )
    return parsed_df.withColumn(
        output_col,
        F.when(_is_fully_parsed(F.col("_json"), json_expr), F.expr("_json.values[0]")),
    ).drop("_json")


def members_as_record(map_expr: str) -> list[str]:
    """Return SQL for a map's `names` and `values` arrays, reversed so duplicate keys resolve to the last value."""
    return [
        f"reverse(map_keys({map_expr})) AS names",
        f"reverse(map_values({map_expr})) AS values",
    ]


def _split_top_level_members(json_expr: str) -> Column:
    """Like `members_as_record`, but split on top-level delimiters, for a valid object too deep for Spark to copy."""
    delimiter_positions = f"""aggregate(
        regexp_extract_all({json_expr}, r'{JSON_TOKEN_PATTERN}', 0),
        named_struct('depth', 0, 'read', 0, 'cuts', CAST(array() AS array<int>)),
        (so_far, token) -> named_struct(
            'depth', so_far.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
            'read', so_far.read + length(token),
            'cuts', if(if(so_far.depth = 0, token = '{{', so_far.depth = 1 AND token IN (':', ',', '}}')),
                       array_append(so_far.cuts, so_far.read + 1), so_far.cuts))).cuts"""
    segment = (
        f"btrim(substring({json_expr}, cuts[i] + 1, cut - cuts[i] - 1), ' \\t\\r\\n')"
    )
    segments = f"transform(array({delimiter_positions}), cuts -> transform(slice(cuts, 2, size(cuts)), (cut, i) -> {segment}))[0]"
    decoded = """if(startswith(it, '"'), from_json(concat('[', it, ']'), 'array<string>')[0], nullif(it, 'null'))"""
    record_struct = "struct(filter(own, (it, i) -> i % 2 = 1) AS names, filter(own, (it, i) -> i % 2 = 0) AS values)"
    return F.expr(
        f"transform(array(reverse(transform({segments}, it -> {decoded}))), own -> {record_struct})[0]"
    )


def parse_feed_records(lines: DataFrame) -> DataFrame:
    """Parse each feed line's members into `names` and `values` arrays, which are null for malformed lines."""
    record_from_map = F.struct(*map(F.expr, members_as_record("members")))
    record = F.when(F.expr("members IS NOT NULL"), record_from_map)
    record = record.when(
        is_json_object("json_text"), _split_top_level_members("json_text")
    )
    return with_json_object(lines, "members", "json_text").select(
        *lines.columns, F.inline(F.array(record))
    )
