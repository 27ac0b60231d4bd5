"""Parse responses from a paginated feature service and check each download for completeness.

A download, or pull, is traversed from offset 0, advancing by each page's size. Its status is `complete`
at the first partial page, `error` at a failed response, and `incomplete` at an offset with no response.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.operators.skew import HotKeys, latest_per_key
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.json_text import MEMBERS_TYPE, members_as_record, with_json_object

_BODY_SCHEMA = "struct<error string, features array<string>>"
_PAGE_KEY_COLUMNS = ["pull_id", "result_offset"]


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page's `body` into `features`, a feature count (`records`) and a `status`.

    `status` is the status the pull would have if it ended at that page.
    """
    return with_json_object(pages_df, "response", "body", _BODY_SCHEMA).selectExpr(
        *(name for name in pages_df.columns if name != "body"),
        "response.features",
        "coalesce(array_size(response.features), 0) AS records",
        """CASE WHEN page_size < 1 OR response IS NULL OR response.error IS NOT NULL THEN 'error'
                WHEN records < page_size THEN 'complete'
                ELSE 'incomplete' END AS status""",
    )


def summarize_pages(pages_df: DataFrame) -> DataFrame:
    """Return the output of `parse_pages` without the `features` column."""
    return parse_pages(pages_df).drop("features")


def pages_read(summaries_df: DataFrame) -> DataFrame:
    """Return the latest response for each offset reachable from offset 0."""
    latest_df = latest_per_key(
        summaries_df.drop("county"), _PAGE_KEY_COLUMNS, ["fetched_at", "page_id"]
    ).selectExpr(
        "pull_id",
        "bigint(result_offset) AS result_offset",
        "CASE WHEN status = 'incomplete' THEN bigint(result_offset) + page_size END AS next_offset",
        "page_id",
        "records",
        "status",
    )
    hot_keys = HotKeys.find(summaries_df, ["pull_id"])
    traversed_df = _traverse_pages_in_array(latest_df.filter(~hot_keys.is_hot()))
    return (
        traversed_df.unionByName(
            _traverse_pages_by_pointer_jumping(latest_df.filter(hot_keys.is_hot()))
        )
        if hot_keys
        else traversed_df
    )


def _traverse_pages_in_array(pages_df: DataFrame) -> DataFrame:
    """Find reachable pages by scanning a sorted array per pull. Each pull must fit in a single task."""
    page_struct = F.struct(
        "result_offset", "next_offset", "page_id", "records", "status"
    )
    pulls_df = pages_df.groupBy("pull_id").agg(
        F.sort_array(F.collect_list(page_struct)).alias("pages")
    )
    # Accumulate only the few skipped pages to keep the traversal linear.
    traversal_expr = """aggregate(
        pages,
        named_struct('wanted', 0L, 'last', -1L, 'strays', CAST(array() AS array<bigint>)),
        (walk, page) -> CASE
            WHEN page.result_offset = walk.wanted THEN
                named_struct('wanted', page.next_offset, 'last', page.result_offset, 'strays', walk.strays)
            WHEN page.result_offset < walk.wanted THEN
                named_struct('wanted', walk.wanted, 'last', walk.last,
                             'strays', array_append(walk.strays, page.page_id))
            ELSE walk END)"""
    is_reachable = "page.result_offset <= walk.last AND NOT array_contains(walk.strays, page.page_id)"
    return pulls_df.selectExpr("*", f"{traversal_expr} AS walk").selectExpr(
        "pull_id", f"inline(filter(pages, page -> {is_reachable}))"
    )


def _traverse_pages_by_pointer_jumping(pages_df: DataFrame) -> DataFrame:
    """Find reachable pages in pulls of any length with self-joins, doubling the jump distance each iteration."""
    pages_df = reliable_checkpoint(pages_df)
    reached_df = pages_df.filter("result_offset = 0").select(*_PAGE_KEY_COLUMNS)
    jumps_df = pages_df.filter("next_offset IS NOT NULL").select(
        *_PAGE_KEY_COLUMNS, "next_offset"
    )
    while True:
        frontier_df = reliable_checkpoint(
            jumps_df.join(reached_df, _PAGE_KEY_COLUMNS).selectExpr(
                "pull_id", "next_offset AS result_offset"
            )
        )
        if frontier_df.isEmpty():
            return pages_df.join(reached_df, _PAGE_KEY_COLUMNS)
        reached_df = reached_df.union(frontier_df)
        next_jumps_df = jumps_df.selectExpr(
            "pull_id", "result_offset AS via", "next_offset"
        )
        jumps_df = reliable_checkpoint(
            jumps_df.withColumnRenamed("next_offset", "via")
            .join(next_jumps_df, ["pull_id", "via"])
            .drop("via")
        )


def audit_pulls(summaries_df: DataFrame, read_pages_df: DataFrame) -> DataFrame:
    """Return one row per pull with its final status, counts of pages read and ignored, and record count."""
    request_stats_df = summaries_df.groupBy("pull_id").agg(
        F.expr("min(county) AS county"), F.expr("count(*) AS pages")
    )
    read_stats_df = read_pages_df.groupBy("pull_id").agg(
        F.expr("max_by(status, result_offset) AS ending"),
        F.expr("count(*) AS followed"),
        F.expr("sum(records) AS records"),
    )
    return request_stats_df.join(read_stats_df, "pull_id", "left").selectExpr(
        "pull_id",
        "county",
        "coalesce(ending, 'incomplete') AS status",
        "coalesce(followed, 0) AS pages_read",
        "pages - coalesce(followed, 0) AS pages_ignored",
        "if(ending <=> 'complete', records, 0) AS record_count",
    )


def explode_features(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the output of `parse_pages` into one record per feature, retaining the page's `keep_cols`."""
    attributes_expr = (
        f"from_json(feature, 'attributes {MEMBERS_TYPE}').attributes AS attributes"
    )
    features_df = parsed_df.selectExpr(*keep_cols, "explode(features) AS feature")
    return features_df.selectExpr(*keep_cols, attributes_expr).selectExpr(
        *keep_cols, *members_as_record("attributes")
    )
