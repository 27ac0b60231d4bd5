"""Jobs over vendor revisions: incremental table updates and point-in-time analysis."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellfix.functions.geodesy import is_within_distance
from wellfix.operators.compare import (
    DISPUTE_THRESHOLD_M,
    chosen_records,
    compare_vendor_points,
    point_columns,
    max_vendor_distance,
    with_flat_points,
    with_vendor_distances,
)
from wellfix.operators.geometry import with_distances
from wellfix.operators.quantiles import exact_percentiles
from wellfix.operators.revisions import (
    LOCATION_COLUMNS,
    RECORD_KEY,
    VERSION_COLUMNS,
    deduplicate_revisions,
    latest_version_aggregates,
    filter_compared_vendors,
    vendor_version_struct,
    with_version_points,
    with_point,
)
from wellfix.operators.timeline import RunningAggregate, Timeline
from wellfix.plans.inputs import read_check_points, read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.session import run_concurrently
from wellfix.sources.dataset import read_table
from wellfix.sources.replay import DEFAULT_WAVES, split_into_arrival_waves, unconsumed
from wellfix.sources.tables import KeyedTable
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import VENDORS, get_vendor_pairs

_RECORD_COLUMNS = [
    *RECORD_KEY,
    "geom",
    "well_name",
    "well_status",
    "is_deleted",
    *VERSION_COLUMNS,
]


def current_records(warehouse: Warehouse, data_dir: str) -> KeyedTable:
    """Return the table of current records per vendor and well, seeding it from the header tables if it is new.

    Deletes are kept as tombstones (`is_deleted`) so that a late-arriving older revision cannot restore the record.
    """
    table = warehouse.keyed_table("silver", "current_records", RECORD_KEY)
    if not table.exists():
        initial_df = chosen_records(
            read_silver(warehouse.spark, data_dir), "well_name", "well_status"
        )
        revision_defaults = [
            "false AS is_deleted",
            "CAST(NULL AS timestamp_ntz) AS revised_at",
            "bigint(NULL) AS revision_id",
        ]
        table.replace(initial_df.selectExpr("*", *revision_defaults))
    return table


def merge_batch(
    warehouse: Warehouse, records_table: KeyedTable, revisions_df: DataFrame
) -> None:
    """Merge revisions into the current records, and quarantine those without a UWI, deduplicated by revision ID."""
    quarantine_table = warehouse.keyed_table(
        "quarantine", "keyless_revisions", ["revision_id"]
    )
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_table.merge(
            revisions_df.filter("uwi_10 IS NULL"), ["revised_at"]
        ),
        lambda: records_table.merge(
            with_point(revisions_df.filter("uwi_10 IS NOT NULL")).select(
                *_RECORD_COLUMNS
            ),
            VERSION_COLUMNS,
        ),
    )


def _iter_new_batches(
    warehouse: Warehouse, job_name: str, data_dir: str, waves: int
) -> Iterator[DataFrame]:
    """Yield batches of a job's unprocessed revisions in arrival order. Progress is committed after the last batch."""
    feed_df = read_table(warehouse.spark, data_dir, "header_revisions")
    with unconsumed(
        warehouse, job_name, feed_df, "received_at", "revision_id"
    ) as revisions_df:
        if revisions_df is not None:
            yield from split_into_arrival_waves(revisions_df, "received_at", waves)


def merge_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Merge revisions received since the last run into the current records, batched in arrival order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    records_table = current_records(warehouse, data_dir)
    for batch_df in _iter_new_batches(warehouse, "current_records", data_dir, waves):
        merge_batch(warehouse, records_table, batch_df)
    active_df = records_table.read().filter("NOT is_deleted")
    return active_df.select(
        *RECORD_KEY, "revision_id", "geom.lon", "geom.lat", "well_name", "well_status"
    )


def _compare_records(records_df: DataFrame) -> DataFrame:
    point_aggs = (
        F.expr(f"max(CASE WHEN vendor = '{v.code}' THEN geom END) AS {v.name}")
        for v in VENDORS
    )
    return compare_vendor_points(records_df.groupBy("uwi_10").agg(*point_aggs))


def incremental_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = 1,
) -> DataFrame:
    """Refresh the gold comparison table, recomputing only wells with new revisions and writing only changed rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    records_table = current_records(warehouse, data_dir)
    gold_table = warehouse.keyed_table("gold", "current_locations", ["uwi_10"])
    if not gold_table.exists():
        gold_table.replace(
            _compare_records(records_table.read()).withColumn("revised", F.lit(False))
        )

    for batch_df in _iter_new_batches(warehouse, "current_locations", data_dir, waves):
        merge_batch(warehouse, records_table, batch_df)
        affected_keys_df = reliable_checkpoint(
            filter_compared_vendors(batch_df).select("uwi_10").distinct()
        )
        recomputed_df = _compare_records(
            records_table.lookup(affected_keys_df, "geom")
        ).withColumn("revised", F.lit(True))
        state_sql = (
            f"IF(revised IS NULL, NULL, struct({', '.join(point_columns())}, revised))"
        )
        existing_df = gold_table.lookup(
            affected_keys_df, *point_columns(), "revised"
        ).selectExpr("uwi_10", f"{state_sql} AS held")
        changed_df = recomputed_df.join(existing_df, "uwi_10", "full").filter(
            f"NOT (held <=> {state_sql})"
        )
        gold_table.apply(changed_df.drop("held"), deleted=F.col("revised").isNull())
    return with_flat_points(gold_table.read())


def location_history(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 location history for each vendor and well, with one row per validity period."""
    revisions_df = read_table(spark, data_dir, "header_revisions").filter(
        "uwi_10 IS NOT NULL"
    )
    timeline = Timeline(revisions_df, RECORD_KEY, VERSION_COLUMNS)
    location_sql = f"struct({', '.join(LOCATION_COLUMNS)})"
    numbered_df = timeline.scan(
        deduplicate_revisions(revisions_df),
        previous=RunningAggregate("nearest", location_sql, "before"),
        position=RunningAggregate("sum", "1L", "through"),
        total=RunningAggregate("sum", "1L", "all"),
    )
    changes_df = numbered_df.filter(f"NOT (previous <=> {location_sql})")
    periods_df = timeline.scan(
        changes_df,
        ending=RunningAggregate("nearest", "struct(revised_at, position)", "after"),
    )
    history_df = with_point(periods_df.filter("NOT is_deleted")).selectExpr(
        "revision_id",
        *RECORD_KEY,
        "geom.lon",
        "geom.lat",
        "revised_at AS valid_from",
        "ending.revised_at AS valid_to",
        "coalesce(ending.position, total + 1) - position AS revisions",
    )
    return (
        (warehouse or Warehouse.scratch(spark))
        .table("gold", "location_history")
        .replace(history_df)
    )


def discrepancy_episodes(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DISPUTE_THRESHOLD_M
) -> DataFrame:
    """Return each well's dispute episodes, with start and end times, peak distance and the vendor that closed them."""
    revisions_df = filter_compared_vendors(
        read_table(spark, data_dir, "header_revisions")
    )
    timeline = Timeline(revisions_df, ["uwi_10"], VERSION_COLUMNS)
    version_aggs = {
        f"{v.name}_version": RunningAggregate(
            "nearest", vendor_version_struct(v), "through"
        )
        for v in VENDORS
    }
    states_df = with_vendor_distances(
        with_version_points(
            timeline.scan(
                with_point(deduplicate_revisions(revisions_df)), **version_aggs
            )
        )
    )
    flagged_df = states_df.withColumns(
        {
            "spread_m": max_vendor_distance(),
            "disputed": (max_vendor_distance() > threshold_m).eqNullSafe(True),
        }
    )

    # Disputed revisions belong to the same episode if they share the same next undisputed (closing) revision.
    closing_agg = RunningAggregate(
        "nearest",
        "CASE WHEN NOT disputed THEN struct(revision_id, revised_at, vendor) END",
        "after",
    )
    disputed_df = timeline.scan(flagged_df, closing=closing_agg).filter("disputed")
    episodes_df = disputed_df.groupBy("uwi_10", "closing").agg(
        F.min(F.struct(*VERSION_COLUMNS)).alias("opening"),
        F.max("spread_m").alias("peak_m"),
    )
    return episodes_df.selectExpr(
        "opening.revision_id AS opened_revision_id",
        "uwi_10",
        "opening.revised_at AS opened_at",
        "closing.revised_at AS closed_at",
        "closing.vendor AS closed_by",
        "peak_m",
    )


def monthly_discrepancy_trend(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DISPUTE_THRESHOLD_M
) -> DataFrame:
    """Count comparable and disputed wells at each month end, and the disputes opened and closed that month.

    Each well is evaluated only in months when it was revised, and the totals are running sums of the deltas.
    Every window partition has at most one row per month.
    """
    revisions_df = with_point(
        filter_compared_vendors(read_table(spark, data_dir, "header_revisions"))
    )
    monthly_df = revisions_df.groupBy(
        "uwi_10", F.expr("trunc(date(revised_at), 'month') AS month")
    ).agg(*latest_version_aggregates())
    well_window = Window.partitionBy("uwi_10").orderBy("month")
    forward_filled_columns = {
        name: F.last(name, ignorenulls=True).over(well_window)
        for name in monthly_df.columns[2:]
    }
    point_count_sql = " + ".join(f"int({v.name} IS NOT NULL)" for v in VENDORS)
    all_within_threshold = F.least(
        *(
            is_within_distance(a.name, b.name, threshold_m)
            for a, b in get_vendor_pairs().values()
        )
    )
    states_df = with_version_points(
        monthly_df.withColumns(forward_filled_columns)
    ).select(
        "uwi_10",
        "month",
        F.expr(f"int({point_count_sql} >= 2) AS compared"),
        all_within_threshold.eqNullSafe(False).cast("int").alias("disputed"),
    )
    deltas_df = states_df.withColumns(
        {
            n: F.col(n) - F.lag(n, default=0).over(well_window)
            for n in ("compared", "disputed")
        }
    )
    monthly_deltas_df = deltas_df.groupBy("month").agg(
        F.expr("sum(compared) AS more_compared"),
        F.expr("count_if(disputed = 1) AS begun"),
        F.expr("count_if(disputed = -1) AS ended"),
    )
    running_totals_df = monthly_deltas_df.selectExpr(
        "*",
        "sum(more_compared) OVER (ORDER BY month) AS compared",
        "sum(begun - ended) OVER (ORDER BY month) AS disputed",
        "coalesce(add_months(lead(month) OVER (ORDER BY month), -1), month) AS unchanged_until",
    )
    calendar_df = running_totals_df.withColumn(
        "month_start",
        F.expr("explode(sequence(month, unchanged_until, INTERVAL 1 MONTH))"),
    )
    return calendar_df.selectExpr(
        "month_start",
        "compared",
        "disputed",
        "if(month_start = month, begun, 0) AS newly_disputed",
        "if(month_start = month, ended, 0) AS no_longer_disputed",
    )


def checks_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field check with each vendor's latest revision made and received as of the check time.

    The as-of join sorts checks and revisions into one timeline per well, so each check matches at most
    one revision per vendor.
    """
    revisions_df = filter_compared_vendors(
        read_table(spark, data_dir, "header_revisions")
    )
    checks_df = read_check_points(spark, data_dir).filter("uwi_10 IS NOT NULL")
    revision_exprs = [
        "greatest(revised_at, received_at) AS known_at",
        "false AS is_check",
        "revision_id AS id",
    ]
    check_exprs = [
        "uwi_10",
        "checked_at AS known_at",
        "true AS is_check",
        "check_id AS id",
    ]

    event_keys_df = revisions_df.selectExpr("uwi_10", *revision_exprs).union(
        read_table(spark, data_dir, "field_checks").selectExpr(*check_exprs)
    )
    events_df = with_point(
        deduplicate_revisions(revisions_df, "received_at")
    ).selectExpr("*", *revision_exprs)
    events_df = events_df.unionByName(
        checks_df.selectExpr(*check_exprs, "geom"), allowMissingColumns=True
    )
    version_aggs = {
        v.name: RunningAggregate("max", vendor_version_struct(v), "through")
        for v in VENDORS
    }
    as_of_df = (
        Timeline(event_keys_df, ["uwi_10"], ["known_at", "is_check", "id"])
        .scan(events_df, **version_aggs)
        .filter("is_check")
    )

    vendor_structs_sql = ", ".join(
        f"named_struct('vendor', '{v.code}', 'held', {v.name})" for v in VENDORS
    )
    unpivoted_df = as_of_df.selectExpr(
        "id AS check_id", "geom", f"inline(array({vendor_structs_sql}))"
    )
    errors_df = with_distances(unpivoted_df, error_m=("geom", "held.geom"))
    return errors_df.select(
        "check_id", "vendor", "held.revision_id", "held.is_deleted", "error_m"
    )


def vendor_copy_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each vendor publishes the exact coordinates another published first, with the median lag in days."""
    revisions_df = with_point(
        read_table(spark, data_dir, "header_revisions").filter("uwi_10 IS NOT NULL")
    )
    location_key = ["uwi_10", "latitude", "longitude", "srid"]
    grouped_revisions = revisions_df.filter("status = 'ok' AND NOT is_deleted").groupBy(
        *location_key, "vendor"
    )
    first_published_df = reliable_checkpoint(
        grouped_revisions.agg(F.min("revised_at").alias("first_at"))
    )

    # Each location key now has one row per vendor, so repeated revisions cannot fan out the self-join.
    leaders_df = first_published_df.selectExpr(
        *location_key, "vendor AS leader", "first_at AS led_at"
    )
    followers_df = first_published_df.join(leaders_df, location_key).filter(
        "first_at > led_at"
    )
    lag_days_sql = (
        "double(CAST(first_at - led_at AS decimal(20, 6))) / (24 * 60 * 60) AS days"
    )
    lags_df = followers_df.selectExpr("leader", "vendor AS follower", lag_days_sql)
    pair_stats_df = exact_percentiles(
        lags_df,
        ["leader", "follower"],
        "days",
        {"median_lag_days": 0.5},
        {"shared_claims": "true"},
    )
    follower_counts_df = first_published_df.groupBy(
        F.col("vendor").alias("follower")
    ).agg(F.expr("count(*) AS follower_claims"))
    return pair_stats_df.join(follower_counts_df, "follower").select(
        "leader", "follower", "shared_claims", "follower_claims", "median_lag_days"
    )
