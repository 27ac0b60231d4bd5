"""Streaming jobs that monitor vendor-reported well locations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.geodesy import geodesic_m
from wellfix.operators.compare import (
    DISPUTE_THRESHOLD_M,
    max_vendor_distance,
    with_vendor_distances,
)
from wellfix.operators.geometry import with_distances, with_parsed_point
from wellfix.operators.revisions import (
    RECORD_KEY,
    VERSION_COLUMNS,
    latest_version_aggregates,
    filter_compared_vendors,
    with_version_points,
    with_point,
)
from wellfix.operators.skew import salted_block_join
from wellfix.operators.timeline import RunningAggregate, Timeline
from wellfix.sources.replay import DEFAULT_WAVES
from wellfix.sources.warehouse import Warehouse
from wellfix.streaming.runner import StreamJob, deduplicate_stream
from wellfix.vendors import VENDORS, get_vendor_pairs


class LiveDisputes(StreamJob):
    """Maintains the table of currently disputed wells. Its state is one revision per well and vendor."""

    name = "live_disputes"

    def __init__(self, warehouse: Warehouse, threshold_m: float = DISPUTE_THRESHOLD_M):
        super().__init__(warehouse)
        self.threshold_m = threshold_m
        self.disputes = warehouse.keyed_table("gold", self.name, ["uwi_10"])

    def transform(self, revisions_df: DataFrame) -> DataFrame:
        latest_versions_df = (
            with_point(filter_compared_vendors(revisions_df))
            .groupBy("uwi_10")
            .agg(*latest_version_aggregates())
        )
        last_revised_at = F.greatest(
            *(f"{vendor.name}_version.revised_at" for vendor in VENDORS)
        )
        return with_vendor_distances(with_version_points(latest_versions_df)).select(
            "uwi_10", *get_vendor_pairs(), last_revised_at.alias("last_revised_at")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        is_disputed = (max_vendor_distance() > self.threshold_m).eqNullSafe(True)
        changes_df = batch_df.filter(is_disputed)
        if self.disputes.exists():
            changes_df = changes_df.union(
                batch_df.filter(~is_disputed).join(
                    self.disputes.read(), "uwi_10", "semi"
                )
            )
        self.disputes.apply(changes_df, deleted=~is_disputed, label=label)

    def result(self) -> DataFrame:
        return self.disputes.read()


class MoveAlertsJob(StreamJob):
    """Appends an alert when a vendor's latest point for a well is more than `threshold_m` from its previous one.

    The previous revision depends on arrival order, so micro-batches must be processed in order. Files
    are read oldest first, and `Inbox.deliver` can order them. Within a micro-batch, revisions are sorted.
    """

    name = "move_alerts"
    arrival_order = ("received_at", "revision_id")

    def __init__(self, warehouse: Warehouse, threshold_m: float = DISPUTE_THRESHOLD_M):
        super().__init__(warehouse)
        self.threshold_m = threshold_m
        self.alerts = warehouse.batch_table("gold", self.name)
        self.held = warehouse.keyed_table("state", "held_points", RECORD_KEY)

    def transform(self, revisions_df: DataFrame) -> DataFrame:
        valid_df = with_point(revisions_df).filter(
            "uwi_10 IS NOT NULL AND status = 'ok' AND NOT is_deleted"
        )
        return valid_df.select(*RECORD_KEY, *VERSION_COLUMNS, "geom", "received_at")

    def store(self, batch_df: DataFrame, label: str) -> None:
        revisions_df = batch_df.distinct()
        if self.held.exists():
            # Points from the state table have a null arrival time, so they sort before the batch's rows.
            state_df = self.held.lookup(batch_df.select(*RECORD_KEY).distinct())
            revisions_df = revisions_df.unionByName(state_df, allowMissingColumns=True)
        version_expr = f"struct({', '.join(VERSION_COLUMNS)}, geom)"
        timeline = Timeline(batch_df, RECORD_KEY, self.arrival_order)
        newer_df = timeline.scan(
            revisions_df, previous=RunningAggregate("max", version_expr, "before")
        ).filter(f"{version_expr} > previous")
        moved_df = with_distances(newer_df, moved_m=("previous.geom", "geom")).filter(
            F.col("moved_m") > self.threshold_m
        )
        # Write alerts first: they cannot be recomputed once the state table has been updated.
        self.alerts.append(
            moved_df.selectExpr(
                "revision_id",
                *RECORD_KEY,
                "revised_at",
                "previous.revision_id AS previous_revision_id",
                "moved_m",
            ),
            label,
        )
        self.held.merge(batch_df.drop("received_at"), VERSION_COLUMNS, label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class CheckFollowups(StreamJob):
    """Appends a pair for each field check and each revision of the same well in the following `days` days.

    Spark's stream-stream outer join requires watermarks, which would drop late revisions and delay
    the latest checks. Instead, both event types are written to a log partitioned into periods of `days`
    days, and each micro-batch is joined to its own and adjacent partitions. A check is reported as
    unmatched until it has a pair.
    """

    name = "check_followups"
    feeds = {"field_checks": "checked_at", "header_revisions": "received_at"}
    drops_repeats = True

    def __init__(self, warehouse: Warehouse, days: int = 30):
        super().__init__(warehouse)
        self.wait = timedelta(days=days)
        self.events = warehouse.batch_table(
            "state", f"events_by_{days:d}_days", by="period"
        )
        self.pairs = warehouse.batch_table("gold", self.name)

    def transform(self, checks_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        check_events_df = with_parsed_point(checks_df, "geom", "geom_wkt").selectExpr(
            "true AS is_check",
            "check_id AS id",
            "uwi_10",
            "checked_at AS happened_at",
            "geom",
            "string(NULL) AS vendor",
        )
        revision_events_df = with_point(
            revisions_df.filter("uwi_10 IS NOT NULL")
        ).selectExpr("false", "revision_id", "uwi_10", "revised_at", "geom", "vendor")
        return deduplicate_stream(
            check_events_df.union(revision_events_df), ["is_check", "id"], self.flooded
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        batch_df = batch_df.withColumn(
            "period", F.expr(f"floor(unix_date(date(happened_at)) / {self.wait.days})")
        )
        batch_name = self.events.append(batch_df.hint("rebalance", "period"), label)
        candidates_df = self.logged_near(batch_df).withColumn(
            "is_new", F.col("_batch") == batch_name
        )
        self.pairs.append(self._new_pairs(candidates_df), label)

    def logged_near(self, events_df: DataFrame) -> DataFrame:
        """Read the logged events from the periods in `events_df` and their adjacent periods."""
        periods = (
            events_df.selectExpr("explode(sequence(period - 1, period + 1))")
            .distinct()
            .collect()
        )
        return self.events.read_since("").filter(
            F.col("period").isin([period for (period,) in periods])
        )

    def _new_pairs(self, events_df: DataFrame) -> DataFrame:
        """Return the follow-up pairs in which the check, the revision or both are new."""
        # Each period is as long as the follow-up window, so a follow-up falls in the check's period or the next.
        event_expr = "struct(id, happened_at, geom, vendor)"
        checks_df = events_df.filter("is_check").selectExpr(
            "uwi_10",
            "explode(array(period, period + 1)) AS period",
            "is_new AS new_check",
            f"{event_expr} AS c",
        )
        new_check_expr = (
            "explode(if(is_new, array(true, false), array(true))) AS new_check"
        )
        revisions_df = events_df.filter("NOT is_check").selectExpr(
            "uwi_10", "period", new_check_expr, f"{event_expr} AS r"
        )
        delay = F.expr("r.happened_at - c.happened_at")
        return (
            salted_block_join(
                checks_df, revisions_df, ["uwi_10", "period", "new_check"]
            )
            .filter((delay > timedelta()) & (delay <= self.wait))
            .withColumn("gap_m", geodesic_m("c.geom", "r.geom"))
            .selectExpr("c.id AS check_id", "r.id AS revision_id", "r.vendor", "gap_m")
        )

    def result(self) -> DataFrame:
        pairs_df = self.pairs.read()
        checks_df = self.events.read().filter("is_check").selectExpr("id AS check_id")
        unmatched_df = checks_df.join(
            pairs_df.select("check_id").distinct(), "check_id", "anti"
        )
        return pairs_df.unionByName(unmatched_df, allowMissingColumns=True)


def stream_discrepancy_state(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Maintain a live table of disputed wells as vendor revisions arrive."""
    return LiveDisputes(warehouse or Warehouse.scratch(spark)).replay(data_dir, waves)


def stream_move_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Emit an alert as soon as a vendor moves a well's location by more than 500 metres."""
    return MoveAlertsJob(warehouse or Warehouse.scratch(spark)).replay(data_dir, waves)


def stream_check_followups(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Join field checks to the revisions that follow within 30 days, keeping unmatched checks."""
    return CheckFollowups(warehouse or Warehouse.scratch(spark)).replay(data_dir, waves)
