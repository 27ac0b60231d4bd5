"""Streaming jobs that standardize and monitor the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.revisions import RECORD_KEY, with_point
from wellfix.operators.timeline import RunningAggregate, Timeline
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.replay import DEFAULT_WAVES
from wellfix.sources.warehouse import Warehouse
from wellfix.streaming.runner import StreamJob, deduplicate_stream


class SilverRevisionsJob(StreamJob):
    """Deduplicates revisions and appends each to silver with its WGS84 point, or to quarantine.

    For quarantined revisions, the `route` column holds the rejection reason.
    """

    name = "silver_revisions"
    drops_repeats = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.silver = warehouse.batch_table("silver", "revisions")
        self.quarantine = warehouse.batch_table("quarantine", "revisions")

    def transform(self, revisions: DataFrame) -> DataFrame:
        route = """CASE WHEN uwi_10 IS NULL THEN 'no_key'
                        WHEN status = 'unknown_srid' AND NOT is_deleted THEN 'unknown_srid'
                        ELSE 'silver' END"""
        return with_point(
            deduplicate_stream(revisions, ["revision_id"], self.flooded)
        ).withColumn("route", F.expr(route))

    def store(self, batch: DataFrame, label: str) -> None:
        self.silver.append(batch.filter("route = 'silver'"), label)
        self.quarantine.append(batch.filter("route != 'silver'"), label)

    def result(self) -> DataFrame:
        all_revisions = self.silver.read().unionByName(self.quarantine.read())
        return all_revisions.select(
            "revision_id",
            "route",
            *RECORD_KEY,
            "is_deleted",
            "revised_at",
            "geom.lon",
            "geom.lat",
        )


class DailyRevisionCounts(StreamJob):
    """Maintains counts per vendor and revision date, updating earlier dates when late revisions arrive."""

    name = "daily_revision_counts"
    drops_repeats = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.days = warehouse.keyed_table("gold", self.name, ["vendor", "revised_day"])

    def transform(self, revisions: DataFrame) -> DataFrame:
        revision_flags = with_point(revisions).selectExpr(
            "revision_id",
            "vendor",
            "date(revised_at) AS revised_day",
            "is_deleted",
            "status != 'ok' AND NOT is_deleted AS lacks_point",
            "received_at - revised_at > INTERVAL 24 HOURS AS is_late",
        )
        by_day = deduplicate_stream(
            revision_flags, ["revision_id"], self.flooded
        ).groupBy(*self.days.key)
        return by_day.agg(
            F.expr("count(*) AS revisions"),
            F.expr("count_if(is_deleted) AS deletions"),
            F.expr("count_if(lacks_point) AS without_point"),
            F.expr("count_if(is_late) AS late_arrivals"),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.days.apply(batch, label=label)

    def result(self) -> DataFrame:
        return self.days.read()


class EditSessions(StreamJob):
    """Incrementally sessionizes revisions by vendor and well.

    Spark's session windows require a watermark, which would drop late revisions, and they shuffle all
    of a well's revisions to one task. Instead, each new revision starts as a single-event session and
    is merged with the stored sessions for its well. Only changed sessions are written.
    """

    name = "edit_sessions"
    drops_repeats = True

    def __init__(self, warehouse: Warehouse, gap_minutes: int = 30):
        super().__init__(warehouse)
        self.gap_minutes = gap_minutes
        self.sessions = warehouse.keyed_table(
            "gold", self.name, [*RECORD_KEY, "started_at"]
        )

    def transform(self, revisions: DataFrame) -> DataFrame:
        single_event_sessions = revisions.filter("uwi_10 IS NOT NULL").selectExpr(
            *RECORD_KEY,
            "revised_at AS started_at",
            "revised_at AS ended_at",
            "1L AS revisions",
            "revision_id AS last_revision_id",
        )
        return deduplicate_stream(
            single_event_sessions, ["last_revision_id"], self.flooded
        )

    def store(self, batch: DataFrame, label: str) -> None:
        intervals = batch.withColumn("is_new", F.lit(True))
        if self.sessions.exists():
            existing_sessions = self.sessions.lookup(
                batch.select(*RECORD_KEY).distinct()
            )
            intervals = reliable_checkpoint(
                intervals.unionByName(
                    existing_sessions.withColumn("is_new", F.lit(False))
                )
            )

        timeline = Timeline(intervals, RECORD_KEY, ["started_at", "last_revision_id"])
        intervals = timeline.scan(
            intervals, reached=RunningAggregate("max", "ended_at", "before")
        )
        is_session_start = f"reached IS NULL OR started_at - reached > INTERVAL {self.gap_minutes:d} MINUTES"
        intervals = timeline.scan(
            intervals,
            session=RunningAggregate(
                "nearest",
                f"CASE WHEN {is_session_start} THEN started_at END",
                "through",
            ),
        )

        # If a stored session now starts earlier, also emit a delete for its old start time, which is part of the key.
        start_times = "if(is_new OR started_at = session, array(session), array(session, started_at))"
        merged = (
            intervals.withColumn("started_at", F.expr(f"explode({start_times})"))
            .groupBy(*self.sessions.key)
            .agg(
                F.expr("max(struct(ended_at, last_revision_id)) AS ending"),
                F.expr(
                    "sum(CASE WHEN started_at = session THEN revisions END) AS revisions"
                ),
                F.expr("any(is_new OR started_at != session) AS changed"),
            )
        )
        changes = merged.filter("changed").select(
            *self.sessions.key,
            "ending.ended_at",
            "revisions",
            "ending.last_revision_id",
        )
        self.sessions.apply(changes, deleted=F.col("revisions").isNull(), label=label)

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_silver_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Standardize the revision stream into silver, dropping duplicates and quarantining invalid revisions."""
    return SilverRevisionsJob(warehouse or Warehouse.scratch(spark)).replay(
        data_dir, waves
    )


def stream_daily_revision_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Count revisions, deletions, missing or invalid points, and late arrivals per vendor and day."""
    return DailyRevisionCounts(warehouse or Warehouse.scratch(spark)).replay(
        data_dir, waves
    )


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Group closely spaced revisions to a well into edit sessions, each representing one logical change."""
    return EditSessions(warehouse or Warehouse.scratch(spark)).replay(data_dir, waves)
