"""Replay a stored feed to an incremental job, delivering unprocessed data in arrival order."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.scratch import new_scratch_dir, staged
from wellfix.sources.warehouse import Warehouse

DEFAULT_WAVES = 3


def split_into_arrival_waves(
    feed: DataFrame, arrived_at: str, num_waves: int = DEFAULT_WAVES
) -> list[DataFrame]:
    """Split the feed into waves: consecutive, equal-length intervals of the `arrived_at` timestamp.

    Parquet scans cannot push down filters on TIMESTAMP_NTZ, so each wave scans the whole feed. For more
    than a few waves it is cheaper to write the feed once, partitioned by wave.
    """
    if num_waves < 1:
        raise ValueError("A replay needs at least one wave.")
    if num_waves == 1:
        return [feed]
    min_ts, max_ts = feed.selectExpr(f"min({arrived_at})", f"max({arrived_at})").first()
    if min_ts is None:
        return [feed] * num_waves
    boundaries = (
        f"TIMESTAMP_NTZ '{(min_ts + (max_ts - min_ts) * i / num_waves).isoformat()}'"
        for i in range(1, num_waves)
    )
    waves_df = feed.withColumn(
        "_wave",
        F.expr(
            " + ".join(f"int({arrived_at} >= {boundary})" for boundary in boundaries)
        ),
    )
    if num_waves > DEFAULT_WAVES:
        scratch_dir = new_scratch_dir(feed.sparkSession, "waves")
        waves_df.write.parquet(scratch_dir, partitionBy="_wave")
        waves_df = feed.sparkSession.read.schema(waves_df.schema).parquet(scratch_dir)
    return [
        waves_df.filter(f"_wave = {wave}").drop("_wave") for wave in range(num_waves)
    ]


@contextmanager
def unconsumed(
    warehouse: Warehouse, job: str, feed: DataFrame, arrived_at: str, row_id: str
) -> Iterator[DataFrame | None]:
    """Yield the rows for arrival dates that changed since the job's last successful run, or None if none did.

    A row count and ID checksum per date are committed after the `with` block succeeds. This also detects
    backfills into earlier dates, at the cost of scanning two columns. All rows for a changed date are
    redelivered, so the job must be idempotent.
    """
    state_table = warehouse.table("state", f"{job}_consumed")
    arrival_date = F.to_date(arrived_at)
    checksum = F.sum(F.xxhash64(row_id).cast("decimal(28)")).alias("checksum")
    daily_stats_df = staged(
        feed.groupBy(arrival_date.alias("day")).agg(
            F.count("*").alias("arrivals"), checksum
        )
    )
    changed_dates = [
        row.day
        for row in (
            daily_stats_df.subtract(state_table.read())
            if state_table.exists()
            else daily_stats_df
        ).collect()
    ]
    yield feed.filter(arrival_date.isin(changed_dates)) if changed_dates else None
    if changed_dates:
        state_table.replace(daily_stats_df)
