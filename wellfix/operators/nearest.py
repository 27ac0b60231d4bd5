"""Find k-nearest-neighbor candidate sites for each query by cogrouping both inputs in one shuffle.

Sites are partitioned into blocks that fit in a task. Small groups are hash partitioned into shared
blocks. A larger group is spatially partitioned into regions using a sample of its sites, and each
region reports a bounding box per patch (a cluster of nearby sites). These boxes are broadcast and
determine each query's search radius and the regions within it. Sampling affects only how work is
distributed, never the results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellfix.operators.box_tree import Boxes, BoundingBoxTree
from wellfix.operators.skew import HotKeys, get_hot_key_threshold
from wellfix.scratch import staged
from wellfix.session import shuffle_partitions
from wellfix.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

_SAMPLES_PER_BLOCK = 32
_SITES_PER_PATCH = 256
# The patch size is increased when the patch count would otherwise exceed this.
_TARGET_PATCH_COUNT = 100_000
_BOUNDING_BOX_COLUMNS = [f"{side}_{axis}" for side in ("low", "high") for axis in "xyz"]


def find_nearest_candidates(
    sites: DataFrame, queries: DataFrame, by: Sequence[str], k: int, radius_m: float
) -> DataFrame:
    """Return `by`, `query`, `site` and `weight` for at least the sites of each query's `k` nearest rows in `radius_m`.

    Both inputs must be distinct on `by`, `lon` and `lat`. `sites` also has a `weight` and is scanned
    several times. Any other columns in `sites` are passed through.
    """
    spark = sites.sparkSession
    group_key = F.xxhash64(F.lit(0), *by).alias("_group")
    ship_library(spark)
    payload_schema = sites.drop(*by, "lon", "lat").schema
    sites = sites.select(group_key, "lon", "lat", *payload_schema.names)
    queries = queries.select(
        *by, group_key, "lon", "lat", F.lit(radius_m).alias("reach")
    )
    sites, queries = _partition_into_blocks(sites, queries, k)

    queries = staged(queries)
    hot_keys = HotKeys.find(queries, ["_block"], 4 * get_hot_key_threshold(spark))
    queries = queries.withColumn("_slice", hot_keys.salt(queries))
    sites = sites.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), hot_keys.slice_count() - 1))
    )
    schema = StructType(
        [
            *queries.selectExpr(
                *by, "lon", "lat", "0d AS site_lon", "0d AS site_lat"
            ).schema,
            *payload_schema,
        ]
    )
    empty_result = to_arrow_schema(schema).empty_table()

    def search_block(block_queries: pa.Table, block_sites: pa.Table) -> pa.Table:
        if not len(block_queries) or not len(block_sites):
            return empty_result
        pairs = BoundingBoxTree(Boxes.of(block_sites)).candidates(
            Boxes.of(block_queries), block_queries["reach"].to_numpy().copy(), k
        )
        query_idx, site_idx = map(np.concatenate, zip(*pairs))
        matched_queries = block_queries.select([*by, "lon", "lat"]).take(query_idx)
        matched_sites = block_sites.select(["lon", "lat", *payload_schema.names]).take(
            site_idx
        )
        return pa.table(
            [*matched_queries.columns, *matched_sites.columns], names=schema.names
        )

    cogrouped = queries.groupBy("_block", "_slice").cogroup(
        sites.groupBy("_block", "_slice")
    )
    return cogrouped.applyInArrow(search_block, schema.toNullable()).selectExpr(
        *by,
        "struct(lon, lat) AS query",
        "struct(site_lon AS lon, site_lat AS lat) AS site",
        *payload_schema.names,
    )


def _partition_into_blocks(
    sites: DataFrame, queries: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each site a `_block`, and replicate each query to every block that it must search."""
    spark = sites.sparkSession
    sites_per_block = get_hot_key_threshold(spark)
    sample_step = max(1, sites_per_block // _SAMPLES_PER_BLOCK)
    sample = Boxes.of(
        sites.where(f"xxhash64(_group, lon, lat) % {sample_step} = 0").toArrow()
    )
    groups, sizes = np.unique(sample.group, return_counts=True)
    is_large = sizes * sample_step > sites_per_block
    num_shared_blocks = max(
        int(sizes[~is_large].sum()) * sample_step // sites_per_block,
        4 * shuffle_partitions(spark),
    )
    shared_block = F.pmod("_group", F.lit(num_shared_blocks)) - num_shared_blocks
    if not is_large.any():
        return sites.withColumn("_block", shared_block), queries.withColumn(
            "_block", shared_block
        )

    in_large_group = F.expr(
        f"_group IN ({', '.join(f'{group}L' for group in groups[is_large])})"
    )
    regions = BoundingBoxTree(
        sample.take(np.flatnonzero(np.isin(sample.group, groups[is_large]))),
        sites_per_block // sample_step,
    )
    assigned_sites = _assign_sites_to_blocks(sites.where(in_large_group), regions)
    patches = _summarize_patches(
        assigned_sites,
        max(
            _SITES_PER_PATCH,
            int(sizes[is_large].sum()) * sample_step // _TARGET_PATCH_COUNT,
        ),
    )
    routed_queries = _route_queries(queries.where(in_large_group), patches, k)
    return (
        assigned_sites.unionByName(
            sites.where(~in_large_group).withColumn("_block", shared_block)
        ),
        routed_queries.unionByName(
            queries.where(~in_large_group).withColumn("_block", shared_block)
        ),
    )


def _assign_sites_to_blocks(sites: DataFrame, regions: BoundingBoxTree) -> DataFrame:
    broadcast_regions = sites.sparkSession.sparkContext.broadcast(regions)

    def assign_blocks(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "_block", pa.array(broadcast_regions.value.leaf_of(Boxes.of(batch)))
            )

    return sites.mapInArrow(
        assign_blocks, sites.schema.toNullable().add("_block", "long")
    )


def _summarize_patches(sites: DataFrame, sites_per_patch: int) -> pa.Table:
    """Collect a representative site, the total `weight` and the bounding box for each patch of each block."""

    def summarize_block(block: pa.Table) -> pa.Table:
        patches = BoundingBoxTree(Boxes.of(block), sites_per_patch).leaves
        block_ids = np.full(len(patches.group), block["_block"][0].as_py())
        values = [
            patches.group,
            *patches.degrees,
            patches.weight,
            block_ids,
            *patches.low,
            *patches.high,
        ]
        return pa.table(
            values,
            names=["_group", "lon", "lat", "weight", "_block", *_BOUNDING_BOX_COLUMNS],
        )

    sites = sites.select("_group", "lon", "lat", "weight", "_block")
    schema = sites.withColumns(
        {name: F.lit(0.0) for name in _BOUNDING_BOX_COLUMNS}
    ).schema.toNullable()
    return sites.groupBy("_block").applyInArrow(summarize_block, schema).toArrow()


def _route_queries(queries: DataFrame, patches: pa.Table, k: int) -> DataFrame:
    """Tighten each query's search radius `reach`, and emit the query once per `_block` with a patch in that radius."""
    low, high = np.split(
        np.stack([patches[name].to_numpy() for name in _BOUNDING_BOX_COLUMNS]), 2
    )
    patch_index = (
        BoundingBoxTree(Boxes.of(patches)._replace(low=low, high=high)),
        patches["_block"].to_numpy(),
    )
    broadcast_index = queries.sparkSession.sparkContext.broadcast(patch_index)

    def route_batches(batches: Batches) -> Batches:
        tree, patch_blocks = broadcast_index.value
        for batch in batches:
            radii = batch["reach"].to_numpy().copy()
            for query_idx, patch_idx in tree.candidates(Boxes.of(batch), radii, k):
                query_idx, block_ids = np.divmod(
                    np.unique(query_idx << 32 | patch_blocks[patch_idx]), 1 << 32
                )
                routed = (
                    batch.drop_columns("reach")
                    .take(query_idx)
                    .append_column("reach", pa.array(radii[query_idx]))
                )
                yield routed.append_column("_block", pa.array(block_ids))

    return queries.mapInArrow(
        route_batches, queries.schema.toNullable().add("_block", "long")
    )
