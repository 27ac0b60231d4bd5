"""Mix data sources to target weights using only DataFrame operations.

Each source's target is filled with full epochs of its documents, followed by a weighted sample
without replacement (Efraimidis and Spirakis, 2006): documents are selected in ascending order of an
exponential key divided by their quality, until their total size covers the remaining budget.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellfix.llm.frames import content_hash, stored, unwrap_rows, wrap_rows
from wellfix.operators.skew import HotKeys, salted_join
from wellfix.operators.timeline import RunningAggregate, Timeline

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFn = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFn:
    """Assign weights by source name. Unlisted sources get weight 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(cycle: Sequence[float]) -> WeightFn:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = sources.selectExpr("*", "true AS whole", "source IS NULL AS is_last")
        ranked = Timeline(rows, ["whole"], ["is_last", "source"]).scan(
            rows, rank=RunningAggregate("sum", "1", "through")
        )
        weight = F.lit([float(weight) for weight in cycle])[
            ((F.col("rank") - 1) % len(cycle)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFn,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, along with its source's `source_size` and `target`.

    `docs` must have `doc_id`, `source`, `size` in tokens and `quality`, and is scanned several times. The
    budget, `budget_share` times the corpus size, is split across sources by weight. Each target is capped
    at `max_epochs` times its source's size, and the excess is redistributed. A source's sampled size is
    within half a document of its target. The random draw depends only on `seed`, `doc_id` and `size`, so
    results are deterministic.

    A null source is treated as a separate source. A null or negative size counts as 0. A null or NaN quality
    counts as 1, and documents with quality 0 or less are sampled last. Duplicate rows are separate documents
    with the same sampling key. Ties at the budget cutoff are broken by the remaining row content.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget cannot be negative, and max_epochs must be over 0."
        )
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    keyed_docs = wrap_rows(
        docs,
        F.struct("source").alias("origin"),
        size.alias("size"),
        _log_sampling_key(seed).alias("key"),
    )
    source_sizes = keyed_docs.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = stored(
        weight_fn(stored(source_sizes.select("*", "origin.source"))).drop("source")
    )
    sources = _with_targets(sources, budget_share, max_epochs)
    hot_keys = HotKeys.find(keyed_docs, ["origin"])

    # Sort each source in two levels, each with about sqrt(documents) rows: first the totals per key
    # range, then the documents in the boundary range, where the budget is exhausted.
    key_range = F.floor(F.col("key") * F.ceil(F.sqrt("documents") / 4))
    ranges = salted_join(
        keyed_docs.drop("row"), sources, ["origin"], hot=hot_keys
    ).withColumn("cut", key_range)
    ranges = ranges.groupBy("origin", "missing", "cut").agg(F.sum("size").alias("size"))
    cumulative_size = F.sum("size").over(Window.partitionBy("origin").orderBy("cut"))
    ranges = ranges.withColumn("before", cumulative_size - F.col("size"))
    cutoffs = ranges.filter("before < missing AND missing <= before + size").select(
        "origin", "cut", "before"
    )

    with_cutoffs = salted_join(
        keyed_docs,
        stored(sources.join(cutoffs, "origin", "left")),
        ["origin"],
        hot=hot_keys,
    )
    is_boundary = key_range.eqNullSafe(F.col("cut"))
    non_boundary_docs = with_cutoffs.filter(~is_boundary).withColumn(
        "is_drawn", F.coalesce(key_range < F.col("cut"), F.lit(False))
    )
    boundary_docs = _mark_boundary_samples(with_cutoffs.filter(is_boundary))
    with_copies = non_boundary_docs.union(boundary_docs).withColumn(
        "copies", F.expr("epochs + int(is_drawn)")
    )
    return unwrap_rows(with_copies, "source_size", "target", "copies")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Return one row per copy of each document in a mix, with a zero-based `epoch`."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(0L, copies - 1))")
    )


def _log_sampling_key(seed: int) -> Column:
    """Return the log of the sampling key. Its density stays below 1 / e for any qualities, which limits range skew."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    quality = F.coalesce(
        F.nanvl(F.col("quality").cast("double"), F.lit(1.0)), F.lit(1.0)
    )
    return F.log(-F.log(uniform)) - F.log(
        F.least(F.greatest(quality, F.lit(1e-300)), F.lit(1e300))
    )


def _mark_boundary_samples(boundary_docs: DataFrame) -> DataFrame:
    """Add `is_drawn` to the documents in each source's boundary range: true if their midpoint is within the budget.

    Duplicate rows share a key and may be too many for one task. They get unique ids and are materialized,
    so that their running sum can be split into slices and a retried task sees the same ids.
    """
    rows = stored(
        boundary_docs.withColumns(
            {"content": content_hash(), "copy": F.monotonically_increasing_id()}
        )
    )
    timeline = Timeline(rows, ["origin"], ["key", "content", "copy"])
    running_totals = timeline.scan(
        rows, through=RunningAggregate("sum", "size", "through")
    )
    return running_totals.select(
        *boundary_docs.columns,
        F.expr("before + through - size / 2 <= missing AS is_drawn")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`, its number of full `epochs` and the tokens still `missing` after them.

    Uses water-filling: the tokens per unit of weight are increased until no further source reaches its cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > cap
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_tokens_per_weight
    return (
        sources.withColumn("target", F.least(weight * tokens_per_weight, cap))
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("missing", F.expr("target - epochs * source_size"))
    )
