import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    ascii_words,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan
from wellfix.llm import jobs
from wellfix.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    explode_copies,
)

pytestmark = pytest.mark.side_by_side


def table(spark, rows):
    schema = "doc_id long, source string, size long, quality double"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def validate_and_get_targets(rows):
    """Assert that each source meets its target with full epochs plus one partial epoch, and return the targets."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for group in rows_by_source.values():
        sizes = [max(row.size or 0, 0) for row in group]
        copies = [row.copies for row in group]
        target = group[0].target
        assert group[0].source_size == sum(sizes)
        assert abs(math.sumprod(sizes, copies) - target) <= max(sizes) / 2 + 1e-6
        epochs = target / max(sum(sizes), 1)
        assert math.floor(epochs) <= min(copies) <= max(copies) <= math.ceil(epochs)
    return {source: group[0].target for source, group in rows_by_source.items()}


def test_redistributes_excess_until_all_sources_are_within_limits(splitting_spark):
    rows = [(doc_id, "Z", 10, 1.0) for doc_id in range(10)] + [
        (doc_id, "a", 6, None) for doc_id in range(100)
    ]
    rows += [(7, "é", 5, 1.0)] * 50 + [
        (None, None, 250, math.nan),
        (1, None, None, 0.0),
        (2, "Z", -4, -1.0),
    ]
    mixed_rows = mix_sources(
        table(splitting_spark, rows), cyclic_weights([3, 1, 2])
    ).collect()
    assert_conflicting_columns_preserved(mixed_rows)
    assert len(mixed_rows) == len(rows)
    assert validate_and_get_targets(mixed_rows) == pytest.approx(
        {"Z": 200, "a": 600, "é": 500, None: 500}
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    web_rows = [
        (doc_id, "web", 10, 4.0 if doc_id % 2 else 1.0) for doc_id in range(6000)
    ]
    docs = table(spark, [*web_rows, (0, "x", 0, 1.0)])
    baseline, repartitioned = (
        mix_sources(df, named_weights({"web": 1}), 0.1).collect()
        for df in (docs, docs.repartition(5))
    )
    assert_rows_equal(baseline, repartitioned)
    assert validate_and_get_targets(baseline) == pytest.approx({"web": 6000, "x": 0})
    high_quality_count, low_quality_count = (
        sum(row.copies for row in baseline if row.quality == quality)
        for quality in (4, 1)
    )
    assert 3 < high_quality_count / low_quality_count < 4.7


def test_budget_cutoff_within_duplicate_rows_uses_sliced_sum(splitting_spark):
    mixed_df = mix_sources(
        table(splitting_spark, [(7, None, 10, 1.0)] * 1000), cyclic_weights([1]), 1.37
    )
    assert "_slice" in get_executed_plan(mixed_df)
    assert_rows_equal(mixed_df.groupBy("copies").count(), [(1, 630), (2, 370)])


def test_sampling_distinct_rows_with_equal_keys_is_order_independent(spark):
    rows = [(None, "web", 10, 1.0, {"page": str(page)}) for page in range(40)]
    schema = "doc_id long, source string, size long, quality double, content map<string, string>"
    forward_result, reversed_result = (
        mix_sources(
            spark.createDataFrame(ordered_rows, schema), cyclic_weights([1]), 0.5
        )
        .select("content.page", "copies")
        .collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert_rows_equal(forward_result, reversed_result)
    assert sum(row.copies for row in forward_result) == 20


def test_budget_above_all_limits_uses_max_epochs(spark):
    mixed_df = mix_sources(
        table(spark, [(1, "a", 5, 1.0), (2, "b", 7, 1.0), (3, "c", 0, 1.0)]),
        cyclic_weights([1]),
        9,
    )
    assert_rows_equal(
        explode_copies(mixed_df).select("doc_id", "epoch"),
        [(1, 0), (1, 1), (2, 0), (2, 1)],
    )


def test_empty_input(spark):
    assert mix_sources(table(spark, []), cyclic_weights([1])).collect() == []


def test_job_meets_targets_without_python_udfs(spark, tables):
    docs = pq.read_table(f"{tables('sf0.01')}/documents.parquet").to_pydict()
    result_df = jobs.source_mix(spark, tables("sf0.01"))
    rows = result_df.collect()
    sizes = [len(ascii_words(text)) for text in docs["text"]]
    assert_rows_equal(
        [(row.doc_id, row.size) for row in rows], zip(docs["doc_id"], sizes)
    )
    targets = validate_and_get_targets(rows)
    limits = {row.source: 2 * row.source_size for row in rows}
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(targets))
    }
    target_per_weight = max(targets[source] / weights[source] for source in targets)
    assert targets == pytest.approx(
        {
            source: min(target_per_weight * weights[source], limits[source])
            for source in targets
        }
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
