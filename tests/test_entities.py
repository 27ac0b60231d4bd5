"""Tests for the shuffle volume of entity resolution. All mentions are synthetic."""

from tests.support import assert_rows_equal, measure_shuffle_bytes
from wellfix.operators.entities import resolve_entities


def test_wide_mentions_are_not_reshuffled_to_assign_entity_ids(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mentions = spark.range(600).selectExpr(
        "string(id % 3) AS source",
        "id AS record_id",
        "array(string(id DIV 3)) AS numbers",
        "struct(-98d + (id DIV 3) / 100d AS lon, 36d AS lat) AS geom",
        *(
            f"string(id DIV 3) AS {field}"
            for field in ("county", "lease", "operator", "well_number")
        ),
        "array_join(transform(sequence(1, 100), i -> sha2(concat(id, '/', i), 256)), '') AS remarks",
    )
    resolved_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: resolved_rows.extend(
            resolve_entities(mentions)["record_id", "well_id", "mentions"].collect()
        ),
    )
    assert_rows_equal(resolved_rows, [(i, str(i // 3), 3) for i in range(600)])
    assert 0 < sum(shuffle_bytes) < 1.5 * 600 * 6400
