from tests.llm.corpus import documents, random_text
from tests.support import assert_rows_equal, measure_shuffle_bytes
from wellfix.llm.near_duplicates import cluster_near_duplicates


def test_does_not_shuffle_all_shingle_hashes(spark):
    texts = [random_text(seed, 2000) for seed in range(100)]
    docs = documents(spark, enumerate([*texts, texts[0] + " more"]))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(cluster_near_duplicates(docs).collect())
    )
    assert_rows_equal(
        actual,
        [(0, 0, 2), (100, 0, 2), *((doc_id, doc_id, 1) for doc_id in range(1, 100))],
    )
    assert 0 < max(shuffle_bytes) < 6 * 100 * 2000
