import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
)
from tests.support import assert_rows_equal, get_executed_plan
from wellfix.llm import jobs
from wellfix.llm.arrays import splitmix64
from wellfix.llm.near_duplicates import (
    cluster_near_duplicates,
    weighted_minhash,
    remove_near_duplicates,
)


def brute_force_clusters(rows):
    """Yield each row's ID, cluster ID and cluster size, using all-pairs weighted Jaccard similarity."""
    shingle_counts = {}
    for _, text in rows:
        words = ascii_words(text)
        shingle_counts[text or ""] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log(len(shingle_counts) / count, len(shingle_counts))
        for shingle, count in doc_freq.items()
    }
    total_weights = {
        text: sum(count * idf[shingle] for shingle, count in counts.items())
        for text, counts in shingle_counts.items()
    }
    clusters = {text: {text} for text in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        overlap = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle]) * idf[shingle]
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if overlap and overlap >= 0.8 * (total_weights[a] + total_weights[b] - overlap):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


def edge_case_rows():
    rng = random.Random(0)
    original = random_text("original", 200).split()

    def mutate(words, num_edits):
        positions = rng.sample(range(0, len(words), 7), num_edits)
        return [
            rng.choice("xy") if i in positions else word for i, word in enumerate(words)
        ]

    chain = [random_text("chain", 150).split()]
    for _ in range(25):
        chain.append(mutate(chain[-1], 2))
    variants = [mutate(original, rng.randrange(9)) for _ in range(120)]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, chain + variants),
        *(random_text(seed, 60) for seed in range(30)),
        "Three short words",
        "three  SHORT\nwords",
        "la " * 100,
        "la " * 110,
        "la " * 300,
        random_text("long", 30_000),
        random_text("long", 29_000),
    ]
    duplicates = [(900, random_text("copied", 50))] * 40
    return [
        *enumerate(texts),
        *duplicates,
        (900, random_text(900, 50)),
        (None, "one"),
        (None, "alone"),
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    shingles = splitmix64(np.arange(1, 701, dtype=np.uint64))
    rng = np.random.default_rng(0)
    for sigma in (0.1, 0.5, 2):
        a = rng.uniform(1, 5, 700).astype(np.float32)
        b = (a * np.exp(rng.normal(0, sigma, 700))).astype(np.float32)
        collision_rate = np.mean(
            weighted_minhash(shingles, a, 4000)
            == weighted_minhash(shingles[50:], b[50:], 4000)
        )
        b[:50] = 0
        assert collision_rate == pytest.approx(
            np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
        )


@pytest.mark.side_by_side
def test_clusters_match_brute_force(splitting_spark):
    rows = edge_case_rows()
    assert_rows_equal(
        cluster_near_duplicates(documents(splitting_spark, rows)),
        brute_force_clusters(rows),
    )


@pytest.mark.side_by_side
def test_keeps_one_full_row_per_cluster(spark):
    text = random_text("kept", 200)
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (None, text),
        (3, "other"),
        (7, None),
        (8, ""),
        (None, "alone"),
    ]
    deduplicated = remove_near_duplicates(documents(spark, rows)).collect()
    assert_conflicting_columns_preserved(deduplicated)
    assert_rows_equal(
        [(row.doc_id, row.text) for row in deduplicated],
        [(3, text), (3, "other"), (7, None), (None, "alone")],
    )


@pytest.mark.side_by_side
def test_deduplicates_same_id_and_text_deterministically_before_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(1, "the same text", {"page": str(page)}) for page in range(50)]
    forward_df, reversed_df = (
        remove_near_duplicates(
            session.createDataFrame(
                ordered_rows, "doc_id long, text string, seen map<string, string>"
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    plan = get_executed_plan(forward_df)
    assert (
        plan.index("LeftSemi") < plan.index("Exchange") < plan.index("partial_min_by")
    )
    assert forward_df.count() == 1 and forward_df.collect() == reversed_df.collect()


@pytest.mark.side_by_side
def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_job_matches_brute_force_on_sample_data(spark, tables):
    docs = pq.read_table(f"{tables('sf0.001')}/documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"]))
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, tables("sf0.001")), brute_force_clusters(rows)
    )
