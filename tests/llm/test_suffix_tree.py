import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_words, documents
from tests.support import assert_rows_equal
from wellfix.llm import jobs
from wellfix.llm.suffix_tree import SuffixTree, TreeSettings

pytestmark = pytest.mark.side_by_side
END = " "


def events(text, max_depth):
    """Yield each token with its preceding contexts, ordered from shortest to longest."""
    tokens = [END, *ascii_words(text), END]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - length : i]) for length in range(min(max_depth, i) + 1)
        ]


class ReferenceSuffixTree:
    """In-memory reference implementation of the suffix tree language model."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.followers = defaultdict(Counter)
        for text in texts:
            for token, contexts in events(text, settings.max_depth):
                for context in contexts:
                    self.followers[context][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.followers.items()}
        )
        min_support = max(settings.min_count, settings.min_share * self.totals[()])
        frequent_contexts = [
            context
            for context, total in self.totals.items()
            if context and total >= min_support
        ]
        divergent_contexts = [
            context
            for context in frequent_contexts
            if self.divergence(context) >= settings.min_divergence
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in divergent_contexts
                for start in range(len(context))
            ),
        }

    def chance(self, token, context, leave_out=0):
        counts = self.followers[context]
        discount = self.settings.discount
        strength = self.settings.strength
        count = counts[token] - leave_out
        total = self.totals[context] - leave_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(counts) + 1))
        backoff_mass = strength + discount * (len(counts) - (leave_out and not count))
        return (
            max(count - discount, 0)
            + backoff_mass * self.chance(token, context[1:], leave_out)
        ) / (total + strength)

    def divergence(self, context):
        ratios = {
            token: self.chance(token, context, 1) / self.chance(token, context[1:], 1)
            for token in self.followers[context]
        }
        return (
            sum(
                count * math.log(ratios[token])
                for token, count in self.followers[context].items()
            )
            / self.totals[context]
        )

    def score(self, text):
        token_contexts = [
            (token, max(self.retained.intersection(contexts), key=len))
            for token, contexts in events(text, self.settings.max_depth)
        ]
        return (
            len(token_contexts),
            sum(token in self.followers[()] for token, _ in token_contexts),
            sum(math.log10(self.chance(token, ())) for token, _ in token_contexts),
            sum(
                math.log10(self.chance(token, context))
                for token, context in token_contexts
            ),
            sum(len(context) for _, context in token_contexts) / len(token_contexts),
        )


def make_patterned_text(seed, length):
    """Generate random tokens in which "a b c" is always followed by "d"."""
    rng, words = random.Random(seed), []
    for _ in range(length):
        words.append(
            "d"
            if words[-3:] == ["a", "b", "c"]
            else rng.choice([*"aabbccdE", f"rare{rng.randrange(500)}"])
        )
    return " ".join(words)


def test_scores_match_reference_implementation(splitting_spark):
    settings = TreeSettings(min_share=1e-3)
    train_texts = [
        *EDGE_CASE_TEXTS,
        make_patterned_text("long", 20_000),
        *(make_patterned_text(seed, 100) for seed in range(60)),
    ]
    eval_rows = [
        *enumerate([*train_texts, "unseen A B C d", make_patterned_text("new", 300)]),
        *[(None, "a b c d")] * 50,
        (3, "a"),
    ]
    tree = SuffixTree.train(
        documents(splitting_spark, enumerate(train_texts)), settings
    )
    reference = ReferenceSuffixTree(train_texts, settings)
    assert ("a", "b", "c") in reference.retained and len(reference.retained) < 40
    assert tree.n_contexts == len(reference.retained)
    expected = [(doc_id, *reference.score(text)) for doc_id, text in eval_rows]
    assert_rows_equal(tree.score(documents(splitting_spark, eval_rows)), expected)


def test_retains_context_at_min_count_regardless_of_corpus_share(spark):
    train_texts = (
        ["filler " * 1000] * 150 + ["seldom seen pair"] * 10 + ["too few times"] * 9
    )
    tree = SuffixTree.train(documents(spark, enumerate(train_texts)))
    scores = tree.score(
        documents(spark, enumerate(["seldom seen pair", "too few times"]))
    )
    assert_rows_equal(scores.select("doc_id", "mean_depth"), [(0, 2.5), (1, 0.25)])


def test_scores_hot_context_that_was_rare_in_training(spark):
    train_texts = [make_patterned_text(seed, 100) for seed in range(60)] + [
        "x x x x x"
    ] * 10
    skewed_text = "x " * 10_000
    tree = SuffixTree.train(documents(spark, enumerate(train_texts)))
    reference = ReferenceSuffixTree(train_texts, TreeSettings())
    assert_rows_equal(
        tree.score(documents(spark, [(1, skewed_text)] * 450)),
        [(1, *reference.score(skewed_text))] * 450,
    )


def test_empty_corpus(spark):
    tree = SuffixTree.train(documents(spark, []))
    assert tree.train_tokens == 0 and tree.score(documents(spark, [])).collect() == []
    assert_rows_equal(
        tree.score(documents(spark, [(1, "all unknown")])), [(1, 3, 0, 0.0, 0.0, 0.0)]
    )


def test_job_computes_exact_unigram_baseline_and_beats_it_on_held_out_documents(
    spark, tables
):
    docs = pq.read_table(f"{tables('sf0.01')}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    unigram_model = ReferenceSuffixTree(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids],
        TreeSettings(max_depth=0),
    )
    rows = jobs.language_model_scores(spark, tables("sf0.01")).collect()
    assert_rows_equal(
        [
            (
                row.doc_id,
                row.held_out,
                row.train_tokens,
                row.n_tokens,
                row.n_known,
                row.base_score,
            )
            for row in rows
        ],
        [
            (
                doc_id,
                doc_id in held_out_ids,
                unigram_model.totals[()],
                *unigram_model.score(text)[:3],
            )
            for doc_id, text in texts.items()
        ],
    )
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.9 * len(
        held_out_ids
    )
