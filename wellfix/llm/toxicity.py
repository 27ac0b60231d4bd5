"""Document toxicity scoring based on the clauses that match the abuse grammar.

Training on labelled documents learns additional insult words and stems, and a calibration curve
that maps the summed weight of a document's clauses to a probability.
"""

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wellfix.llm.abuse_grammar import (
    CLASS_WORDS,
    INSULT,
    PLAIN,
    QUOTE,
    VIOLENCE,
    AbuseGrammar,
)
from wellfix.llm.frames import (
    Store,
    interim_storage,
    map_partitions,
    with_arrow_columns,
)

_RESULT_SCHEMA = "evidence double, n_clauses long, worst_clause string"
_QUOTES = "".join(CLASS_WORDS[QUOTE].split())
_TOKEN_PATTERN = re.compile(rf"\w+(?:'(?:ll|re|t)\b)?|[,{_QUOTES}]")
_CLAUSE_END_PATTERN = rf"[.!?;]+[{_QUOTES}]?|\n"

# A term is either a whole word or a stem: a word prefix followed by this wildcard.
_STEM_WILDCARD = "*"
_STEM_LENGTHS = range(9, 2, -1)

# Minimum ratio of a candidate insult's frequency in toxic text to its frequency in clean text.
_MIN_LIFT = 10
_MIN_GAIN = 1.5
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityScorer:
    """Toxicity model made up of a grammar, learned insult weights and a logistic calibration curve.

    `curve` holds the intercept and the coefficients for log1p(evidence) and log1p(evidence per 1,000
    bytes). The defaults work without training, using only the grammar's built-in lexicon.
    """

    grammar: AbuseGrammar = AbuseGrammar()
    insults: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-3.0, 4.3, 0.0)

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_terms: int = 5000,
    ) -> "ToxicityScorer":
        """Return a scorer trained on the documents of at most `max_examples` labelled IDs, sampled by hash.

        `labels` has columns `doc_id` and `toxic` (0 or 1). Null IDs and labels are ignored, an ID or text
        with conflicting labels counts as toxic, and texts are deduplicated. If there are no labels, the
        curve is unchanged. Insults are selected from the `max_terms` most frequent words and stems
        that are overrepresented in the toxic examples.
        """
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        valid_labels = valid_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).alias("toxic")
        )
        sampled_labels = F.broadcast(
            valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        with interim_storage(docs.sparkSession) as store:
            examples = store(
                labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
            )
            insults = _select_terms(_candidate_terms(examples, max_terms, store))
            return replace(self, insults=insults)._calibrated(examples)

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add a document-level `toxicity` score from 0 to 1, along with its supporting columns.

        `evidence` is the summed weight of the `n_clauses` matching clauses. `worst_clause` is the
        highest-weighted one, lowercased, with ties going to the first. Null or empty text has zero evidence
        and the lowest score. Scores depend only on the text, so duplicate rows get the same score.
        """
        evidence_df = with_arrow_columns(
            docs, _ClauseMatcher(self).find, _RESULT_SCHEMA, "text"
        )
        logit = sum(
            coefficient * feature
            for coefficient, feature in zip(self.curve, _calibration_features())
        )
        return evidence_df.withColumn("toxicity", 1 / (1 + F.exp(-logit)))

    def _calibrated(self, examples: DataFrame) -> "ToxicityScorer":
        """Fit the calibration curve with damped Newton steps, using the current curve as a weak prior."""
        rounded_features = (F.round(feature, 2) for feature in _calibration_features())
        histogram = np.array(
            sorted(
                self.with_scores(examples)
                .groupBy(*rounded_features, "toxic")
                .count()
                .collect()
            ),
            float,
        )
        features, (is_toxic, counts) = np.split(histogram.reshape(-1, 5).T, [3])
        coefficients = prior = np.array(self.curve)
        for _ in range(100):
            probabilities = 1 / (1 + np.exp(-coefficients @ features))
            gradient = features @ (
                counts * (probabilities - is_toxic)
            ) + _PRIOR_STRENGTH * (coefficients - prior)
            hessian = (
                features * counts * probabilities * (1 - probabilities)
            ) @ features.T + _PRIOR_STRENGTH * np.eye(3)
            step = np.linalg.solve(hessian, gradient)
            coefficients = coefficients - step / max(1, np.abs(step).max())
        return replace(self, curve=tuple(coefficients.tolist()))


def _calibration_features() -> list[Column]:
    # Floor the length at a few sentences so that one word in a short text does not inflate the density.
    density = 1000 * F.col("evidence") / F.greatest(F.octet_length("text"), F.lit(300))
    return [F.lit(1.0), F.log1p("evidence"), F.log1p(density)]


def _matching_terms(word: str) -> list[str]:
    """Return the terms that match a word, most specific first."""
    return [
        word,
        *(
            word[:length] + _STEM_WILDCARD
            for length in _STEM_LENGTHS
            if len(word) >= length
        ),
    ]


def _normalise_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.utf8_lower(texts.fill_null("")), "’", "'")


class _ClauseMatcher:
    """Matches the clauses in a batch of texts against the grammar."""

    def __init__(self, scorer: ToxicityScorer):
        self._grammar = scorer.grammar.compile()
        self._lexicon = {
            term: (INSULT, weight) for term, weight in scorer.insults.items()
        }
        self._lexicon |= {
            word: (word_class, 1.0)
            for word_class, words in CLASS_WORDS.items()
            for word in words.split()
        }
        # Prefilter: the grammar only accepts clauses containing one of these terms, so the rest can skip tokenization.
        trigger_terms = [
            term.removesuffix(_STEM_WILDCARD)
            for term, (word_class, _) in self._lexicon.items()
            if word_class in (INSULT, VIOLENCE)
        ]
        self._trigger = "|".join(sorted(trigger_terms))

    def _class_of(self, word: str) -> tuple[str, float]:
        return next(
            (
                self._lexicon[term]
                for term in _matching_terms(word)
                if term in self._lexicon
            ),
            (PLAIN, 1.0),
        )

    def find(self, texts: pa.Array) -> dict:
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(
                texts.fill_null(""), self._trigger, ignore_case=True
            )
        )
        clauses = pc.split_pattern_regex(
            _normalise_texts(texts.take(candidate_rows)), _CLAUSE_END_PATTERN
        )
        clause_indices = np.flatnonzero(
            pc.match_substring_regex(clauses.flatten(), self._trigger)
        )
        row_indices = candidate_rows[
            pc.list_parent_indices(clauses).to_numpy()[clause_indices]
        ]

        evidence = np.zeros(len(texts))
        max_weights = np.zeros(len(texts))
        clause_counts = np.zeros(len(texts), np.int64)
        worst_clauses = [None] * len(texts)
        classify_word = cache(self._class_of)
        for row, clause in zip(
            row_indices.tolist(), clauses.flatten().take(clause_indices).to_pylist()
        ):
            weight = self._grammar.weigh(
                map(classify_word, _TOKEN_PATTERN.findall(clause))
            )
            evidence[row] += weight
            clause_counts[row] += weight > 0
            if weight > max_weights[row]:
                max_weights[row], worst_clauses[row] = weight, clause.strip()
        return {
            "evidence": evidence,
            "n_clauses": clause_counts,
            "worst_clause": worst_clauses,
        }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the words of each toxic `example`, and per-batch document frequencies for clean texts (null `example`).

    Each word counts once per text, so that repetitive spam cannot determine whether it is an insult.
    """
    for batch in batches:
        counts_by_example = defaultdict(Counter)
        for text, example_id in zip(
            _normalise_texts(batch["text"]).to_pylist(), batch["example"].to_pylist()
        ):
            counts_by_example[example_id].update(set(_TOKEN_PATTERN.findall(text)))
        yield pa.record_batch(
            {
                "example": pa.array(
                    [
                        example_id
                        for example_id, counts in counts_by_example.items()
                        for _ in counts
                    ],
                    pa.int64(),
                ),
                "word": pa.array(
                    [word for counts in counts_by_example.values() for word in counts],
                    pa.string(),
                ),
                "count": pa.array(
                    [
                        count
                        for counts in counts_by_example.values()
                        for count in counts.values()
                    ],
                    pa.int64(),
                ),
            }
        )


def _candidate_terms(examples: DataFrame, max_terms: int, store: Store) -> list[Row]:
    """Return the most frequent terms that meet the lift threshold, with `clean` counts and `hits` per toxic example."""
    keyed_examples = examples.selectExpr(
        "text", "if(toxic, xxhash64(text), NULL) AS example"
    )
    word_counts = store(
        map_partitions(
            keyed_examples, _count_words, "example long, word string, count long"
        )
    )
    stems = [
        F.when(
            F.length("word") >= n,
            F.concat(F.left("word", F.lit(n)), F.lit(_STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    ]
    term = F.explode(F.array_compact(F.array("word", *stems)))

    label_counts = word_counts.selectExpr(
        "word", "if(example IS NULL, 0, count) AS toxic", "count - toxic AS clean"
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    toxic_total, clean_total = (total or 1 for total in label_counts.agg(*sums).first())
    term_counts = (
        label_counts.groupBy("word")
        .agg(*sums)
        .withColumn("term", term)
        .groupBy("term")
        .agg(*sums)
    )
    high_lift_terms = term_counts.filter(
        F.col("toxic") / toxic_total >= _MIN_LIFT * (F.col("clean") + 1) / clean_total
    )
    candidates = F.broadcast(
        high_lift_terms.orderBy(F.desc("toxic"), "term").limit(max_terms).drop("toxic")
    )

    toxic_matches = (
        word_counts.filter("example IS NOT NULL")
        .withColumn("term", term)
        .join(candidates, "term")
    )
    hits = F.expr("map_from_entries(collect_list(struct(example, count))) AS hits")
    counts_by_example = toxic_matches.groupBy("term", "clean", "example").agg(
        F.sum("count").alias("count")
    )
    return (
        counts_by_example.groupBy("term", "clean")
        .agg(hits)
        .filter("size(hits) > 1")
        .collect()
    )


def _select_terms(candidates: list[Row]) -> dict[str, float]:
    """Select terms that cover the toxic examples, and return each with its precision as the weight.

    Uses lazy greedy selection: each step picks the term with the largest precision-weighted gain in the
    examples' log hit counts. A word that only co-occurs with insults gains little once those are selected.
    """
    clean_counts = {row.term: row.clean for row in candidates}
    hits = defaultdict(Counter, {row.term: Counter(row.hits) for row in candidates})
    coverage = Counter()
    selected = {}

    def precision(term: str) -> float:
        return hits[term].total() / (hits[term].total() + clean_counts[term] + 1)

    def get_covering_stems(term: str) -> list[str]:
        return _matching_terms(term.removesuffix(_STEM_WILDCARD))[
            term.endswith(_STEM_WILDCARD) :
        ]

    def update_coverage(term: str) -> None:
        term_hits = hits.pop(term, Counter())
        coverage.update(term_hits)
        for stem in get_covering_stems(term):
            hits[stem] -= term_hits

    def make_heap_entry(term: str) -> tuple:
        coverage_gain = math.fsum(
            min(math.log1p(count / (1 + coverage[example_id])), 1)
            for example_id, count in hits[term].items()
        )
        gain = (
            coverage_gain * precision(term)
            if selected.keys().isdisjoint(get_covering_stems(term))
            else 0
        )
        return -gain, term.endswith(_STEM_WILDCARD), -len(term), term

    for word in CLASS_WORDS[INSULT].split():
        update_coverage(word)
    heap = sorted(map(make_heap_entry, clean_counts))
    while heap and -heap[0][0] >= _MIN_GAIN:
        term = heap[0][-1]
        if (updated_entry := make_heap_entry(term)) == heapq.heappop(heap):
            selected[term] = precision(term)
            update_coverage(term)
        else:
            heapq.heappush(heap, updated_entry)
    return selected
