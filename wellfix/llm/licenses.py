"""Paragraph-level detection of licence notices in documents.

A multinomial logistic regression over unigram and bigram features classifies each paragraph as a
licence family, `unknown` terms or `none`. A family is reported only if its calibrated probability
is high and the paragraph also contains most of one of that family's templates.

A paragraph ends at a blank line, or after a line that ends a sentence or is too long to have been
wrapped. This keeps a notice that is wrapped over several lines in a single paragraph.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.llm.arrays import (
    distinct_counts,
    lookup_indices,
    offsets_to_segment_ids,
    run_offsets,
)
from wellfix.llm.frames import with_arrow_columns
from wellfix.llm.license_templates import (
    NONE,
    RARE_WORD,
    UNKNOWN,
    generate_labelled_paragraphs,
    templates,
)
from wellfix.llm.words import ALPHANUMERIC, TokenizedTexts

_NOTICE_TYPE = "struct<family string, predicted string, probability double, similarity double, start long, end long>"
_WRAPPED_LINE_BYTES = 160
_SYNTHETIC_EXAMPLES_PER_CLASS = 300
_MAX_WORDS = _MAX_PAIRS = 20_000
_EPOCHS = 12
_BATCH = 128
_STEP = 0.3
_DECAY = 5e-4
# Unknown terms have no template to verify against, so reporting them requires this much classifier confidence.
_TERMS_CONFIDENCE_THRESHOLD = 0.9


@dataclass(frozen=True)
class _Grams:
    """The unigram and bigram feature vocabulary. Each bigram packs its two word ids into one integer."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def commonest(cls, tokens: TokenizedTexts) -> "_Grams":
        word_counts = pc.value_counts(tokens.spellings())
        vocabulary = word_counts.field("values").take(
            np.argsort(-word_counts.field("counts").to_numpy(), kind="stable")
        )
        vocabulary = vocabulary.filter(pc.not_equal(vocabulary, RARE_WORD.encode()))[
            :_MAX_WORDS
        ]
        bigrams, counts = distinct_counts(
            _bigrams(
                tokens.numbers(vocabulary), offsets_to_segment_ids(tokens.offsets)
            )[1]
        )
        return cls(vocabulary, bigrams[np.argsort(-counts, kind="stable")[:_MAX_PAIRS]])

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def held(
        self, tokens: TokenizedTexts, paragraph_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the binary paragraph-by-feature matrix in CSR form: sorted feature indices and row offsets."""
        word_ids = tokens.numbers(self.words)
        paragraph_ids = offsets_to_segment_ids(paragraph_offsets)
        positions, bigrams = _bigrams(word_ids, paragraph_ids)
        bigrams = lookup_indices(self.pairs, bigrams)
        rows = np.concatenate(
            [paragraph_ids[word_ids >= 0], paragraph_ids[positions[bigrams >= 0]]]
        )
        features = np.concatenate(
            [word_ids[word_ids >= 0], len(self.words) + bigrams[bigrams >= 0]]
        )
        rows, features = np.divmod(
            distinct_counts(rows * len(self) + features)[0], len(self)
        )
        return features, np.searchsorted(rows, np.arange(len(paragraph_offsets)))

    def of_texts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the feature indices of each text, treating it as a single paragraph."""
        tokens = TokenizedTexts(pa.array(texts, pa.string()), ALPHANUMERIC)
        features, offsets = self.held(tokens, tokens.offsets)
        return [features[start:end] for start, end in zip(offsets, offsets[1:])]


def _bigrams(
    word_ids: np.ndarray, paragraph_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.flatnonzero(
        (word_ids[:-1] >= 0)
        & (word_ids[1:] >= 0)
        & (paragraph_ids[:-1] == paragraph_ids[1:])
    )
    return positions, word_ids[positions] * _MAX_WORDS + word_ids[positions + 1]


def _paragraph_offsets(tokens: TokenizedTexts) -> np.ndarray:
    data = np.frombuffer(tokens.data, np.uint8)
    newlines = np.flatnonzero(data == ord("\n"))
    next_word = np.searchsorted(tokens.starts, newlines)
    ends_sentence = np.isin(
        data[newlines - 1 - (data[newlines - 1] == ord("\r"))], list(b".!?")
    )
    ends_blank_line = np.diff(next_word, prepend=-1) == 0
    ends_long_line = np.diff(newlines, prepend=-1) > _WRAPPED_LINE_BYTES
    return distinct_counts(
        np.append(
            tokens.offsets, next_word[ends_sentence | ends_blank_line | ends_long_line]
        )
    )[0]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_logistic_regression(
    rows: list[np.ndarray], labels: np.ndarray, shape: tuple[int, int], seed: int
) -> np.ndarray:
    """Fit feature-by-class weights with mini-batch AdaGrad. The last feature is the bias and is in every row."""
    weights = np.zeros(shape, np.float32)
    squared_gradients = np.full(shape, 1e-4, np.float32)
    shuffled = np.random.default_rng(seed).permutation(
        np.tile(np.arange(len(rows)), _EPOCHS)
    )
    for batch in np.array_split(shuffled, -(-len(shuffled) // _BATCH)):
        active_features, columns = np.unique(
            np.concatenate([rows[row] for row in batch]), return_inverse=True
        )
        inputs = np.zeros((len(batch), len(active_features)), np.float32)
        inputs[
            np.repeat(np.arange(len(batch)), [len(rows[row]) for row in batch]), columns
        ] = 1
        errors = _softmax(inputs @ weights[active_features])
        errors[np.arange(len(batch)), labels[batch]] -= 1
        gradient = inputs.T @ errors / len(batch) + _DECAY * weights[active_features]
        squared_gradients[active_features] += gradient**2
        weights[active_features] -= (
            _STEP * gradient / np.sqrt(squared_gradients[active_features])
        )
    return weights


@dataclass(frozen=True)
class LicenseClassifier:
    """A trained licence classifier. The calibrated `weights` have one row per feature, followed by a bias row."""

    classes: list[str]
    grams: _Grams
    weights: np.ndarray
    templates: dict[str, list[np.ndarray]]
    held_out_accuracy: float

    @classmethod
    def train(
        cls,
        labelled: DataFrame | None = None,
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> "LicenseClassifier":
        """Train on paragraphs generated from the built-in templates, plus up to `max_examples` custom examples.

        `labelled` has the columns `text` and `family`, which may be `none`, `unknown` or a new family; its
        paragraphs also serve as templates. Rows with a null are ignored. 20% of all examples are held out
        to calibrate the probabilities by temperature scaling.
        """
        custom_examples = []
        if labelled is not None:
            distinct = labelled.select("text", "family").dropna().distinct()
            custom_examples = distinct.orderBy(F.xxhash64("text", "family")).take(
                max_examples
            )
        texts, families = zip(
            *generate_labelled_paragraphs(_SYNTHETIC_EXAMPLES_PER_CLASS, seed),
            *custom_examples,
        )
        classes, labels = np.unique(families, return_inverse=True)
        grams = _Grams.commonest(TokenizedTexts(pa.array(texts), ALPHANUMERIC))
        rows = [np.append(features, len(grams)) for features in grams.of_texts(texts)]

        val_indices, train_indices = np.split(
            np.random.default_rng(seed).permutation(len(rows)), [len(rows) // 5]
        )
        weights = _fit_logistic_regression(
            [rows[row] for row in train_indices],
            labels[train_indices],
            (len(grams) + 1, len(classes)),
            seed,
        )
        logits = np.array(
            [weights[rows[row]].sum(axis=0) for row in val_indices], np.float64
        )
        true_class_index = np.arange(len(val_indices)), labels[val_indices]
        temperature = max(
            np.geomspace(0.5, 4, 25),
            key=lambda t: np.log(_softmax(logits / t)[true_class_index]).sum(),
        )

        template_features = {
            family: grams.of_texts(
                templates(family)
                + [text for text, label in custom_examples if label == family]
            )
            for family in classes.tolist()
            if family not in (NONE, UNKNOWN)
        }
        accuracy = float(np.mean(logits.argmax(axis=1) == labels[val_indices]))
        return cls(
            classes.tolist(),
            grams,
            (weights / temperature).astype(np.float32),
            template_features,
            accuracy,
        )

    def with_licenses(
        self, docs: DataFrame, min_probability: float = 0.6, min_similarity: float = 0.8
    ) -> DataFrame:
        """Add each text's `notices` in document order, and their sorted distinct families as `licenses`.

        A notice has the `predicted` class, its `probability`, the `similarity` to that class's closest
        template (the fraction of the template's unigrams and bigrams found in the paragraph), and the
        paragraph's zero-based, half-open code point range. Its `family` is `unknown` unless both scores
        meet their thresholds. A null or empty text has no notices, and duplicate rows get the same result.
        """

        def detect_notices(texts: pa.Array) -> dict:
            notices = [[] for _ in range(len(texts))]
            for text_index, features, start, end in self._suspects(texts):
                for prediction in self._verdicts(
                    features, min_probability, min_similarity
                ):
                    notices[text_index].append((*prediction, start, end))
            return {
                "notices": notices,
                "licenses": [
                    sorted({notice[0] for notice in doc_notices})
                    for doc_notices in notices
                ],
            }

        return with_arrow_columns(
            docs,
            detect_notices,
            f"licenses array<string>, notices array<{_NOTICE_TYPE}>",
            "text",
        )

    def _suspects(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, int, int]]:
        """Return the text index, features, start and end of each paragraph likely to contain licence terms."""
        tokens = TokenizedTexts(texts, ALPHANUMERIC)
        paragraph_offsets = _paragraph_offsets(tokens)
        features, offsets = self.grams.held(tokens, paragraph_offsets)
        paragraph_ids = offsets_to_segment_ids(offsets)
        run_starts = run_offsets(paragraph_ids)[:-1]
        logits = np.stack(
            [
                np.add.reduceat(column[features], run_starts) + column[-1]
                for column in self.weights.T
            ],
            axis=1,
        )
        candidates = paragraph_ids[
            run_starts[_softmax(logits)[:, self.classes.index(NONE)] < 0.5]
        ]
        starts = paragraph_offsets[candidates]
        ends = paragraph_offsets[candidates + 1]
        candidate_features = (features[offsets[i] : offsets[i + 1]] for i in candidates)
        return zip(
            tokens.text_of(starts),
            candidate_features,
            *tokens.character_ranges(starts, ends),
        )

    def _verdicts(
        self, features: np.ndarray, min_probability: float, min_similarity: float
    ) -> list[tuple]:
        """Classify a paragraph and verify the prediction against the family's templates.

        A paragraph may offer several licences, so it is reclassified without each matched family's features.
        """
        predictions = []
        while True:
            probabilities = _softmax(
                self.weights[features].sum(axis=0) + self.weights[-1]
            )
            predicted, probability = self.classes[probabilities.argmax()], float(
                probabilities.max()
            )
            similarities = [
                np.isin(template, features).mean()
                for template in self.templates.get(predicted, ())
                if len(template)
            ]
            similarity = float(max(similarities, default=0))
            if (
                probability < min_probability
                or similarity < min_similarity
                or not similarity
            ):
                is_unknown = (
                    not predictions
                    and 1 - probabilities[self.classes.index(NONE)]
                    >= _TERMS_CONFIDENCE_THRESHOLD
                )
                return (
                    [(UNKNOWN, predicted, probability, similarity)]
                    if is_unknown
                    else predictions
                )
            if any(predicted == family for family, *_ in predictions):
                return predictions
            predictions.append((predicted, predicted, probability, similarity))
            # Remove the matched family's features, except unigrams that other families also use, such as "license".
            family_features = np.concatenate(self.templates[predicted])
            other_features = np.concatenate(
                [
                    template
                    for name, group in self.templates.items()
                    if name != predicted
                    for template in group
                ]
            )
            features = np.setdiff1d(
                features,
                np.setdiff1d(
                    family_features,
                    other_features[other_features < len(self.grams.words)],
                ),
            )
