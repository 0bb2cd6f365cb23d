"""Language identification with a fastText-style subword classifier.

Each text is represented by the mean embedding of its hashed subwords and classified by a linear
softmax layer. See Joulin et al., "Bag of tricks for efficient text classification", EACL 2017.
"""

import string
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from freightlake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from freightlake.llm.batches import apply_text_udf
from freightlake.llm.frames import repartition_if_small, with_struct_fields
from freightlake.llm.sampling import Sample, SampleSize, draw_stratified_sample
from freightlake.llm.words import NOT_ALPHANUMERIC, Words

UNDETERMINED = "und"

_NOT_LETTERS = NOT_ALPHANUMERIC + string.digits.encode()
_MAX_SUBWORD_LENGTH = 5
_BUCKET_BITS = 17
_DIMENSIONS = 16
_TRAINING_BATCH_SIZE = 128
_MAX_TRAINING_PASSAGE_LENGTH = 64
_LEARNING_RATE = 1.0
_HOLDOUT_INTERVAL = 5
_CALIBRATION_PASSAGES = 2_000
_MAX_CALIBRATION_PASSAGE_LENGTH = 256
# The holdout set has only known languages, so calibration alone would accept many unknown ones.
_MIN_THRESHOLD = 0.75


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings (dimension x bucket), softmax weights and calibration parameters.

    A mean embedding does not reflect how much evidence supports it, so logits are scaled by
    ``sharpness`` for long texts and by half of that for texts of ``half_length`` subwords.
    """

    languages: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    min_score: float = _MIN_THRESHOLD

    @classmethod
    def from_sample(
        cls, sample: Sample, steps_per_language: int, precision: float
    ) -> "LanguageModel":
        """Train and calibrate a model on texts labelled with their language."""
        languages, first_indices = np.unique(sample.labels, return_index=True)
        is_holdout = np.arange(len(sample)) % _HOLDOUT_INTERVAL == 0
        is_holdout[first_indices] = False

        rng = np.random.default_rng(0)
        weights = rng.normal(size=(_DIMENSIONS, len(languages))).astype(np.float32)
        model = cls(
            languages, np.zeros((_DIMENSIONS, 2**_BUCKET_BITS), np.float32), weights
        )
        model._descend(sample[~is_holdout], steps_per_language * len(languages), rng)
        return model._calibrated(sample[is_holdout], precision, rng)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its probability and whether that meets ``min_score``."""
        subwords = _Subwords.of(texts)
        word_vectors = self._totals(subwords.buckets, subwords.bounds)
        lengths = segment_sums(
            np.diff(subwords.bounds)[subwords.places], subwords.text_bounds
        )
        totals = [
            segment_sums(column[subwords.places], subwords.text_bounds)
            for column in word_vectors.T
        ]
        means = np.column_stack(totals) / np.maximum(lengths, 1)[:, None]
        probs = self._chances(means, lengths)
        scores = probs.max(axis=1)
        return self.languages[probs.argmax(axis=1)], scores, scores >= self.min_score

    def _totals(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum the embeddings of each list of buckets."""
        return np.array(
            [segment_sums(row[buckets], offsets, np.float32) for row in self.embeddings]
        ).T

    def _chances(self, means: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        logit_scale = self.sharpness * lengths / (lengths + self.half_length)
        return _softmax(
            np.einsum("td,dl->tl", means, self.weights) * logit_scale[:, None]
        )

    def _descend(self, sample: Sample, steps: int, rng: np.random.Generator) -> None:
        """Train in place with mini-batch SGD on passages, decaying the learning rate linearly to zero."""
        subwords = _Subwords.of(sample.texts)
        if not len(subwords.places):
            return
        targets = np.searchsorted(self.languages, sample.labels)
        for learning_rate in np.linspace(
            _LEARNING_RATE, 0, steps, endpoint=False
        ).tolist():
            text_indices, buckets, offsets = subwords.draw(
                _TRAINING_BATCH_SIZE, _MAX_TRAINING_PASSAGE_LENGTH, rng
            )
            lengths = np.diff(offsets)
            means = self._totals(buckets, offsets) / lengths[:, None]
            errors = _softmax(means @ self.weights)
            errors[np.arange(len(text_indices)), targets[text_indices]] -= 1
            updates = (
                -learning_rate * errors @ self.weights.T / lengths[:, None]
            ).astype(np.float32)
            self.weights[:] -= learning_rate * means.T @ errors / len(text_indices)
            for row, update in zip(self.embeddings, updates.T):
                np.add.at(row, buckets, np.repeat(update, lengths))

    def _calibrated(
        self, sample: Sample, precision: float, rng: np.random.Generator
    ) -> "LanguageModel":
        subwords = _Subwords.of(sample.texts)
        if not len(subwords.places):
            return self
        text_indices, buckets, offsets = subwords.draw(
            _CALIBRATION_PASSAGES, _MAX_CALIBRATION_PASSAGE_LENGTH, rng
        )
        targets = np.searchsorted(self.languages, sample.labels)[text_indices]
        lengths = np.diff(offsets)
        means = self._totals(buckets, offsets) / lengths[:, None]

        def log_likelihood(model: LanguageModel) -> float:
            target_probs = model._chances(means, lengths)[
                np.arange(len(targets)), targets
            ]
            return np.log(target_probs + 1e-9).sum()

        grid = product(np.geomspace(0.25, 8, 11), np.geomspace(1, 256, 9))
        best_model = max(
            (replace(self, sharpness=s, half_length=h) for s, h in grid),
            key=log_likelihood,
        )
        probs = best_model._chances(means, lengths)
        threshold = _find_precision_threshold(
            probs.max(axis=1), probs.argmax(axis=1) == targets, precision
        )
        return replace(best_model, min_score=max(threshold, _MIN_THRESHOLD))


def fit_language_model(
    documents: DataFrame,
    sample_size: SampleSize = SampleSize(max_bytes=6 * 2**20),
    steps_per_language: int = 100,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a model on a sample of the ``documents`` (``doc_id``, ``text``) that have a ``lang``.

    A fifth of the sample is held out to calibrate the scores and to choose the model's
    ``min_score`` so that accepted predictions reach the target ``precision``.
    """
    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    sample = draw_stratified_sample(documents, labels, sample_size)
    return LanguageModel.from_sample(sample, steps_per_language, precision)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full ``text``, adding ``lang_pred``, ``score`` and ``is_reliable``.

    The score is the calibrated probability that the prediction is correct. Scores below the model's
    ``min_score`` are flagged as unreliable. Ties are broken by language name, and duplicate rows get
    the same prediction. If the text is null or has no letters, or the model has no languages, the
    prediction is ``und`` with score 0.
    """
    schema = "lang_pred string, score double, is_reliable boolean"
    prediction = struct(lit(UNDETERMINED), lit(0.0), lit(False)).cast(
        f"struct<{schema}>"
    )
    if len(model.languages):
        has_letter = col("text").rlike(r"\p{L}")
        prediction = when(has_letter, apply_text_udf(model.judge, schema)).otherwise(
            prediction
        )
    return with_struct_fields(repartition_if_small(documents), prediction)


@dataclass(frozen=True)
class _Subwords:
    """Hash ``buckets`` per distinct word, and the vocabulary index (``places``) of each word in the texts."""

    buckets: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Subwords":
        """Hash the byte n-grams (n = 2 to 5) of each word, padded with a space on both sides."""
        words = Words.of(texts, _NOT_LETTERS, lower=True)
        vocabulary, word_ids = words.distinct()
        content, offsets = Words(vocabulary, np.array([0, len(vocabulary)])).spaced()
        padded_bytes = np.frombuffer(
            b" " + content + b" " * _MAX_SUBWORD_LENGTH, np.uint8
        )
        num_positions = offsets[-1]
        remaining_bytes = offsets[1:][parent_indices(offsets)] - np.arange(
            num_positions
        )

        hashes = np.empty((num_positions, _MAX_SUBWORD_LENGTH), np.uint32)
        hash_state = np.ones(num_positions, np.uint32)
        for i in range(_MAX_SUBWORD_LENGTH):
            hash_state = (hash_state ^ padded_bytes[i : i + num_positions]) * np.uint32(
                0x9E3779B1
            )
            hashes[:, i] = hash_state >> (32 - _BUCKET_BITS)
        within_word = remaining_bytes[:, None] >= np.arange(1, _MAX_SUBWORD_LENGTH)
        bucket_offsets = sizes_to_offsets(
            np.minimum(remaining_bytes, _MAX_SUBWORD_LENGTH - 1)
        )[offsets]
        return cls(
            hashes[:, 1:][within_word].astype(np.intp),
            bucket_offsets,
            word_ids,
            words.bounds,
        )

    def draw(
        self, num_passages: int, max_words: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample random passages, mostly short, and return their text indices, buckets and offsets."""
        word_counts = np.diff(self.text_bounds)
        text_indices = rng.choice(np.flatnonzero(word_counts), num_passages)
        lengths = np.minimum(
            (max_words ** rng.random(num_passages)).astype(int),
            word_counts[text_indices],
        )
        starts = self.text_bounds[text_indices] + rng.integers(
            word_counts[text_indices] - lengths + 1
        )
        word_ids = self.places[concat_ranges(starts, lengths)]
        subword_counts = self.bounds[word_ids + 1] - self.bounds[word_ids]
        buckets = self.buckets[concat_ranges(self.bounds[word_ids], subword_counts)]
        return (
            text_indices,
            buckets,
            sizes_to_offsets(subword_counts)[sizes_to_offsets(lengths)],
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _find_precision_threshold(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest score threshold that achieves the target precision."""
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    return float(scores[order][meets_precision].min(initial=1.0))
