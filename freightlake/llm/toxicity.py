"""Score texts for toxicity using compression distance.

Each window of a text is compressed with two dictionaries, trained on toxic and non-toxic text. The
difference in compressed size is mapped to a toxicity probability, calibrated on texts held out
from dictionary training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freightlake.llm.batches import apply_text_udf
from freightlake.llm.compression_distance import DictionaryPair, tokenize_words
from freightlake.llm.frames import repartition_if_small, with_struct_fields
from freightlake.llm.logistic import fit_logistic, sigmoid, with_intercept
from freightlake.llm.sampling import Sample, SampleSize, draw_stratified_sample
from freightlake.llm.words import Words, window_hashes

_FOLDS = 3
# Bin edges for a window's compression savings, in bytes.
_SAVING_THRESHOLDS = (1, 2, 3, 4, 6)
_RIDGE = 0.3
_SKETCH_WORDS = 5
_SKETCH_SIZE = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, per-bin log-likelihood ratios, and a logistic calibration."""

    dictionaries: DictionaryPair
    window_evidence: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def from_sample(cls, sample: Sample) -> "ToxicityModel":
        """Fit a model on texts with binary toxicity labels."""
        sample = sample[_near_dedup_mask(tokenize_words(sample.texts))]
        words = tokenize_words(sample.texts)
        is_toxic = sample.labels.astype(bool)
        window_bins = _classify_out_of_fold(words, is_toxic)
        evidence = _estimate_window_evidence(window_bins, is_toxic)
        weights = sample.weights * len(sample) / max(sample.weights.sum(), 1)
        coefficients = fit_logistic(
            _max_run_evidence(window_bins, evidence), is_toxic, weights, _RIDGE
        )
        return cls(DictionaryPair.train(words, is_toxic), evidence, coefficients)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a chunk."""
        features = _max_run_evidence(
            _classify_windows(self.dictionaries, tokenize_words(texts)),
            self.window_evidence,
        )
        return sigmoid((features * self.coefficients).sum(axis=1))


def fit_toxicity_model(
    documents: DataFrame, labels_df: DataFrame, sample_size: SampleSize = SampleSize()
) -> ToxicityModel:
    """Fit a model on a stratified sample of the labelled ``documents`` (``doc_id``, ``text``).

    ``labels_df`` has ``doc_id`` and ``toxic``, which is 1, 0 or null. Training needs examples of
    both classes; otherwise every text gets the same score.
    """
    labels_df = labels_df.select("doc_id", col("toxic").cast("boolean").alias("label"))
    return ToxicityModel.from_sample(
        draw_stratified_sample(documents, labels_df, sample_size)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the toxicity probability of each row's full ``text``.

    A toxic passage is not diluted by the surrounding text. Empty or null text scores the same as
    text with no evidence of toxicity. Identical texts and duplicate rows get the same score.
    """
    score = apply_text_udf(lambda texts: [model.scores(texts)], "score double")
    return with_struct_fields(repartition_if_small(documents), score)


def _classify_windows(dictionaries: DictionaryPair, words: Words) -> list[np.ndarray]:
    """Bin each text's windows by compression savings."""
    savings, offsets = dictionaries.savings(words)
    return np.split(np.digitize(savings, _SAVING_THRESHOLDS), offsets[1:])[:-1]


def _classify_out_of_fold(words: Words, is_toxic: np.ndarray) -> list[np.ndarray]:
    """Bin each text's windows using dictionaries trained on the other folds."""
    bins_by_fold = []
    for fold in range(_FOLDS):
        is_held_out = words.owners % _FOLDS == fold
        dictionaries = DictionaryPair.train(words.only(~is_held_out), is_toxic)
        bins_by_fold.append(_classify_windows(dictionaries, words.only(is_held_out)))
    return [
        bins_by_fold[text_index % _FOLDS][text_index]
        for text_index in range(len(is_toxic))
    ]


def _estimate_window_evidence(
    window_bins: list[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Estimate each bin's toxic vs. non-toxic log-likelihood ratio, non-decreasing in savings."""
    counts = np.zeros((2, len(_SAVING_THRESHOLDS) + 1))
    for bins, label in zip(window_bins, is_toxic):
        counts[int(label)] += np.bincount(bins, minlength=counts.shape[1])
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1])
    non_toxic_probs, toxic_probs = counts / totals + 1 / totals.max()
    return np.maximum.accumulate(np.log(toxic_probs / non_toxic_probs))


def _max_run_evidence(
    window_bins: list[np.ndarray], window_evidence: np.ndarray
) -> np.ndarray:
    """Build calibration features from the maximum subarray sum of each text's window evidence."""
    max_sums = []
    for bins in window_bins:
        prefix_sums = np.append(0, np.cumsum(window_evidence[bins]))
        max_sums.append((prefix_sums - np.minimum.accumulate(prefix_sums)).max())
    return with_intercept(np.array(max_sums))


def _near_dedup_mask(words: Words) -> np.ndarray:
    """Mask out near-duplicates, which would make every word of a repeated toxic text look toxic."""
    hashes, first_index_by_sketch = words.hashes(), {}
    for text_index, word_hashes in enumerate(np.split(hashes, words.bounds[1:])[:-1]):
        shingle_hashes = window_hashes(
            word_hashes, max(1, min(_SKETCH_WORDS, len(word_hashes)))
        )
        first_index_by_sketch.setdefault(
            np.sort(shingle_hashes)[:_SKETCH_SIZE].tobytes(), text_index
        )
    return np.isin(np.arange(len(words.counts)), list(first_index_by_sketch.values()))
