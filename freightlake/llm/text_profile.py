"""Text statistics that distinguish prose from spam, listings and other low-quality content."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from freightlake.llm.arrays import (
    distinct_pairs,
    hash_isin,
    parent_indices,
    segment_sums,
)
from freightlake.llm.batches import iter_chunk_slices
from freightlake.llm.logistic import with_intercept
from freightlake.llm.words import Words, flatten_bytes, window_hashes

# Byte classes to count. Non-ASCII bytes are grouped with lowercase letters, and any unlisted byte
# is counted as a symbol.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,",
    b"!?",
    b"'\"():;-",
)
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if code in members),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
_NUM_COMMON_WORDS = 200
_SHORT_WORD_BYTES = 3
_NGRAM_LENGTHS = (2, 5)
# Shrinkage for short texts: features get half weight at this word count.
_MIN_INFORMATIVE_WORDS = 10
_MIN_SPREAD = 0.01


@dataclass(frozen=True)
class TextProfile:
    """A corpus baseline: the most frequent words, and each statistic's median and spread."""

    common_words: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextProfile":
        """Build a profile from a non-empty array of texts."""
        hashes = np.concatenate(
            [Words.of(texts[chunk]).hashes() for chunk in iter_chunk_slices(texts)]
        )
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        common_words = unique_hashes[
            np.argsort(-counts, kind="stable")[:_NUM_COMMON_WORDS]
        ]
        ratios = _compute_text_stats(texts, common_words)[:, 1:]
        p10, medians, p90 = np.percentile(ratios, [10, 50, 90], axis=0)
        return cls(common_words, medians, np.maximum(p90 - p10, _MIN_SPREAD))

    @property
    def width(self) -> int:
        """The number of features per text returned by :meth:`departures`."""
        return 1 + 2 * len(self.centres)

    def departures(self, texts: pa.Array) -> np.ndarray:
        """Return an intercept and each statistic's deviations above and below the baseline."""
        stats = _compute_text_stats(texts, self.common_words)
        word_counts, ratios = stats[:, :1], stats[:, 1:]
        deviations = (ratios - self.centres) / self.spreads
        # Treat deviations within one spread as noise to avoid overfitting small training sets.
        log_deviations = np.log(np.maximum(np.hstack([deviations, -deviations]), 1))
        return with_intercept(
            log_deviations * word_counts / (word_counts + _MIN_INFORMATIVE_WORDS)
        )


def _compute_text_stats(texts: pa.Array, common_words: np.ndarray) -> np.ndarray:
    """Return one row per text: its word count followed by ratios in [0, 1]."""
    return np.vstack(
        [
            _compute_chunk_stats(texts[chunk], common_words)
            for chunk in iter_chunk_slices(texts)
        ]
    )


def _compute_chunk_stats(texts: pa.Array, common_words: np.ndarray) -> np.ndarray:
    words = Words.of(texts)
    lines = Words.of(texts, b"\r\n")
    hashes = words.hashes()
    is_short = np.diff(flatten_bytes(words.spellings)[1]) <= _SHORT_WORD_BYTES
    bigram_starts = words.window_starts(2)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[bigram_starts] = hashes[bigram_starts] == hashes[bigram_starts + 1]
    word_masks = (is_short, is_repeated, hash_isin(hashes, common_words))
    return np.column_stack(
        [
            words.counts,
            _byte_class_ratios(texts),
            *(
                segment_sums(mask, words.bounds) / np.maximum(words.counts, 1)
                for mask in word_masks
            ),
            *(
                _repeated_ngram_ratio(words, hashes, length)
                for length in _NGRAM_LENGTHS
            ),
            _repeated_ngram_ratio(lines, lines.hashes(), 1),
        ]
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    content, offsets = flatten_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = parent_indices(offsets) * num_classes + np.frombuffer(
        content.translate(_BYTE_TO_CLASS), np.uint8
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _repeated_ngram_ratio(words: Words, hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that already occurred earlier in that text."""
    starts = words.window_starts(length)
    ngram_hashes = (window_hashes(hashes, length)[starts] >> 33).astype(np.int64)
    text_indices, _ = distinct_pairs(words.owners[starts], ngram_hashes)
    ngram_counts = np.maximum(words.counts - length + 1, 0)
    return (
        ngram_counts - np.bincount(text_indices, minlength=len(ngram_counts))
    ) / np.maximum(ngram_counts, 1)
