"""Vectorized word tokenization for chunks of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from freightlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    interval_mask,
    parent_indices,
)

# Word separators. All are ASCII, so multi-byte characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Half-open [start, end) ranges of word indices within a text.
WORD_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass
class Words:
    """The UTF-8 words of multiple texts, stored in one flat array.

    Text ``i`` starts at word offset ``bounds[i]``, and ``owners`` maps each word to its text index.
    """

    spellings: pa.LargeBinaryArray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        self.owners = parent_indices(self.bounds)

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split texts on runs of ``separators``. ``lower`` lowercases ASCII letters only."""
        content, text_offsets = flatten_bytes(texts)
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(content.translate(word_byte_table), bool)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = text_offsets[text_offsets < len(content)]
        is_word_start[text_starts] = is_word_byte[text_starts]

        word_bytes = (content.lower() if lower else content).translate(None, separators)
        words = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        return cls(words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets))

    def __len__(self) -> int:
        return len(self.spellings)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.spellings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(vocabulary))[indices]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.bounds[1:][self.owners]
        )

    def only(self, mask: np.ndarray) -> "Words":
        """Filter words by a boolean mask, preserving text boundaries."""
        return Words(
            self.spellings.filter(pa.array(mask)), sizes_to_offsets(mask)[self.bounds]
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return _join_words(self.spellings, self.bounds)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined by spaces, and their byte offsets plus a past-the-end offset."""
        sizes = pc.binary_length(self.spellings).to_numpy()
        return _join_words(self.spellings, np.array([0, len(self)]))[
            0
        ].as_py(), sizes_to_offsets(sizes + 1)

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words selected by ``mask``, as ``WORD_SPANS_TYPE``."""
        continues_run = mask[1:] & mask[:-1] & (self.owners[1:] == self.owners[:-1])
        first_indices = np.flatnonzero(mask & ~np.append(False, continues_run))
        last_indices = np.flatnonzero(mask & ~np.append(continues_run, False))
        text_offsets = self.bounds[self.owners[first_indices]]
        runs = pa.StructArray.from_arrays(
            [first_indices - text_offsets, last_indices + 1 - text_offsets],
            ["start", "end"],
        )
        return to_list_array(runs, np.searchsorted(first_indices, self.bounds))

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words covered by each text's ``spans`` (``WORD_SPANS_TYPE``)."""
        text_offsets = np.repeat(self.bounds[:-1], spans.value_lengths().to_numpy())
        starts, ends = (
            text_offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        return interval_mask(starts, ends, len(self))


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def window_hashes(
    hashes: np.ndarray, length: int, base: int = 0x9E3779B97F4A7C15
) -> np.ndarray:
    """Compute the Rabin-Karp rolling hash, modulo 2**64, of each window of ``length`` word hashes.

    Each window's polynomial is the difference of two prefix sums, so the cost is independent of
    window length. ``base`` must be odd.
    """
    num_windows = max(len(hashes) - length + 1, 0)
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    prefix_sums = np.cumsum(np.append(np.uint64(0), hashes * powers))
    inverse_powers = np.full(num_windows, pow(base, -1, 2**64), np.uint64).cumprod()
    return (prefix_sums[length:] - prefix_sums[:num_windows]) * inverse_powers


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(words, offsets), pa.scalar(b" ", pa.large_binary())
    )
