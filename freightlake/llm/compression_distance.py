"""Classify text as toxic or ordinary by how well Zstandard dictionaries compress short windows.

Toxic content is typically a few words in otherwise ordinary text. Dictionaries trained on whole
documents differ mostly in which ordinary words they happen to contain, and that noise outweighs the
signal. The toxic dictionary is therefore trained on the discriminative fragments of toxic
documents, and the ordinary dictionary on similar fragments of ordinary documents.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from freightlake.llm.arrays import (
    sizes_to_offsets,
    distinct_pairs,
    parent_indices,
    concat_ranges,
)
from freightlake.llm.words import NOT_ALPHANUMERIC, Words

_WINDOW_WORDS = 6
_STEM_BYTES = range(4, 13)
# A toxic stem must be over this many times as frequent in toxic text as in ordinary text.
_MIN_LIFT = 20
# More documents yield more false-positive stems, so the required odds scale with document count.
_ODDS_PER_TEXT = 15
# Minimum document frequency: a single document may just cover a topic whose words share a stem.
_MIN_TEXTS = 2
_MIN_MATCH_BYTES = 4
_MAX_DICTIONARY_BYTES = 110 * 2**10
_HEADER_BYTES = 300
# The trainer needs several samples and trims both ends of its input.
_PADDING = [bytes(8)] * 4
# Added to every window and dictionary. This guaranteed match offsets the compressed block's
# overhead, so that each additional match reduces the output size.
_COMPRESSION_PREFIX = bytes(range(1, 13))


@dataclass(frozen=True)
class DictionaryPair:
    """Compression dictionaries for toxic and ordinary text. Either may be empty."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, words: Words, is_toxic: np.ndarray) -> "DictionaryPair":
        """Train both dictionaries on labelled documents tokenized by :func:`tokenize_words`."""
        vocabulary, word_ids = words.distinct()
        space, empty = pa.array([b" ", b""], pa.large_binary())
        vocabulary = pc.binary_join_element_wise(vocabulary, space, empty)
        word_ids, doc_ids = distinct_pairs(word_ids, words.owners)
        stems = _find_toxic_stems(vocabulary, word_ids, doc_ids, is_toxic, words.counts)
        markers = _count_toxic_markers(
            stems, vocabulary.take(np.unique(word_ids[is_toxic[doc_ids]]))
        )
        ordinary_words = vocabulary.take(np.unique(word_ids[~is_toxic[doc_ids]]))
        toxic_fragments = Counter(
            {b" " + marker: count for marker, count in markers.items()}
        )
        return cls(
            _train_dictionary(toxic_fragments),
            _train_dictionary(_count_benign_overlaps(tuple(markers), ordinary_words)),
        )

    def savings(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and per-document offsets.

        Windows cover every word. The toxic compressor also includes the ordinary dictionary, so
        matches common to both classes cancel out.
        """
        content, offsets = words.spaced()
        content = b" " + content + b" "
        window_counts = -(-words.counts // _WINDOW_WORDS)
        doc_ids = parent_indices(sizes_to_offsets(window_counts))
        first_words = words.bounds[doc_ids] + _WINDOW_WORDS * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        ends = (
            offsets[np.minimum(first_words + _WINDOW_WORDS, words.bounds[doc_ids + 1])]
            + 1
        )

        toxic_compressor = _build_compressor(self.toxic + self.ordinary)
        ordinary_compressor = _build_compressor(self.ordinary)
        spans = zip(offsets[first_words].tolist(), ends.tolist())
        windows = [_COMPRESSION_PREFIX + content[start:end] for start, end in spans]
        toxic_sizes, ordinary_sizes = (
            np.fromiter(
                map(len, map(compressor.compress, windows)), np.int64, len(windows)
            )
            for compressor in (toxic_compressor, ordinary_compressor)
        )
        return ordinary_sizes - toxic_sizes, sizes_to_offsets(window_counts)


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts for compression, dropping punctuation and lowercasing ASCII letters."""
    return Words.of(texts, NOT_ALPHANUMERIC, lower=True)


def _find_toxic_stems(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
    is_toxic: np.ndarray,
    doc_lengths: np.ndarray,
) -> set[bytes]:
    """Return a prefix-free set of word stems that indicate toxic text.

    A stem that ends in a space is a whole word. Any other stem matches only longer words, since
    the stem itself may be a benign word. Each distinct word is counted once per document.
    """
    toxic_total = doc_lengths[is_toxic].sum()
    ordinary_total = doc_lengths[~is_toxic].sum()
    if not toxic_total or not ordinary_total:
        return set()
    priors = np.array([[toxic_total], [ordinary_total]]) / (
        toxic_total + ordinary_total
    )
    threshold = np.log(_ODDS_PER_TEXT * np.count_nonzero(doc_lengths[is_toxic]))
    candidates = {}
    in_toxic = is_toxic[doc_ids]
    for size in _STEM_BYTES:
        is_longer = pc.greater(pc.binary_length(vocabulary), size + 1)
        stems = pc.if_else(is_longer, pc.binary_slice(vocabulary, 0, size), vocabulary)
        stems = stems.dictionary_encode()
        stem_ids = stems.indices.to_numpy()[word_ids]
        count_stems = partial(np.bincount, minlength=len(stems.dictionary))
        counts = np.array(
            [count_stems(stem_ids[in_toxic]), count_stems(stem_ids[~in_toxic])]
        )
        doc_freq = count_stems(distinct_pairs(stem_ids[in_toxic], doc_ids[in_toxic])[0])
        rates = counts / priors
        log_likelihood_ratio = (
            counts * np.log(np.maximum(rates, 1e-9) / counts.sum(axis=0))
        ).sum(axis=0)
        is_discriminative = (log_likelihood_ratio > threshold) & (
            rates[0] > _MIN_LIFT * rates[1]
        )
        for stem_id in np.flatnonzero(is_discriminative & (doc_freq >= _MIN_TEXTS)):
            candidates[stems.dictionary[stem_id].as_py()] = (
                log_likelihood_ratio[stem_id],
                size,
            )

    selected, prefixes = set(), set()
    for stem in sorted(candidates, key=candidates.get, reverse=True):
        if stem not in prefixes and selected.isdisjoint(_word_prefixes(stem)):
            selected.add(stem)
            prefixes |= _word_prefixes(stem)
    return selected


def _word_prefixes(word: bytes) -> set[bytes]:
    return {word[:size] for size in range(_STEM_BYTES.start, _STEM_BYTES.stop + 1)}


def _count_toxic_markers(stems: set[bytes], toxic_words: pa.Array) -> Counter:
    """Count the words from toxic text that start with each marker (a stem plus its next byte)."""
    return Counter(
        word[: len(stem) + 1]
        for word in toxic_words.to_numpy(zero_copy_only=False)
        for stem in stems & _word_prefixes(word)
    )


def _count_benign_overlaps(
    markers: tuple[bytes, ...], ordinary_words: pa.Array
) -> Counter:
    """Count the maximal marker substrings that also occur in benign words."""
    if not markers:
        return Counter()
    automaton = ahocorasick.Automaton()
    for marker in (b" " + marker for marker in markers):
        for start in range(len(marker)):
            for end in range(start + _MIN_MATCH_BYTES, len(marker) + 1):
                automaton.add_word(
                    marker[start:end].decode("latin-1"), marker[start:end]
                )
    automaton.make_automaton()
    words = ordinary_words.to_numpy(zero_copy_only=False)
    benign_text = b" " + b"".join(
        word for word in words if not word.startswith(markers)
    )
    matches = Counter(
        substr for _, substr in automaton.iter(benign_text.decode("latin-1"))
    )
    subsumed = {substr[1:] for substr in matches} | {substr[:-1] for substr in matches}
    return Counter(
        {substr: count for substr, count in matches.items() if substr not in subsumed}
    )


def _train_dictionary(fragments: Counter) -> bytes:
    """Train a dictionary on the fragments. The trainer selects a subset if they do not all fit."""
    if not fragments:
        return b""
    samples = [
        *_PADDING,
        *(fragment + b"\0" for fragment, _ in fragments.most_common()),
        *_PADDING,
    ]
    size = min(sum(map(len, samples)), _MAX_DICTIONARY_BYTES)
    trained = zstandard.train_dictionary(
        size + _HEADER_BYTES, samples, k=size, d=8, split_point=1
    )
    return trained.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that skips the dictionary's entropy tables, so only matches save bytes."""
    content = dictionary + _COMPRESSION_PREFIX + bytes(8)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=_STEM_BYTES.start + 1,
            search_log=6,
            write_content_size=False,
        ),
    )
