"""Encode texts with a pretrained tokenizer, caching token ids per word where possible."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from freightlake.llm.arrays import to_binary_array, to_list_array
from freightlake.llm.words import Words, flatten_bytes

# Token ids are packed into bytes as unsigned little-endian 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PROBE_TEXT = (
    " It's 12.5%,\tsaid\n\nZoë  -- twice,\r\n(!) e.g. and\vso\fon...\" ".encode()
)
_MAX_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 256
# Delimits the words in a tokenizer call so that the output can be split back into per-word ids.
_WORD_SEPARATOR = b" ~ "


class TextEncoder:
    """Produces exactly the tokenizer's ids, without special tokens, truncation or padding.

    If the tokenizer drops whitespace and splits punctuation from letters, words can be encoded
    independently. Frequent words make up most text, so caching their ids saves most of the work.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        expected_ids, self._divider = self._encode([_PROBE_TEXT, _WORD_SEPARATOR])
        self._is_by_word = (
            len(self._divider) == TOKEN_ID_DTYPE.itemsize
            and self._encode_by_word(pa.array([_PROBE_TEXT]))[0].as_py() == expected_ids
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as ``TOKEN_ID_DTYPE`` bytes."""
        if self._is_by_word:
            return self._encode_by_word(texts)
        return pa.array(
            self._encode(texts.cast(pa.large_binary()).to_pylist()), pa.large_binary()
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = Words.of(_detach_punctuation(texts))
        vocabulary, indices = words.distinct()
        token_ids = self._look_up(vocabulary.to_numpy(zero_copy_only=False)).take(
            indices
        )
        return pc.binary_join(
            to_list_array(token_ids, words.bounds), pa.scalar(b"", pa.large_binary())
        )

    def _look_up(self, words: np.ndarray) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        cached_ids = pa.array(list(map(self._known.get, words)), pa.large_binary())
        cache_misses = words[
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        ].tolist()
        batches = (
            cache_misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        new_ids = list(chain.from_iterable(map(self._encode_words, batches)))
        self._known.update(zip(cache_misses, new_ids))
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(new_ids, pa.large_binary())
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        (joined_ids,) = self._encode([_WORD_SEPARATOR.join(words)])
        ids_per_word = joined_ids.split(self._divider)
        # A word's ids may include the separator id, causing extra splits. If so, encode separately.
        return ids_per_word if len(ids_per_word) == len(words) else self._encode(words)

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a period or comma to reduce distinct words."""
    content, offsets = flatten_bytes(texts)
    codes = np.frombuffer(content, np.uint8)
    positions = np.flatnonzero((codes[1:] == ord(".")) | (codes[1:] == ord(","))) + 1
    positions = positions[
        (codes[positions - 1] >= ord("a")) & (codes[positions - 1] <= ord("z"))
    ]
    return to_binary_array(
        np.insert(codes, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )
