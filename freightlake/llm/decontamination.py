"""Detect benchmark contamination in documents by word n-gram matching.

Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with A to Z lowercased.
Each word is encoded as its index in the benchmark vocabulary, so matches are exact. The benchmark
is sent to the executors, so matching does not require shuffling the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from freightlake.llm.arrays import (
    to_list_array,
    interval_mask,
    distinct_pairs,
    concat_ranges,
    segment_sums,
)
from freightlake.llm.batches import apply_text_udf
from freightlake.llm.frames import (
    temp_column_name,
    repartition_if_small,
    text_or_empty,
    with_struct_fields,
)
from freightlake.llm.words import NOT_ALPHANUMERIC, WORD_SPANS_TYPE, Words
from freightlake.llm.wu_manber import PatternSet
from freightlake.runtime.scratch import IterationCheckpointer

WINDOW_WORDS = 10
SHARD_BYTES = 8 * 2**20

_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {WORD_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document's ``text`` with its overlap with ``benchmark`` (``item_id``, ``text``).

    Searches for every n-gram of ``window`` words in an item, or for the whole item if it is shorter.
    Adds ``n_words`` (the document's word count), ``n_hit`` (words covered by a match), ``hit_spans``
    (the spans of those words) and ``item_ids`` (the sorted ids of the matched items, as strings).

    Rows are processed independently, including duplicates. Empty or null text has no words and
    matches nothing. Items with a null id produce matches but are not listed. A benchmark larger than
    ``shard_bytes`` is processed in shards of about that size, which does not affect the result.
    """
    findings_col = temp_column_name()
    annotated = _add_findings(documents, findings_col, benchmark, window, shard_bytes)
    return with_struct_fields(annotated, col(findings_col)).drop(findings_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no match, unchanged."""
    findings_col = temp_column_name()
    annotated = _add_findings(documents, findings_col, benchmark, window, shard_bytes)
    return annotated.where(col(findings_col)["n_hit"] == 0).drop(findings_col)


@dataclass(frozen=True)
class _Windows:
    """Inverted index from the distinct n-grams of one length to the items that contain them."""

    patterns: PatternSet
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray, items: np.ndarray) -> "_Windows":
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        pattern_ids, items = distinct_pairs(pattern_ids.ravel(), items)
        offsets = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))
        return cls(PatternSet.of(patterns), items, offsets)

    def find(
        self, words: Words, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of matched words and the (text, item) index pairs of the matches."""
        starts, pattern_ids = self.patterns.search(word_ids)
        in_same_text = (
            words.owners[starts] == words.owners[starts + self.patterns.length - 1]
        )
        starts = starts[in_same_text]
        text_indices, pattern_ids = distinct_pairs(
            words.owners[starts], pattern_ids[in_same_text]
        )
        sizes = self.item_bounds[pattern_ids + 1] - self.item_bounds[pattern_ids]
        hit_mask = interval_mask(starts, starts + self.patterns.length, len(words))
        return (
            hit_mask,
            np.repeat(text_indices, sizes),
            self.items[concat_ranges(self.item_bounds[pattern_ids], sizes)],
        )


@dataclass(frozen=True)
class _Shard:
    """A benchmark shard, indexed per n-gram length so that short items do not slow other searches."""

    item_ids: pa.Array
    vocabulary: pa.Array
    windows: list[_Windows]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Shard":
        words = Words.of(items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
        vocabulary, word_ids = words.distinct()
        lengths = np.minimum(words.counts, window)
        windows = []
        for length in np.unique(lengths[lengths > 0]):
            starts = words.window_starts(length)
            starts = starts[lengths[words.owners[starts]] == length]
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            windows.append(_Windows.of(ngrams, words.owners[starts]))
        return cls(items["item_id"].combine_chunks(), vocabulary, windows)

    def search(self, texts: pa.Array, previous_spans: pa.ListArray) -> tuple:
        words = Words.of(texts, NOT_ALPHANUMERIC, lower=True)
        vocab_indices = pc.index_in(words.spellings, self.vocabulary)
        word_ids = vocab_indices.fill_null(len(self.vocabulary)).to_numpy()
        hit_mask = words.within(previous_spans)
        text_indices = items = np.empty(0, int)
        for windows in self.windows:
            new_hits, new_text_indices, new_items = windows.find(words, word_ids)
            hit_mask |= new_hits
            text_indices, items = distinct_pairs(
                np.r_[text_indices, new_text_indices], np.r_[items, new_items]
            )
        item_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        item_ids = to_list_array(self.item_ids.take(items), item_offsets)
        return (
            words.counts,
            segment_sums(hit_mask, words.bounds, np.int64),
            words.spans(hit_mask),
            item_ids,
        )


def _add_findings(
    documents: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    """Add the findings of all shards as one struct column."""
    if window < 1:
        raise ValueError("a window has at least one word")
    df = repartition_if_small(documents)
    checkpointer = IterationCheckpointer()
    shard_col = temp_column_name()
    spans = array().cast(WORD_SPANS_TYPE)
    item_ids = array().cast("array<string>")
    for shard_index, items in enumerate(_iter_benchmark_shards(benchmark, shard_bytes)):
        if shard_index:
            # Checkpoint between shards so that a task never holds all of them in memory.
            df = checkpointer.advance(df)
        df = df.withColumn(
            shard_col,
            apply_text_udf(_Shard.of(items, window).search, _FINDINGS_SCHEMA, spans),
        )
        all_ids = sort_array(
            array_compact(array_union(item_ids, col(shard_col)["item_ids"]))
        )
        df = df.withColumn(
            output_col, col(shard_col).withField("item_ids", all_ids)
        ).drop(shard_col)
        spans = col(output_col)["hit_spans"]
        item_ids = col(output_col)["item_ids"]
    return df


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), text_or_empty()).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / shard_bytes)
    for shard in range(num_shards):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
