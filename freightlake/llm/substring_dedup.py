"""Substring deduplication: remove passages that already occur in an earlier document.

Every window of consecutive words gets a Rabin-Karp hash. Spark finds the first document for each
hash, and matching windows in later documents are merged into the intervals to remove.

A second, independent hash partitions the windows into buckets, and two windows match only if both
hashes agree. Since the bucket count grows with the corpus, the false-positive probability per
window stays at the bucket size divided by 2**64. Each bucket's windows are shuffled as arrays,
which takes fewer bytes and far less time than one row per window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline_outer,
    sort_array,
)

from freightlake.llm.arrays import to_list_array, interval_mask, hash_isin, segment_sums
from freightlake.llm.batches import iter_chunk_slices, apply_text_udf
from freightlake.llm.frames import (
    temp_column_name,
    repartition_if_small,
    materialize_to_scratch,
    text_or_empty,
    with_struct_fields,
)
from freightlake.llm.words import WORD_SPANS_TYPE, Words, window_hashes
from freightlake.operators.skew import shuffle_partitions

_BUCKET_BASE = 0xD6E8FEB86659FD93
_WINDOW_BUCKET_SCHEMA = (
    "bucket int, is_known_repeat boolean,"
    " hash array<long>, doc_id array<long>, checksum array<int>, start array<int>"
)
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {WORD_SPANS_TYPE}, kept_text binary"
)


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Deduplicate passages across ``documents`` (``doc_id``, ``text``), adding result columns.

    Text is split on ASCII whitespace and words are compared exactly. A word is removed if it is
    part of ``window`` consecutive words that also occur in a document with a smaller id. The new
    columns are ``n_words``, ``n_removed``, the maximal ``removed_spans``, and ``kept_text``, the
    remaining words joined by single spaces.

    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching and keep all their words. Null text is treated as empty.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    documents = repartition_if_small(documents)
    id_col = temp_column_name()
    checksum_col = temp_column_name()
    starts_col = temp_column_name()
    repeats = materialize_to_scratch(_find_repeated_windows(documents, window)).toDF(
        id_col, checksum_col, starts_col
    )
    keyed = documents.withColumns(
        {id_col: col("doc_id").cast("long"), checksum_col: _text_checksum()}
    )
    joined = keyed.join(repeats, [id_col, checksum_col], "left")
    result = with_struct_fields(
        joined,
        apply_text_udf(
            partial(_remove_repeated_spans, window=window), _RESULT_SCHEMA, starts_col
        ),
    )
    kept_text = col("kept_text").cast("string")
    return result.withColumn("kept_text", kept_text).drop(
        id_col, checksum_col, starts_col
    )


def _text_checksum() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.hash(text_or_empty()).alias("checksum")


def _find_repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return each document's start offsets of windows that also occur in an earlier document."""
    buckets = shuffle_partitions(documents.sparkSession)
    packed_windows = (
        documents.select(col("doc_id").cast("long"), _text_checksum(), text_or_empty())
        .where(col("doc_id").isNotNull())
        # Sort so that a window's first occurrence is the one to keep, even if the task is retried.
        .sortWithinPartitions("doc_id", "checksum")
        .mapInArrow(
            partial(_pack_windows, window=window, buckets=buckets),
            _WINDOW_BUCKET_SCHEMA,
        )
        .repartitionById(buckets, "bucket")
    )
    windows = packed_windows.select(
        "bucket",
        "is_known_repeat",
        inline_outer(arrays_zip("hash", "doc_id", "checksum", "start")),
    )
    first_id = F.min("doc_id").over(
        Window.partitionBy("hash", "bucket", "is_known_repeat")
    )
    return (
        windows.withColumn("first_id", first_id)
        .where(col("is_known_repeat") | (col("doc_id") > col("first_id")))
        .groupBy("doc_id", "checksum")
        .agg(sort_array(collect_list("start")).alias("starts"))
    )


def _pack_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield _bucket_windows(batch[chunk], window, buckets)


def _bucket_windows(
    documents: pa.RecordBatch, window: int, buckets: int
) -> pa.RecordBatch:
    """Pack the windows of a chunk of documents, sorted by id, into a few rows per bucket.

    Only a window's first occurrence in the chunk is bucketed by hash, so very common passages do
    not cause skew. Occurrences in later documents are known repeats and are bucketed by document.
    """
    words = Words.of(documents["text"])
    starts = words.window_starts(window)
    word_hashes = words.hashes()
    hashes = window_hashes(word_hashes, window)[starts].view(np.int64)
    bucket_keys = (
        window_hashes(word_hashes, window, _BUCKET_BASE)[starts] >> 32
    ).astype(np.int64)
    doc_indices = words.owners[starts]
    doc_ids = documents["doc_id"].to_numpy()[doc_indices]
    checksums = documents["checksum"].to_numpy()[doc_indices]

    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    is_repeat = doc_ids > doc_ids[first_indices[inverse]]
    selected = np.flatnonzero(
        is_repeat | (first_indices[inverse] == np.arange(len(hashes)))
    )
    group_keys = 2 * (
        np.where(is_repeat, doc_ids ^ checksums, bucket_keys)[selected] % buckets
    )
    group_keys = (group_keys + is_repeat[selected]).astype(
        np.min_scalar_type(2 * buckets)
    )
    order = np.argsort(group_keys, kind="stable")
    groups, group_starts = np.unique(group_keys[order], return_index=True)

    fields = {
        "hash": np.where(is_repeat, doc_ids, hashes),
        "doc_id": doc_ids,
        "checksum": checksums,
        "start": (starts - words.bounds[doc_indices]).astype(np.int32),
    }
    selected, offsets = selected[order], np.append(group_starts, len(selected))
    key_cols = {
        "bucket": (groups // 2).astype(np.int32),
        "is_known_repeat": groups % 2 == 1,
    }
    list_cols = {
        name: to_list_array(values[selected], offsets)
        for name, values in fields.items()
    }
    return pa.record_batch(key_cols | list_cols)


def _remove_repeated_spans(
    texts: pa.Array, repeated_starts: pa.ListArray, window: int
) -> tuple:
    words = Words.of(texts)
    n_repeats = repeated_starts.value_lengths().fill_null(0).to_numpy()
    is_affected = (n_repeats > 0)[words.owners]
    affected = words.only(is_affected)
    known_starts = (
        np.repeat(affected.bounds[:-1], n_repeats)
        + repeated_starts.flatten().to_numpy()
    )

    # A window repeated within a text may have been emitted only once, so find all its occurrences.
    hashes = window_hashes(affected.hashes(), window)
    hashes += affected.owners[: len(hashes)].astype(np.uint64)
    starts = affected.window_starts(window)
    starts = starts[hash_isin(hashes[starts], hashes[known_starts])]
    is_removed = np.zeros(len(words), bool)
    is_removed[is_affected] = interval_mask(starts, starts + window, len(affected))

    n_removed = segment_sums(is_removed, words.bounds, np.int64)
    return (
        words.counts,
        n_removed,
        words.spans(is_removed),
        words.only(~is_removed).joined(),
    )
