"""Split documents into training sequences whose lengths are powers of two.

A document of 5,000 tokens becomes sequences of 2048, 2048, 512, 256, 128 and 8. Sequences are
bucketed by length, so a batch drawn from one bucket needs no padding, and no sequence crosses a
document boundary. See Pouransari et al., "Dataset Decomposition", NeurIPS 2024.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, floor, lit, row_number

from freightlake.llm.arrays import to_binary_array, sizes_to_offsets, parent_indices
from freightlake.llm.batches import iter_chunk_slices
from freightlake.llm.frames import (
    temp_column_name,
    repartition_if_small,
    materialize_to_scratch,
    text_or_empty,
)
from freightlake.llm.sampling import uniform
from freightlake.llm.tokenization import TOKEN_ID_DTYPE, TextEncoder
from freightlake.llm.words import flatten_bytes
from freightlake.operators.skew import shuffle_partitions

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_PARTS_PER_PARTITION = 16
# Caps the collected and broadcast counts at 2 MiB per bucket.
_MAX_PARTS = 2**17


def decompose_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and split each into pieces, longest first.

    ``end_id`` is appended to every document, so empty or null text yields a single one-token piece.
    Each piece has its ``doc_id``, its ``start`` and ``length`` in tokens, the document's token count
    ``doc_tokens``, and its ``token_ids`` as little-endian uint32. Every row is processed, including
    duplicates and rows with a null id. The tokenizer file only needs to exist on the driver.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    split_batches = partial(
        _tokenize_and_split, definition=definition, end_id=end_id, max_length=max_length
    )
    texts = repartition_if_small(documents).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    return texts.mapInArrow(split_batches, _PIECE_SCHEMA)


def bucket_sequences(pieces: DataFrame, parts: int | None = None) -> DataFrame:
    """Assign each piece to its own sequence, adding a ``sequence_id`` and an ``offset`` of 0.

    Ids are consecutive from 0 across length buckets, longest first. Within a bucket the order is
    pseudo-random but deterministic. To avoid sending a whole bucket to one task, each bucket is
    split into ``parts`` ranges that are numbered separately. By default ``parts`` scales with the
    number of shuffle partitions; its value does not affect the ids.
    """
    if parts is None:
        parts = min(
            _PARTS_PER_PARTITION * shuffle_partitions(pieces.sparkSession), _MAX_PARTS
        )
    if not 1 <= parts <= _MAX_PARTS:
        raise ValueError(f"parts must be from 1 to {_MAX_PARTS}")
    pieces = materialize_to_scratch(pieces)
    part_col = temp_column_name()
    first_id_col = temp_column_name()
    key_cols = ["doc_id", "start", "doc_tokens"]
    sort_key = uniform(*key_cols)
    pieces = pieces.withColumn(
        part_col, floor(sort_key * parts) - col("length") * parts
    )

    sizes = pieces.groupBy(part_col).count().toArrow().sort_by(part_col)
    part_offsets = pa.table(
        {
            part_col: sizes[part_col],
            first_id_col: sizes_to_offsets(sizes["count"].to_numpy())[:-1],
        }
    )
    rank = row_number().over(Window.partitionBy(part_col).orderBy(sort_key, *key_cols))
    return (
        pieces.join(
            broadcast(pieces.sparkSession.createDataFrame(part_offsets)), part_col
        )
        .withColumns(
            {"sequence_id": col(first_id_col) + rank - 1, "offset": lit(0).cast("long")}
        )
        .drop(part_col, first_id_col)
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = TextEncoder(definition)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            token_bytes, byte_offsets = flatten_bytes(
                encoder.encode(batch["text"][chunk])
            )
            token_offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
            token_ids = np.insert(
                np.frombuffer(token_bytes, TOKEN_ID_DTYPE), token_offsets[1:], end_id
            )
            yield _build_piece_batch(
                batch["doc_id"][chunk],
                token_ids,
                np.diff(token_offsets) + 1,
                max_length,
            )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Build a record batch of pieces from the documents' concatenated token ids."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_tokens[:, None] // bucket_lengths
    piece_counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(bucket_lengths, len(doc_tokens)), piece_counts.ravel())
    doc_indices = parent_indices(sizes_to_offsets(piece_counts.sum(axis=1)))
    offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": to_binary_array(
                token_ids, offsets * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )
