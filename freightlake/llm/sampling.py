"""Size-limited stratified sampling of labelled texts for training classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from freightlake.llm.frames import materialize_to_scratch, text_or_empty

_MAX_LABELS = 1_000
_MIN_TEXTS = 16


@dataclass(frozen=True)
class SampleSize:
    """Row and byte limits on the texts collected to the driver for fitting a model.

    Texts larger than a sixteenth of ``max_bytes`` are excluded.
    """

    max_rows: int = 6_000
    max_bytes: int = 12 * 2**20


@dataclass(frozen=True)
class Sample:
    """Full texts in sampling order, with labels and weights (labelled rows per sampled text)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, mask: np.ndarray) -> "Sample":
        return Sample(self.texts.filter(mask), self.labels[mask], self.weights[mask])


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def draw_stratified_sample(
    documents: DataFrame, labels: DataFrame, size: SampleSize
) -> Sample:
    """Sample ``documents`` (``doc_id``, ``text``) evenly across ``labels`` (``doc_id``, ``label``).

    Rare labels keep all their rows. Null ids and labels are skipped, rows are deduplicated, and
    the sample does not depend on how the tables are partitioned.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = dict(labels.groupBy("label").count().limit(_MAX_LABELS + 1).collect())
    if len(counts) > _MAX_LABELS:
        raise ValueError(f"there are more than {_MAX_LABELS} different labels")
    if not counts:
        return Sample(pa.array([], pa.string()), np.empty(0), np.empty(0))

    count = create_map(*(lit(item) for pair in counts.items() for item in pair))[
        col("label")
    ]
    # Approximate each row's rank in a random permutation of the rows with the same label.
    ranked = labels.withColumn("rank", uniform("doc_id", "label") * count)
    sampled = (
        ranked.where(col("rank") < 2 * size.max_rows)
        .orderBy("rank")
        .limit(size.max_rows)
    )
    candidates = materialize_to_scratch(
        documents.select("doc_id", text_or_empty())
        .join(broadcast(sampled), "doc_id")
        .where(octet_length("text") <= size.max_bytes // _MIN_TEXTS)
        .select("rank", "label", "text")
        .distinct()
    )
    table = candidates.where(
        col("rank") < _find_cutoff_rank(candidates, size)
    ).toArrow()
    table = table.sort_by([("rank", "ascending"), ("text", "ascending")])

    sample_labels = table["label"].to_numpy()
    classes, inverse, n_sampled = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    weights = np.array([counts[label] for label in classes]) / n_sampled
    return Sample(table["text"].combine_chunks(), sample_labels, weights[inverse])


def _find_cutoff_rank(candidates: DataFrame, size: SampleSize) -> float:
    text_sizes = candidates.select("rank", octet_length("text")).orderBy("rank")
    total_bytes = 0
    for i, (rank, n_bytes) in enumerate(text_sizes.limit(size.max_rows + 1).collect()):
        total_bytes += n_bytes
        if i == size.max_rows or total_bytes > size.max_bytes:
            return rank
    return float("inf")
