"""Apply NumPy functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from freightlake.llm.frames import text_or_empty

# Intermediate arrays use a few dozen bytes per byte of text, so this bounds per-task memory.
CHUNK_BYTES = 2 * 2**20


def apply_text_udf(
    func: Callable[..., Sequence], schema_ddl: str, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF that returns a struct matching ``schema_ddl``.

    ``func`` receives a chunk of texts as an Arrow array without nulls, followed by the same rows
    of ``extra_cols``. It returns one array per output field. All other columns stay in the JVM,
    where Spark can prune them.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for chunk in iter_chunk_slices(inputs[0]):
                results = func(*(column[chunk] for column in inputs))
                arrays = [
                    pc.cast(r, field.type) for r, field in zip(results, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic, or a filter on an output field would make Spark run it twice.
    return arrow_udf(process_batches, schema).asNondeterministic()(
        struct(text_or_empty(), *extra_cols)
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about ``CHUNK_BYTES``. An oversized text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])
