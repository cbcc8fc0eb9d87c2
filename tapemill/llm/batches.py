"""Helpers for running Arrow UDFs on size-bounded chunks and converting ragged arrays between Arrow and NumPy."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**21


def spark_schema(schema: pa.Schema) -> StructType:
    """Convert an Arrow schema to a Spark schema."""
    return from_arrow_schema(schema)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch at row boundaries into chunks of about ``CHUNK_BYTES`` to bound a task's working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def annotate(
    df: DataFrame,
    func: Callable[..., pa.RecordBatch],
    schema: pa.Schema,
    inputs: Sequence[Column | str] = ("text",),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``inputs``, the first of which must be text.

    Only the input columns are sent to Python. Existing columns with the same names as the new ones are replaced.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        batches = [
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF as nondeterministic so that filter pushdown does not evaluate it twice.
    result = arrow_udf(apply_in_chunks, spark_schema(schema)).asNondeterministic()(
        *inputs
    )
    temp_col = "_" * (1 + max(map(len, df.columns)))
    fields = {name: col(temp_col)[name] for name in schema.names}
    return df.withColumn(temp_col, result).withColumns(fields).drop(temp_col)


def annotate_texts(
    docs: DataFrame, func: Callable[[str], tuple], schema: pa.Schema
) -> DataFrame:
    """Like ``annotate``, but apply ``func`` to each ``text`` value. Null text is treated as empty."""

    def apply_to_texts(texts: pa.Array) -> pa.RecordBatch:
        values = [func(text or "") for text in texts.to_pylist()]
        return pa.RecordBatch.from_struct_array(pa.array(values, pa.struct(schema)))

    return annotate(docs, apply_to_texts, schema)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search an ascending array, returning a mask of the targets found and their positions in the array."""
    positions = np.searchsorted(sorted_values, targets)
    found = positions < len(sorted_values)
    found[found] = sorted_values[positions[found]] == targets[found]
    return found, positions[found]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment between offsets as a binary value, which Spark transfers much faster than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into a flat numeric array and its row offsets."""
    array = column.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
