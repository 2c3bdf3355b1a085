"""Helpers for applying vectorised Python functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from siltline.functions.types import quoted
from siltline.llm.columns import exclude_columns
from siltline.llm.shipping import ship_library

# Target chunk size, in bytes for strings or elements for lists. A single larger value is never split.
CHUNK_SIZE = 2 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def map_column(
    df: DataFrame,
    column: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    added_ddl: str,
    *,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to a non-null string or array `column` and add the results as the columns in `added_ddl`."""
    ship_library(df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_columns = exclude_columns(df.columns, [*added_schema.names, *drops])
    schema = StructType(
        [*(df.schema[name] for name in passthrough_columns), *added_schema]
    )
    input_df = df.select(column, *map(quoted, passthrough_columns)).toDF(
        *(f"c{n}" for n in range(len(passthrough_columns) + 1))
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield pa.RecordBatch.from_arrays(
                    [*chunk.columns[1:], *func(chunk.column(0))], schema.names
                )
        # Python workers are reused and would otherwise retain their peak memory for the executor's lifetime.
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    values = batch.column(0)
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    _, starts, counts = np.unique(
        lengths_to_offsets(sizes.to_numpy())[1:] // CHUNK_SIZE,
        return_index=True,
        return_counts=True,
    )
    return (
        batch.slice(start, count) for start, count in zip(starts, counts, strict=True)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to Arrow-style offsets: the start of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in a string or binary array, along with the value offsets."""
    _, offset_buffer, data = values.buffers()
    start = (
        np.frombuffer(offset_buffer, np.int32, values.offset + 1)[-1]
        if len(values)
        else 0
    )
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(data or b"", np.uint8)[start : start + offsets[-1]], offsets
