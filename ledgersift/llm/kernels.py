"""Apply NumPy kernels to a DataFrame in size-limited Arrow batches."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ledgersift.llm.ragged import sizes_to_offsets, row_sizes

Columns = Mapping[str, Any]

# Kernels that don't map rows one-to-one return the input row index of each output row under this key.
SOURCE_ROWS = "source rows"

_CHUNK_ROWS = 1 << 20


def _iter_slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Split `batch` on row boundaries into slices with about `size` bytes or elements in the first column."""
    slice_ids = sizes_to_offsets(row_sizes(batch.column(0)))[:-1] // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in itertools.pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
        # The memory pools would otherwise retain their peak allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for first_batch in batches:
        buffer, num_rows = [first_batch], len(first_batch)
        while (
            num_rows < _CHUNK_ROWS and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
            num_rows += len(next_batch)
        yield pa.Table.from_batches(buffer)


def _apply_to_chunks(
    batches: Iterator[pa.RecordBatch],
    kernel: Callable[[pa.Table], Columns],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pydict(columns).cast(schema)
        for columns in map(kernel, _iter_chunks(batches))
    )


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `kernel` to `df` in chunks of up to about a million rows. Intended for narrow rows."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    return df.mapInArrow(
        lambda batches: _apply_to_chunks(batches, kernel, arrow_schema), output_schema
    )


def map_slices(
    df: DataFrame,
    kernel: Callable[..., Columns],
    inputs: Sequence[Column | str],
    schema: str,
    carry: Sequence[str] = (),
    size: int = 1 << 20,
    combine: Callable[[pa.Table], Columns] | None = None,
) -> DataFrame:
    """Apply `kernel` to `inputs`, returning the `carry` passthrough columns followed by those in `schema`.

    The kernel receives one Arrow array per input, sliced so that the first holds about `size` bytes or
    elements. Its memory use therefore depends on `size` and the longest row, not on partition size.
    `combine` performs map-side aggregation of the results from multiple slices. A passthrough column
    is dropped if a kernel output has the same name.
    """
    kernel_schema = StructType.fromDDL(schema)
    carry = [name for name in carry if name.lower() not in kernel_schema.names]
    input_df = df.select(*inputs, *carry).toDF(
        *(f"c{n}" for n in range(len(inputs) + len(carry)))
    )
    carry_fields = [
        StructField(name, field.dataType)
        for name, field in zip(carry, input_df.schema[len(inputs) :])
    ]
    output_schema = StructType(carry_fields + kernel_schema.fields)
    arrow_schema = to_arrow_schema(output_schema)
    result_names = kernel_schema.names
    num_inputs = len(inputs)

    def apply_kernel(batch_slice: pa.RecordBatch) -> pa.RecordBatch:
        columns, passthrough = (
            kernel(*batch_slice.columns[:num_inputs]),
            batch_slice.columns[num_inputs:],
        )
        if SOURCE_ROWS in columns:
            passthrough = [column.take(columns[SOURCE_ROWS]) for column in passthrough]
        return pa.record_batch(
            [*passthrough, *(columns[name] for name in result_names)],
            arrow_schema.names,
        ).cast(arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            apply_kernel(batch_slice)
            for batch in batches
            for batch_slice in _iter_slices(batch, size)
        )
        return _apply_to_chunks(results, combine, arrow_schema) if combine else results

    return input_df.mapInArrow(process_partition, output_schema)


def count_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> Columns:
    """Return each distinct `key` with its total `count`."""
    codes, unique_keys = pd.factorize(keys)
    return {
        "key": unique_keys,
        "count": np.bincount(codes, counts, len(unique_keys)).astype(np.int64),
    }


def partial_counts(
    df: DataFrame, kernel: Callable[..., Columns], inputs: Sequence[Column | str]
) -> DataFrame:
    """Run `kernel` on each slice and pre-aggregate its `count_by_key` results within each task."""

    def merge_counts(table: pa.Table) -> Columns:
        return count_by_key(table["key"].to_numpy(), table["count"].to_numpy())

    return map_slices(
        df, kernel, inputs, "key bigint, count bigint", combine=merge_counts
    )
