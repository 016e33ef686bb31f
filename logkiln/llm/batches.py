"""Helpers for applying NumPy functions to a column's Arrow batches, in slices that bound task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_SIZE = 2**18
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed overhead added to each value's size, which also caps the number of tiny values in a slice.
_VALUE_OVERHEAD = 256

BatchFunction = Callable[[pa.Array], Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Several copies of a batch and its result are held off-heap. Spark reads the setting at execution time, so it is left
    set on the session. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: BatchFunction,
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to `input_col`, a non-null string or array column.

    `batch_fn` receives slices of about `slice_size` total bytes or elements and returns one sequence per new column.
    Only `input_col` is serialized to the Python worker.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_slice(values: pa.Array) -> pa.Array:
        columns = zip(batch_fn(values), fields, strict=True)
        return pa.StructArray.from_arrays(
            [_to_arrow_array(column, field.type) for column, field in columns],
            fields=fields,
        )

    @F.arrow_udf(result_type)
    def process_batch_udf(batch: pa.Array) -> pa.Array:
        sizes = (
            pc.list_value_length(batch)
            if pa.types.is_list(batch.type)
            else pc.binary_length(batch)
        )
        slices = slice_by_size(sizes.to_numpy() + _VALUE_OVERHEAD, slice_size)
        return pa.concat_arrays(
            [process_slice(batch[row_slice]) for row_slice in slices]
        )

    result = process_batch_udf(input_col)
    return df.withColumns({name: result[name] for name in result_type.names})


def _to_arrow_array(column: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose `sizes` sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert `sizes` to Arrow-style offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element after flattening lists of the given `sizes`."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
