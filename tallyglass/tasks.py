"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded batch slices."""

from __future__ import annotations

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyglass.arrays import differs_from_previous

# Output columns, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 3 << 20

_ARCHIVE = "tallyglass-for-workers.zip"
_SHIP_LOCK = threading.Lock()


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add or replace the columns in ``ddl`` by applying ``func`` to slices of ``input_col``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    to_batch = _make_batch_builder(ddl)

    def apply(values: pa.Array) -> pa.Array:
        batches = [to_batch(func(values[start:end])) for start, end in _slices(values)]
        return pa.concat_batches(batches).to_struct_array()

    result_col = temp_column_name()
    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter on its result.
    udf = F.arrow_udf(apply, schema).asNondeterministic()
    fields = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, udf(input_col)).withColumns(fields).drop(result_col)
    )


def map_partitions(df: DataFrame, func: PartitionFunction, ddl: str) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    ship_library(df.sparkSession)
    to_batch = _make_batch_builder(ddl)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), ddl)


def map_slices(
    df: DataFrame,
    sizing_col: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Flat-map ``func`` over batch slices, split by the byte size of ``sizing_col``."""
    return map_partitions(
        df,
        lambda batches: chain.from_iterable(
            map(func, iter_slices(batches, sizing_col))
        ),
        ddl,
    )


def map_sorted_partitions(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    func: PartitionFunction,
    ddl: str,
) -> DataFrame:
    """Repartition by ``keys`` and stream each sorted partition through ``func``. Groups can be any size."""
    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols), func, ddl
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must ensure group sizes are bounded."""
    ship_library(df.sparkSession)
    to_batch = _make_batch_builder(ddl)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(to_batch(func(group)))

    return df.groupBy(*keys).applyInArrow(apply, ddl)


def sum_arrays(
    df: DataFrame,
    sizing_col: str,
    func: Callable[[pa.RecordBatch], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum the arrays that ``func`` returns for each slice. Only the total is collected, not the partial sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sum = sum(
            map(func, iter_slices(batches, sizing_col)), np.zeros(shape)
        ).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield nonzero_indices, partial_sum[nonzero_indices]

    sums = (
        map_partitions(df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return result


def iter_slices(
    batches: Iterable[pa.RecordBatch], sizing_col: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for batch in batches
        for start, end in _slices(batch[sizing_col])
    )


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield ``(key_values, rows)`` for each run of consecutive rows with equal integer keys within a batch."""
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in keys]
        run_starts = np.flatnonzero(
            np.any([differs_from_previous(column) for column in key_columns], axis=0)
        )
        for start, end in pairwise([*run_starts.tolist(), len(batch)]):
            yield [int(column[start]) for column in key_columns], batch[start:end]


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to all Python workers, so it only needs to be installed on the submitting machine."""
    package_dir = Path(__file__).parent
    archive_path = Path(SparkFiles.getRootDirectory(), _ARCHIVE)
    with _SHIP_LOCK:
        if archive_path.exists():
            return
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))


def _make_batch_builder(ddl: str) -> Callable[[Columns], pa.RecordBatch]:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return lambda columns: pa.record_batch(list(columns), schema=schema)


def _slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row ranges of at most ``SLICE_BYTES``, not counting each range's first row."""
    if not len(values):
        return
    if pa.types.is_list(values.type):
        row_bytes = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        row_bytes = pc.binary_length(values).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(row_bytes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    for bounds in pairwise([0, *split_points.tolist(), len(values)]):
        yield bounds
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain every freed buffer.
        pa.default_memory_pool().release_unused()
