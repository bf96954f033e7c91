"""Helpers for running this package on Spark executors: code distribution and size-bounded Arrow batching."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import plyflow
from plyflow.filesystem import UniqueFolder
from plyflow.scratch import get_checkpoint_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Bytes of text per NumPy batch. The temporary arrays are many times larger and should fit in the CPU cache.
SLICE_BYTES = 1 << 18

_prepared_sessions: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set the Arrow batch byte limit if it is not already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    package_dir = Path(plyflow.__file__).parent
    if spark.sparkContext in _prepared_sessions or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = UniqueFolder(spark, get_checkpoint_folder(spark), "code")
    folder.remove_on_exit()
    folder.publish_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{folder.name}.zip")
    _prepared_sessions.add(spark.sparkContext)


def batch_by_size(
    items: Iterable, size_fn: Callable[[object], int] = len, limit: int = SLICE_BYTES
) -> Iterator[list]:
    """Yield batches of consecutive items, ending each batch once its total size reaches or exceeds ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item) + 1
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_rows(
    rows: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``step`` to each partition as an iterator of tuples, using Arrow batches for serialisation."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in batch_by_size(step(input_rows), _row_size, BATCH_BYTES):
            yield pa.record_batch(
                [
                    pa.array(*args)
                    for args in zip(zip(*output_rows), arrow_schema.types)
                ],
                schema=arrow_schema,
            )

    return rows.mapInArrow(process_batches, schema)


def map_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``step`` to each group's key and non-key values. Groups share batches to keep per-group overhead low."""
    n_keys = len(keys)

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(partition, lambda row: row[:n_keys]):
            yield from step(key, [row[n_keys:] for row in group])

    keys_first = rows.select(
        *keys, *[name for name in rows.columns if name not in keys]
    )
    return map_rows(
        keys_first.repartition(*keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )


def _row_size(row: tuple) -> int:
    return sum(
        32 + len(value) if isinstance(value, (bytes, str, list)) else 32
        for value in row
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list array, treating null lists as empty."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False),
        list_array.value_lengths().fill_null(0).to_numpy(),
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
