"""Runtime support for corpus jobs: session setup, small Arrow batches and intermediate tables."""

from __future__ import annotations

import ctypes
import io
import itertools
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from urllib.parse import quote
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from volkeeper.session import get_checkpoint_root, configure, new_scratch_path
from volkeeper.sources.files import Folder

# Keep batches small: a Python worker's memory use is tens of times the size of its input batch.
_BATCH_BYTES = 2 << 20
_CORPUS_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LIBRARY_ZIP = "volkeeper-for-workers.zip"
_SUM_SLICES = 64
_SUM_FAN_IN = 1024

_distribution_lock = Lock()

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def configure_session(spark: SparkSession) -> None:
    """Apply the default settings for corpus jobs without overriding values set by the user."""
    configure(spark)
    for key, value in _CORPUS_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    with _distribution_lock:
        if not any(
            name.endswith(_LIBRARY_ZIP) for name in spark.sparkContext.listFiles
        ):
            _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the Python workers so it does not have to be installed on executors."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, Folder(spark, get_checkpoint_root(spark)).make_temporary())
    folder.write(_LIBRARY_ZIP, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(_LIBRARY_ZIP))


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new directory and return a DataFrame that reads it.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace(Folder):
    """A new folder in ``spark.checkpoint.dir`` for the tables of one operator call.

    Those made by :meth:`step` are removed when the ``with`` block ends, and those made by
    :meth:`result` when the application does.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        configure_session(spark)
        super().__init__(spark, new_scratch_path(spark, purpose))
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        self.make("steps")
        self._fs.deleteOnExit(self._entry(self.root))
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._fs.delete(self._entry("steps"), True)

    def step(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate table that is only read by later steps of the call."""
        return stored(rows, self.path(f"steps/{next(self._numbers)}"))

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a table that the operator's output DataFrame depends on."""
        return stored(rows, self.path(f"results/{next(self._numbers)}"))


def release_memory() -> None:
    """Return unused allocator memory to the OS, since workers stay alive during later stages."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def map_in_arrow_with_cleanup(
    rows: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply a memory-intensive function with ``mapInArrow``, releasing memory after each task."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(run_and_release, schema)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Hadoop path to a PyArrow filesystem and path for Python workers."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield rows in size-bounded batches, assuming ``payload_col`` dominates the row size."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[payload_col]) + 8 * len(schema)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def aggregate_vector(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Aggregate ``rows`` into a vector of length ``size`` by calling ``accumulate`` on each batch.

    Each task builds a partial vector. These are summed per slice on the executors in a two-level
    tree aggregation: first within groups of tasks, then across groups. Even with a million tasks,
    no sum has more than about a thousand terms, and only the total is collected to the driver.
    """
    schema = "slice int, cells binary"
    bounds = np.linspace(0, size, _SUM_SLICES + 1).astype(int)

    def serialize_slice(slice_id: int, values: np.ndarray) -> pa.RecordBatch:
        compressed = zstandard.compress(values.tobytes(), 1)
        return pa.record_batch(
            {"slice": pa.array([slice_id], pa.int32()), "cells": [compressed]}
        )

    def deserialize_slice(data: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(data), dtype)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, dtype)
        for batch in batches:
            accumulate(vector, batch)
        for slice_id, values in enumerate(np.split(vector, bounds[1:-1])):
            if values.any():
                yield serialize_slice(slice_id, values)

    def sum_slices(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            deserialize_slice(data.as_py())
            for batch in batches
            for data in batch["cells"]
        )
        yield serialize_slice(key[0].as_py(), sum(partials))

    total = np.zeros(size, dtype)
    task_group = expr(f"spark_partition_id() DIV {_SUM_FAN_IN}")
    task_sums = map_in_arrow_with_cleanup(rows, aggregate_partition, schema).withColumn(
        "team", task_group
    )
    group_sums = task_sums.groupBy("slice", "team").applyInArrow(sum_slices, schema)
    for slice_id, data in (
        group_sums.groupBy("slice").applyInArrow(sum_slices, schema).collect()
    ):
        total[bounds[slice_id] : bounds[slice_id + 1]] = deserialize_slice(data)
    return total
