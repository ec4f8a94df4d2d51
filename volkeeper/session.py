"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from volkeeper.sources.files import Folder

# Runtime configs that the jobs' query plans rely on. These can be set on a running session.
_JOB_CONF = {
    # Otherwise AQE leaves a skewed key in one task whenever splitting it adds another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # When open tasks are too large to broadcast, still use a Bloom filter to prune a large listing.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256MB",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "2GB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(64 << 20),
    # Spark 4.1 may assume a union output partitioning that it does not produce, failing the join.
    "spark.sql.unionOutputPartitioning": "false",
    # Avoid the sort that Spark otherwise adds before writing rows split across two folders.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Streaming state grows with the fleet, so keep it on disk and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Above this many shuffle partitions, Spark records only a task's average shuffle block size, so
# skew goes undetected. The config below makes it record the sizes of skewed blocks too.
_MAX_EXACT_STATS_PARTITIONS = 2000
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

_SESSION_CONF = {
    _SKEWED_BLOCK_FACTOR_KEY: "5",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column makes a cycle's query plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two let a cycle or trigger reuse the generated code compiled for the previous one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("volkeeper").config(
        map=_SESSION_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure(spark: SparkSession) -> None:
    """Apply the configs that jobs rely on, without overriding cluster or user settings."""
    for key, value in _JOB_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        num_partitions > _MAX_EXACT_STATS_PARTITIONS
        and spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, None) is None
    ):
        warnings.warn(
            f"start Spark with {_SKEWED_BLOCK_FACTOR_KEY}=5, or it may not split hot join keys"
        )


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder if none is named. A cluster must name one,
    since its executors share no local disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="volkeeper-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for a job with no output directory."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint_df`, but as Parquet.

    This enables column pruning downstream. It also gives Spark size statistics for join planning,
    so it does not shuffle a large table when the other side is small enough to broadcast.
    """
    spark = rows.sparkSession
    path = f"{Folder(spark, get_checkpoint_root(spark)).make_temporary()}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
