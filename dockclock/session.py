"""Spark session configuration, shared working directories, and concurrent execution of actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries run in cloned sessions. With isolation, each would recompile all its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Let identical stages of different plans share codegen cache entries.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile larger methods, so wide feeds should skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let adaptive query execution also resize the partitions of cached micro-batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_configured_sessions: WeakSet[SparkSession] = WeakSet()


def build_session(app_name: str = "dockclock") -> SparkSession:
    """Get or create the session. Master and resource settings are left to ``spark-submit``."""
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.checkpoint.compress", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default settings the jobs are tuned for, without overriding existing values."""
    if spark in _configured_sessions:
        return
    # Use one file listing task per core instead of one per partition directory.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    for key, value in (RUNTIME_DEFAULTS | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _configured_sessions.add(spark)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, which a cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may do without, and gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockclock-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path on shared storage, for runs without an output directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/dockclock-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that executor loss cannot change its contents."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(frame.sparkSession))
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Like :func:`checkpoint_frame`, but write Parquet so later joins get accurate size stats."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, wait for all of them, and return their results."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
