"""Spark session setup, library configuration and concurrent job submission."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from math import ceil
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BLOCK_SIZE_KEY = "spark.starcast.blockSize"
HOT_KEY_ROWS_KEY = "spark.starcast.hotKeyRows"
BATCH_ROWS_KEY = "spark.starcast.waveRows"

MAX_PARTITIONS = 200_000

_shuffle_override_sessions: dict[SparkSession, tuple[int, ExitStack]] = {}
_shuffle_override_lock = Lock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("starcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.codegen.hugeMethodLimit": "8000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_block_size(spark: SparkSession) -> int:
    """Return the approximate limit on rows of one group that share an array or a join key."""
    return int(spark.conf.get(BLOCK_SIZE_KEY, "1024"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a join key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, "100000"))


def get_batch_rows(spark: SparkSession) -> int:
    """Return the approximate limit on rows per core that a batched job generates in each batch."""
    return int(spark.conf.get(BATCH_ROWS_KEY, "40000000"))


def choose_partition_count(
    spark: SparkSession, n_rows: float, rows_per_task: int
) -> int:
    """Return a partition count that uses every core and targets ``rows_per_task`` rows per task."""
    n_partitions = min(ceil(n_rows / rows_per_task), MAX_PARTITIONS)
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply runtime settings to jobs run inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def lean_shuffles(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle disk usage for jobs run inside the block. Safe to enter from multiple threads.

    Shuffle files are deleted when their job ends instead of at a later garbage collection. Joins
    use a shuffled hash join when every partition of the smaller side fits in memory, which avoids
    sorting and spilling the larger side.
    """
    advisory_size = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or "64m"
    )
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }
    with _shuffle_override_lock:
        ref_count, exit_stack = _shuffle_override_sessions.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(session_settings(spark, settings))
        _shuffle_override_sessions[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _shuffle_override_lock:
            ref_count, exit_stack = _shuffle_override_sessions.pop(spark)
            if ref_count > 1:
                _shuffle_override_sessions[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def run_concurrently(
    spark: SparkSession, *jobs: Callable, max_workers: int = 8
) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
