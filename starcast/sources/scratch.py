"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, and tells Spark its true size, so the choice
between a broadcast and a shuffle rests on a measurement.
"""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager, nullcontext
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starcast.session import lean_shuffles
from starcast.sources.filesystem import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_folder()


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="starcast-")


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so iterative MLlib models can truncate lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope`` or the app ends."""
    return f"{_get_current_folder(spark)}/{name}-{uuid4().hex[:12]}"


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope_folder.get() or get_application_folder(spark)


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return the scratch folder that persists until the application exits."""
    parent = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, parent)
    return _application_folders[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Drop the intermediate tables created inside the block on exit."""
    with closing(TemporaryFolder(spark, get_shared_folder(spark))) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, name: str, compression: str | None = None, large: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    If ``large`` is set, the write runs under ``lean_shuffles`` and defaults to zstd compression.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    with lean_shuffles(spark) if large else nullcontext():
        df.write.parquet(path, compression=compression or ("zstd" if large else None))
    table = spark.read.schema(df.schema).parquet(path)
    _materialized_tables[table] = (_get_current_folder(spark), path.rpartition("/")[2])
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Drop tables from ``materialize`` that won't be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_tables:
            folder, name = _materialized_tables.pop(table)
            folder.discard(name)


def materialize_with_metrics(
    df: DataFrame,
    name: str,
    *metrics: Column,
    large: bool = False,
    **named_metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    columns = (*metrics, *(value.alias(key) for key, value in named_metrics.items()))
    return (
        materialize(df.observe(observation, *columns), name, large=large),
        observation.get,
    )
