"""Staged publishing of results, so that a failed run never destroys the last successful output."""

from collections.abc import Callable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.filesystem import Location
from starcast.sources.scratch import new_scratch_path

# Expected entry name prefixes in an output folder, ignoring a leading dot.
_DATA_PREFIXES = (
    "part-",
    "scorer=",
    "status=",
    "model.json",
    "model.trees",
    "model.tables",
)
_METADATA_PREFIXES = ("_SUCCESS", "_temporary", "_draft-", "__magic", "spark-staging")


def publish(
    spark: SparkSession, path: str | None, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` on a staging folder, then move it to ``path``, replacing any prior output.

    Nothing appears at ``path`` until the write completes. The previous output is archived in a
    sibling ``_replaced`` folder, which Spark readers ignore, and is restored if the move fails.
    If no path is given, the output goes to scratch storage. Returns the path written.
    """
    if not path:
        folder = new_scratch_path(spark, "output")
        write_fn(folder)
        return folder

    check_replaceable(spark, path)
    target = Location(spark, path)
    staging = _unique_sibling_path(target, "_staged")
    backup = _unique_sibling_path(target, "_replaced")
    write_fn(str(staging))
    try:
        if target.exists():
            check_replaceable(spark, path)
            target.move_to(backup)
        staging.move_to(target)
    finally:
        if backup.exists() and not target.exists():
            backup.move_to(target)
    return str(target)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is unused or contains a previous output.

    Long-running jobs call this up front to fail fast.
    """
    target = Location(spark, path)
    allowed_prefixes = _DATA_PREFIXES + _METADATA_PREFIXES
    names = (name.removeprefix(".") for name in target.names())
    if target.is_file() or not all(name.startswith(allowed_prefixes) for name in names):
        raise FileExistsError(f"{target} exists and is not an earlier output")


def archive_output(spark: SparkSession, path: str) -> None:
    """Move the output at ``path``, if any, to the sibling ``_replaced`` folder."""
    target = Location(spark, path)
    if target.exists():
        check_replaceable(spark, path)
        target.move_to(_unique_sibling_path(target, "_replaced"))


def publish_table(df: DataFrame, path: str | None) -> DataFrame:
    """Publish ``df`` as Parquet and return the written table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(publish(spark, path, df.write.parquet))


def get_details_folder(output: str) -> str:
    """Return the sibling folder for a file job's parsed tables, rejected lines and report."""
    return f"{str(output).rstrip('/')}.run"


def _unique_sibling_path(target: Location, folder: str) -> Location:
    timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
    return target.parent / folder / f"{target.name}-{timestamp}-{uuid4().hex[:8]}"
