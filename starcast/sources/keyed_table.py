"""A Parquet table with one row per key that supports atomic upserts.

An upsert writes only the changed rows to a new folder, then writes a versioned commit file listing
the active folders. Readers use the latest commit, so an interrupted write leaves the table intact.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.operators.ranking import latest_per_key
from starcast.sources.filesystem import Location


class KeyedTable:
    """A merge-on-read table that is compacted into a new base after ``max_changes`` upserts."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 32
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.max_changes = max_changes
        self._commits = Location(spark, f"{path}/commits")

    def exists(self) -> bool:
        return self._latest() is not None

    def last_batch(self) -> int:
        """Return the batch ID recorded by the latest ``replace``, or -1 if there is none."""
        return (self._latest() or {}).get("batch", -1)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commit = self._required()
        schema = StructType.fromJson(commit["schema"])
        base = self._scan(schema, [commit["base"]])
        if not commit["changes"]:
            return base
        schema = schema.add("_removed", "boolean").add("_version", "long")
        changes = self._scan(schema, commit["changes"])
        unchanged = base.join(changes.select(self.keys), self.keys, "left_anti")
        if len(commit["changes"]) > 1:
            changes = latest_per_key(changes, self.keys, order="_version")
        upserted = changes.filter(~F.col("_removed"))
        return unchanged.select(base.columns).union(upserted.select(base.columns))

    def replace(self, rows: DataFrame, batch_id: int = -1) -> None:
        """Overwrite the entire table with ``rows``."""
        version = (self._latest() or {}).get("version", 0) + 1
        metadata = {
            "schema": rows.schema.jsonValue(),
            "base": self._write(rows),
            "changes": [],
        }
        self._commit({**metadata, "version": version, "batch": batch_id})

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``rows`` (one per key) and delete the keys in ``removed``, which must differ."""
        commit = self._latest()
        if commit is None:
            self.replace(rows)
            return
        version = commit["version"] + 1
        changes = rows.select(StructType.fromJson(commit["schema"]).names)
        changes = changes.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folder = self._write(
            changes.withColumn("_version", F.lit(version).cast("long"))
        )
        self._commit(
            {**commit, "version": version, "changes": [*commit["changes"], folder]}
        )
        if len(commit["changes"]) + 1 >= self.max_changes:
            self.replace(self.read(), commit["batch"])

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit, for a retention job to delete."""
        commit = self._required()
        referenced = {commit["base"], *commit["changes"]}
        names = Location(self.spark, f"{self.path}/data").names()
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{f}" for f in folders)
        )

    def _write(self, rows: DataFrame) -> str:
        folder = uuid4().hex
        rows.write.parquet(f"{self.path}/data/{folder}", compression="zstd")
        return folder

    def _commit(self, commit: dict) -> None:
        self._commit_file(commit["version"]).create_json(commit)

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"

    def _latest(self) -> dict | None:
        """Return the latest commit, or ``None`` if there are no commits.

        Versions are contiguous, so a binary search avoids listing a long commit history.
        """
        low, high = 0, 1
        while self._commit_file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._commit_file(mid).exists():
                low = mid
            else:
                high = mid
        return self._commit_file(low).read_json() if low else None

    def _required(self) -> dict:
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return commit
