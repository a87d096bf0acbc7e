"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def files(self) -> list[tuple[str, int, int]]:
        """Recursively list files as ``(path, size, modification time)``, sorted by path."""
        entries = []
        statuses = self._fs.listFiles(self._path, True)
        while statuses.hasNext():
            file = statuses.next()
            entries.append(
                (file.getPath().toString(), file.getLen(), file.getModificationTime())
            )
        return sorted(entries)

    def matches(self) -> list[str]:
        """Return the paths matching this glob pattern. Raises ``FileNotFoundError`` if none do."""
        paths = [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]
        if not paths:
            raise FileNotFoundError(f"Nothing found at {self}")
        return paths

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target.parent._path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        self.create(json.dumps(content, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(Location):
    """A temporary folder that is deleted on ``close``, or otherwise when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/starcast-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self, name: str) -> None:
        """Delete a single entry without waiting for the folder to be closed."""
        self._fs.delete((self / name)._path, True)

    def close(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
