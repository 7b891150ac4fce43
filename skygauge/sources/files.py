"""Minimal file operations on any Hadoop-compatible file system.

Nothing can be overwritten, and only a :class:`ScratchFolder` can be deleted.
"""

import json
import uuid
from bisect import bisect_left
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder path. ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._java_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._java_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._java_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._java_path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, with the prefix removed."""
        entries = self._file_system.listStatus(self._java_path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._java_path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(f"another writer has created {target.path}")
        if not self._file_system.rename(self._java_path, target._java_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._java_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temp file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._java_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    @cached_property
    def _java_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._java_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder(Location):
    """A uniquely named folder that holds only this run's files, so it is safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._java_path, True)


class Journal:
    """An append-only job progress log of numbered JSON records. The latest is the current state.

    The latest record is found by exponential search, so a long history never has to be listed.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._count = 0
        self._latest: dict[str, Any] = {}

    def count(self) -> int:
        """Return the number of records."""
        self._catch_up()
        return self._count

    def latest(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if there is none."""
        self._catch_up()
        return self._latest

    def record(self, **entry: Any) -> None:
        sequence_number = self.count() + 1
        self._file(sequence_number).write_text(json.dumps(entry))
        self._count, self._latest = sequence_number, entry

    def _catch_up(self) -> None:
        offset = 1
        while self._file(self._count + offset).exists():
            offset *= 2
        if offset > 1:
            candidates = range(self._count + 1, self._count + offset)
            self._count += bisect_left(
                candidates, True, key=lambda n: not self._file(n).exists()
            )
            self._latest = json.loads(self._file(self._count).read_text())

    def _file(self, sequence_number: int) -> Location:
        return self.folder / f"{sequence_number:010}.json"
