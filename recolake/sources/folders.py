"""File and folder access for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or cloud storage path accessed through the Hadoop FileSystem API."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._location)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._system.getFileStatus(self._location).isDirectory()

    def url(self) -> str:
        """Return the path as a fully qualified, percent-encoded URL."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def depth(self) -> int:
        """Count the non-empty, slash-separated segments of the fully qualified URL."""
        return len(
            re.findall("[^/]+", self._system.makeQualified(self._location).toString())
        )

    def names(self) -> list[str]:
        """Return the sorted entry names visible to Spark, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._location).getLength()

    def files(self) -> DataFrame:
        """Recursively list files with their ``path``, ``modificationTime`` and ``length``."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.drop("content")

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file to the folder by renaming a temporary file."""
        temp_file = self / f"{name}.draft"
        stream = self._system.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class InputFiles:
    """A DataFrame's input files. Paths stay in the JVM because there may be millions of them."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self._names = df._jdf.inputFiles()

    def __len__(self) -> int:
        return len(self._names)

    def __iter__(self) -> Iterator[Folder]:
        return (Folder(self.spark, unquote(name)) for name in self._names)

    def fit(self, max_bytes: int) -> bool:
        """Return whether the total size is at most ``max_bytes``, short-circuiting once exceeded."""
        return all(
            total <= max_bytes for total in accumulate(file.size() for file in self)
        )
