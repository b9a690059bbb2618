"""File operations not covered by the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """File metadata from a listing. ``file_path`` is relative to the listed folder; ``path`` is fully qualified."""

    file_path: str
    path: str
    n_bytes: int
    modified_at: datetime

    @property
    def name(self) -> str:
        return self.file_path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark interprets paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def files(self) -> Iterator[ListedFile]:
        """Iterate recursively over all files in path order, listing one folder at a time.

        Spark's own listing would skip empty files and names that start with ``_`` or a dot.
        """
        if not self._fs.exists(self._path):
            raise AnalysisException(f"Path does not exist: {self.path}")
        return self._files_under(self._path, "")

    def _files_under(self, folder: JavaObject, prefix: str) -> Iterator[ListedFile]:
        listing = self._fs.listStatus(folder)
        entries = {
            entry.getPath().toString() + "/" * entry.isDirectory(): entry
            for entry in listing
        }
        for path, entry in sorted(entries.items()):
            relative_path = prefix + path.rstrip("/").rpartition("/")[2]
            if path.endswith("/"):
                yield from self._files_under(entry.getPath(), f"{relative_path}/")
            else:
                modified_at = datetime.fromtimestamp(
                    entry.getModificationTime() / 1000, timezone.utc
                )
                yield ListedFile(relative_path, path, entry.getLen(), modified_at)

    def last_number(self, name_fn: Callable[[int], str], last: int = 0) -> int:
        """Find the highest file number in a gapless sequence from 1, using exponential search to avoid a listing."""
        stride = 1
        while stride:
            last, stride = (
                (last + stride, stride * 2)
                if self.has(name_fn(last + stride))
                else (last, stride // 2)
            )
        return last

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if ``name`` already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting. Raise ``FileExistsError`` if ``new_name`` already exists."""
        if self.has(new_name) or not self._fs.rename(
            *(self._new_path(self._path, n) for n in (name, new_name))
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def receive_copy(self, path: str, name: str) -> str:
        """Copy the file at ``path`` into this folder as ``name``, which must not exist, and return the new path."""
        source = self._new_path(path)
        target = self._new_path(f"{self.path}/{name}")
        conf = self._fs.getConf()
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(source.getFileSystem(conf), source, self._fs, target, False, False, conf)
        return target.toString()

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._create_unique(prefix)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self._create_unique(prefix)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def _create_unique(self, prefix: str) -> JavaObject:
        unique_path = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(unique_path)
        return unique_path

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)
