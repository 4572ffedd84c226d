"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on storage shared across the cluster, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.absolute()._path.getParent().toString())

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return SharedPath(self.spark, self._fs.makeQualified(self._path).toString())

    def unique_child(self, prefix: str) -> OwnedPath:
        """Return a unique child path named ``<prefix>-<uuid>``."""
        return OwnedPath(self.spark, str(self / f"{prefix}-{uuid.uuid4().hex}"))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[SharedPath]:
        """List the directory's entries sorted by name, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(self._fs.listStatus(self._path))
        return [self / name for name in sorted(path.getName() for path in paths)]

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this directory that match ``pattern``."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return [SharedPath(self.spark, match.getPath().toString()) for match in matches]

    def read_text(self) -> str:
        """Read a small marker file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small marker file atomically."""
        temp_file = self.parent.unique_child("_draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    @cached_property
    def _path(self):
        return self._hadoop("fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedPath(SharedPath):
    """A path generated by this process, or a descendant of one. Only these paths can be deleted."""

    def __truediv__(self, name: str) -> OwnedPath:
        return OwnedPath(self.spark, str(super().__truediv__(name)))

    def discard(self) -> None:
        self._fs.delete(self._path, True)


@contextmanager
def new_output(folder: SharedPath, replace: bool = False) -> Iterator[SharedPath]:
    """Yield a staging directory that is renamed to ``folder`` when the block succeeds.

    Existing output raises an error unless ``replace`` is set, in which case it is moved to a hidden sibling path.
    """
    if folder.exists() and not replace:
        raise FileExistsError(f"{folder} exists already")
    staging_root = folder.parent.unique_child(f"_draft-{folder.name}")
    try:
        yield staging_root / folder.name
        if replace and folder.exists():
            folder.move_to(folder.parent.unique_child(f"_replaced-{folder.name}"))
        (staging_root / folder.name).move_to(folder)
    finally:
        staging_root.discard()
