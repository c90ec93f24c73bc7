"""Path utilities for any file system Spark can read: HDFS, an object store or a local disk."""

from __future__ import annotations

import os
from functools import cached_property
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop option and path capability for conditional writes, where the store rejects overwrites.
CONDITIONAL_CREATE = "fs.option.create.conditional.overwrite"


class SharedPath:
    """A Hadoop path wrapper for listing folders and handling small metadata files."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which is portable across Spark applications."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the ``qualified`` path as a percent-encoded URI, for non-Spark libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists.

        Exactly one concurrent writer succeeds if the file system has an atomic create-if-absent
        operation: a conditional upload on an object store, a hard link on a local or mounted disk,
        or a rename on HDFS. Otherwise, more than one writer may succeed.
        """
        if self._files.hasPathCapability(self._path, CONDITIONAL_CREATE):
            created = self._upload_if_absent(text)
        else:
            created = self._move_in_draft(text)
        if not created:
            raise FileExistsError(self._location)

    def new_folder(self, prefix: str, suffix: str = "") -> OwnedFolder:
        """Return a uniquely named subfolder, which is not created until the first write."""
        return OwnedFolder(
            self._spark, f"{self._location}/{prefix}-{uuid4().hex}{suffix}"
        )

    def _upload_if_absent(self, text: str) -> bool:
        try:
            _fill(
                self._files.createFile(self._path)
                .must(CONDITIONAL_CREATE, True)
                .build(),
                text,
            )
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def _move_in_draft(self, text: str) -> bool:
        parent, _, name = self._location.rpartition("/")
        temp_path = SharedPath(self._spark, f"{parent}/.{name}.{uuid4().hex}")._path
        try:
            _fill(self._files.create(temp_path, False), text)
            # Resolve the path, since a mount table such as viewfs hides the underlying file system.
            resolved_uri = self._files.resolvePath(temp_path).toUri()
            if resolved_uri.getScheme() == "file" and _try_hard_link(
                resolved_uri.getPath(), name
            ):
                return True
            return not self.exists() and self._files.rename(temp_path, self._path)
        finally:
            self._files.delete(temp_path, False)


class OwnedFolder(SharedPath):
    """A folder whose name this application generated. Only these paths support deletion."""

    def make_temporary(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def _fill(stream, text: str) -> None:
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _try_hard_link(file: str, name: str) -> bool:
    """Hard-link ``file`` as sibling ``name``. Return False if it exists or links are unsupported."""
    try:
        os.link(file, os.path.join(os.path.dirname(file), name))
    except OSError:
        return False
    return True
