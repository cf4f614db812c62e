"""File system helpers for local and remote paths."""

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession

_CHUNK_BYTES = 4 << 20


class Storage:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def qualified(self, path: str) -> str:
        """Like ``uri``, but without percent-encoding, which is the form Spark expects."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the entry names in ``directory``, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        if not entries:
            return []
        # Fetch the array as a single "{path,path}" string to avoid several Py4J round trips per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        parent = paths[0].toString().removesuffix(paths[0].getName())
        return f",{listing[1:-1]}".split(f",{parent}")[1:]

    def holds(self, directory: str, suffix: str) -> bool:
        """Return whether the first data file in ``directory`` ends with ``suffix``. Assumes a single file format."""
        if not self.exists(directory):
            return False
        entries = self._system.listStatusIterator(self._path(directory))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name.endswith(suffix)
        return False

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def touch(self, path: str) -> None:
        """Create an empty file if it does not already exist."""
        self._system.createNewFile(self._path(path))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()


@lru_cache(maxsize=64)
def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to an Arrow file system and path, for Python workers that cannot access the Hadoop API."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read_chunks(uri: str) -> Iterator[bytes]:
    """Stream a file through PyArrow in chunks of a few megabytes."""
    filesystem, path = task_file_system(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from iter(lambda: stream.read(_CHUNK_BYTES), b"")


def read_bytes(uri: str) -> bytes:
    return b"".join(read_chunks(uri))


def file_digest(uri: str) -> str:
    hasher = hashlib.sha256()
    for chunk in read_chunks(uri):
        hasher.update(chunk)
    return hasher.hexdigest()
