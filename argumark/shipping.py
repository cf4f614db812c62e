"""Distribute this package and model files to the executors, so that neither has to be preinstalled."""

import hashlib
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterable
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_shipped = weakref.WeakKeyDictionary()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in the Python workers, once per Spark context."""
    sc = spark.sparkContext
    with _lock:
        if __package__ in _shipped.setdefault(sc, set()):
            return
        path = _spark_files_path(f"{__package__}-{uuid.uuid4().hex}.zip")
        with zipfile.ZipFile(path, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        sc.addPyFile(str(path))
        _shipped[sc].add(__package__)


def ship_file(spark: SparkSession, digest: str, chunks: Iterable[bytes]) -> None:
    """Verify the content's SHA-256 and distribute it to the executors. Tasks open ``SparkFiles.get(digest)``."""
    sc, hasher = spark.sparkContext, hashlib.sha256()
    with _lock:
        if digest in _shipped.setdefault(sc, set()):
            return
        path = _spark_files_path(digest)
        with path.open("wb") as file:
            for chunk in chunks:
                hasher.update(chunk)
                file.write(chunk)
        if hasher.hexdigest() != digest:
            raise ValueError(
                "A file of the model has changed since it was loaded. Load the model again."
            )
        sc.addFile(str(path))
        _shipped[sc].add(digest)


def _spark_files_path(name: str) -> Path:
    """Return a unique staging path under the SparkFiles root, where Spark can serve it until the application ends."""
    staging_dir = Path(
        SparkFiles.getRootDirectory(), f"{__package__}-{uuid.uuid4().hex}"
    )
    staging_dir.mkdir()
    return staging_dir / name


def _add_modules(
    archive: zipfile.ZipFile, package_dir: Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
