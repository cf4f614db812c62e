"""Versioned job outputs with atomic, non-destructive commits.

Each write creates a new version directory, committed by an empty ``_<version>.done`` marker file next to it::

    predictions/20300101-080000-000000-full    superseded by the next version
    predictions/20300102-080000-000000-full    replaces all earlier versions
    predictions/20300102-093000-000000-part    replaces only files with the same names

A failed job leaves committed data intact and is safe to rerun. Version directories are named by
UTC timestamp, so writers never inspect earlier versions and a single listing identifies the current ones.
Concurrent writers are not supported. Cleanup of superseded versions is left to a retention policy.

Append-only tables are not versioned; see ``sources.loads``.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from argumark.sources.storage import Storage

# Distinguishes a versioned output from a plain directory without listing its contents.
_VERSIONED_MARKER = "_VERSIONED"
_COMMIT_MARKER_PATTERN = re.compile(r"_([0-9-]+-(?:full|part))\.done")


def timestamp_label() -> str:
    """Return the current UTC time as a lexicographically sortable label for file names."""
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"


@dataclass(frozen=True)
class Output:
    """A versioned dataset at ``path``; ``output / "name"`` is the dataset in a subdirectory."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Output":
        return replace(self, path=f"{self.path}/{name}")

    def commit(self, write_fn: Callable[[str], None], *, full: bool = True) -> str:
        """Call ``write_fn`` with a new version directory, commit the version and return its path."""
        storage = Storage(self.spark, self.path)
        version = f"{timestamp_label()}-{'full' if full else 'part'}"
        write_fn(version_dir := f"{self.path}/{version}")
        for marker in (_VERSIONED_MARKER, f"{version}/_SUCCESS", f"_{version}.done"):
            storage.touch(f"{self.path}/{marker}")
        return version_dir

    def exists(self) -> bool:
        """Return whether a versioned output exists at this path."""
        return Storage(self.spark, self.path).exists(f"{self.path}/{_VERSIONED_MARKER}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a full Parquet version and return a DataFrame backed by the written files."""
        return self.spark.read.schema(df.schema).parquet(self.commit(df.write.parquet))

    def read(self) -> DataFrame:
        """Read the Parquet data written by the latest ``replace``."""
        return self.spark.read.parquet(self.latest())

    def folders(self) -> list[str]:
        """Return the committed version directories, newest first, back to and including the latest full version."""
        names = Storage(self.spark, self.path).names(self.path)
        version_dirs = []
        for marker in filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, sorted(names, reverse=True))
        ):
            version_dirs.append(f"{self.path}/{marker[1]}")
            if marker[1].endswith("-full"):
                break
        return version_dirs

    def latest(self, name: str = "") -> str:
        """Return the latest version directory or, if ``name`` is given, the latest file or directory with that name."""
        storage = Storage(self.spark, self.path)
        for version_dir in self.folders():
            path = f"{version_dir}/{name}" if name else version_dir
            if storage.exists(path):
                return path
        raise FileNotFoundError(f"{self.path} holds no committed {name or 'version'}.")
