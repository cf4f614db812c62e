"""Deterministic sampling that is reproducible across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def uniform(key: Column | str) -> Column:
    """Hash ``key`` to a uniform value in (0, 1], independent of partitioning and row order."""
    return (shiftrightunsigned(xxhash64(key), 11) + 1) / float(1 << 53)
