"""Column expressions shared by the operators that run without Python UDFs."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    from_json,
    greatest,
    lit,
    split,
    transform,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as a single JSON string and parsed once during plan optimization."""
    return from_json(lit(json.dumps(value)), data_type)


def split_words(text: Column, separators: str = r"[\x20\x09-\x0D]+") -> Column:
    """Split ``text`` on the ``separators`` regex (ASCII whitespace by default) and drop empty strings."""
    return array_remove(split(text, separators), "")


def hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def map_sliding_windows(
    items: Column, size: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``size`` items. ``items`` should be a column or bound by ``let``."""
    first_items = F.slice(items, 1, greatest(F.size(items) - (size - 1), lit(0)))
    return transform(
        first_items,
        lambda first, i: combine(
            first, *(items[i + offset] for offset in range(1, size))
        ),
    )
