"""Match URLs against allow and block rules using a sort-merge range join, so neither side has to be small.

Hosts are keyed in reverse domain notation (``www.example.org`` becomes ``org.example.www.``), so a host and its
subdomains share a prefix and form an interval in sort order. Any two intervals are nested or disjoint. URLs and rules
are range-partitioned and sorted together, then each partition is scanned once with a stack of active rules.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    lit,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    split,
    substring,
    translate,
    xxhash64,
)

from argumark.llm.batches import (
    Batches,
    get_arrow_type,
    map_batches,
    per_text,
    rows_of,
    to_batches,
)
from argumark.llm.rows import whole_text
from argumark.session import tasks_for

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Range bounds come from a sample of truncated keys. They affect partition balance only, never the result.
_MAX_RANGES = 20_000
_KEYS_PER_RANGE = 32
_BOUND_BYTES = 128


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict`` for each row of ``pages``, dropping all other columns.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is lowercased (A-Z only). The path runs
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host, path, verdict``. A rule matches its host and all subdomains by path prefix, with a null path
    treated as empty. The longest matching rule applies, and ``rule`` holds its concatenated host and path. Ties prefer
    the longer host, then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with no
    host, or with a verdict other than ``allow`` or ``block``, are ignored. Duplicate pages are preserved, and hosts
    and paths are compared without truncation.
    """
    host, path = (
        regexp_extract(whole_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    # Salt the key to spread large hosts across partitions. Hosts never contain a slash, so matching is unaffected.
    salt = concat(lit("/"), F.hex(xxhash64("page_id", "url")))
    urls = pages.select(
        "page_id",
        col("url").cast("string"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    urls = urls.withColumn("key", concat(_reversed_host(), salt).cast("binary"))
    valid_rules = (
        rules.select(
            _ascii_lower(whole_text("host")).alias("host"),
            whole_text("path").alias("path"),
            "verdict",
        )
        .filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .withColumn("key", _reversed_host().cast("binary"))
    )

    bounds = _compute_range_bounds(urls.select("key").union(valid_rules.select("key")))
    get_range_id = partial(
        per_text, "key_range", partial(bisect_right, bounds), pa.int32()
    )
    rule_ranges = valid_rules.withColumns(
        {
            "first": get_range_id(col("key")),
            "last": get_range_id(concat("key", lit(b"\xff"))),
        }
    )
    replicated_rules = rule_ranges.withColumn(
        "range", explode(sequence("first", "last"))
    ).drop("first", "last")
    merged = (
        urls.withColumn("range", get_range_id(col("key")))
        .unionByName(replicated_rules, allowMissingColumns=True)
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("key")
    )
    string_fields = dict.fromkeys(
        ("url", "host", "path", "rule", "verdict"), pa.string()
    )
    schema = pa.schema({"page_id": get_arrow_type(pages, "page_id"), **string_fields})
    return map_batches(
        merged,
        lambda batches: to_batches(_sweep_rules_and_pages(batches, default), schema),
        schema,
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _compute_range_bounds(keys: DataFrame) -> list[bytes]:
    """Sample ``keys`` to compute bounds for range partitions of roughly equal size, one per task."""
    sample_size = min(tasks_for(keys), _MAX_RANGES) * _KEYS_PER_RANGE
    key_hash = xxhash64("key")
    sample = (
        keys.filter(pmod(key_hash, lit(max(keys.count() // (2 * sample_size), 1))) == 0)
        .select(key_hash.alias("draw"), substring("key", 1, _BOUND_BYTES).alias("key"))
        .orderBy("draw")
        .limit(sample_size)
    )
    return sorted(
        set(
            sorted(bytes(row.key) for row in sample.collect())[
                _KEYS_PER_RANGE::_KEYS_PER_RANGE
            ]
        )
    )


@dataclass
class _ActiveHostRules:
    """Rules for a host whose key interval contains the current scan position."""

    key: bytes
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        prefixes = (path[:length] for length in self.path_lengths)
        return (
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        )


def _sweep_rules_and_pages(batches: Batches, default: str) -> Iterator[tuple]:
    """Scan rules and pages in key order and yield each page with its verdict. Input rows with a verdict are rules."""
    stack: list[_ActiveHostRules] = []
    for key, page_id, url, host, path, verdict in rows_of(
        batches, "key", "page_id", "url", "host", "path", "verdict"
    ):
        while stack and not key.startswith(stack[-1].key):
            stack.pop()
        if verdict is None:
            matching_rules = (
                rule
                for host_rules in reversed(stack)
                for rule in host_rules.fitting(path)
            )
            yield page_id, url, host, path, *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, default)
            )
        else:
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].add(path, verdict)
