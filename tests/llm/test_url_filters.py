import random
import re

from pyspark.sql.functions import lit, spark_partition_id

from argumark.llm.url_filters import apply_url_rules
from tests.llm.corpus import frame, records, with_clashing_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
ODD_URLS = (
    None,
    "",
    "a.org/x",
    "://",
    "http://ORG",
    "http://É.A.org/x?y=/z#w",
    "http://a.org:80/x",
    "http://a.org./x",
    "http://.org/\nx",
    "http://a.org?next=http://b.org/x",
    "http://" + "a." * 20_000 + "org/" + "x" * 50_000,
)


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force_including_edge_case_rows(spark):
    rng = random.Random(1)

    def generate_host() -> str:
        labels = rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(0, 3))
        return ".".join([*labels, rng.choice(["org", "or", "com"])])

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/x/x/x", None),
        ("org", "/x/x/x", "maybe"),
    ]
    pages = list(
        enumerate(
            [
                *(f"https://{generate_host()}{generate_path()}" for _ in range(1_500)),
                *ODD_URLS,
            ]
        )
    )
    pages += [pages[0], (None, "http://a.org/")]
    tables = frame(spark, pages, PAGES), frame(spark, rules + invalid_rules, RULES)
    results = records(
        apply_url_rules(
            *(with_clashing_columns(tables[0]), tables[1].withColumn("key", lit(1)))
        )
    )
    expected = [
        (page_id, url, *reference_verdict(url, rules)) for page_id, url in pages
    ]
    assert sorted((tuple(row.values()) for row in results), key=repr) == sorted(
        expected, key=repr
    )


def test_skewed_host_is_spread_across_partitions(spark):
    pages_df = frame(
        spark, [(i, "https://www.Hot.org/same") for i in range(4_000)], PAGES
    )
    result_df = apply_url_rules(
        pages_df, frame(spark, [("HOT.org", None, "block")], RULES)
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id(), "rule", "verdict").count().collect()
    )
    assert {(row.rule, row.verdict) for row in partition_counts} == {
        ("hot.org", "block")
    }
    assert (
        sum(row["count"] for row in partition_counts)
        == 4_000
        > 2 * max(row["count"] for row in partition_counts)
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        records(
            apply_url_rules(
                frame(spark, [], PAGES), frame(spark, [("org", "/", "block")], RULES)
            )
        )
        == []
    )
    (row,) = records(
        apply_url_rules(
            frame(spark, [(1, "http://a.org/")], PAGES),
            frame(spark, [], RULES),
            default="block",
        )
    )
    assert (row["rule"], row["verdict"]) == (None, "block")
