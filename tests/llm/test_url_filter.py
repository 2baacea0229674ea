"""Tests for URL filtering with a Bloom filter cascade."""

import itertools
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.llm import jobs
from tallycast.llm.bloom_cascade import BYTES_PER_KEY, BloomCascade
from tallycast.llm.jobs_sql import URL_VERDICTS_SQL
from tallycast.llm.url_filter import apply_url_rules
from tallycast.operators.lookups import BROADCAST_SETTING
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    add_colliding_columns,
)

PAGES_SCHEMA = {"page_id": pa.int64(), "url": pa.string()}
RULES_SCHEMA = dict.fromkeys(["verdict", "host", "path"], pa.string())
EDGE_CASE_RULES = [
    ("allow", "Tie.org", None),
    ("block", "tie.org", ""),
    ("block", None, "/"),
    ("maybe", "org", "/"),
    ("block", "or", "g/"),
]
# Synthetic URLs mapped to their expected (rule, verdict).
CASES = {
    "http://example.com/en/a": ("example.com/en/", "block"),
    "https://M.WWW.Example.COM/en/?q=/x": ("www.example.com/en/", "allow"),
    "http://awww.example.com/en/": ("example.com/en/", "block"),
    "http://example.com/EN/": ("com/", "allow"),
    "http://example.com/en": ("com/", "allow"),
    "http://example.com?/en/": (None, "allow"),
    "http://example.com:80/en/": (None, "allow"),
    "x://a.net/fr/#://b.com/": ("net/fr/", "block"),
    "http://internet/es/": (None, "allow"),
    "http://a.adult-x.example.net/de/": (None, "block"),
    "http://jo:x@adult-x.example.net.:8080/": (None, "block"),
    "http://adult-x.example.net./": (None, "block"),
    "http://adult-x.example.net@a.org/": (None, "allow"),
    "http://free-bets.example.com/de/": ("com/", "allow"),
    "http://tie.org": ("tie.org", "block"),
    "http://a.org/": (None, "allow"),
    f"http://{'a.' * 50_000}net/es/{'b/' * 50_000}": ("net/es/", "block"),
    "example.com/en/": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def test_multi_level_cascade_is_exact_within_universe(spark):
    universe = spark.range(3_000).select("id", F.col("id").cast("string").alias("key"))
    cascade = BloomCascade.build(universe.filter("id % 3 = 0"), universe, n_hashes=3)
    assert len(cascade.levels) > 3
    assert universe.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 3 == 0)
    ).isEmpty()


@pytest.mark.parametrize(
    "keys_per_cascade", [1_000, 20], ids=["one cascade", "two cascades"]
)
def test_longest_matching_rule_takes_precedence(
    spark, setting, plan_of, keys_per_cascade
):
    setting(BROADCAST_SETTING, keys_per_cascade * BYTES_PER_KEY)
    pages = add_colliding_columns(
        table(spark, PAGES_SCHEMA, [(None, url) for url in CASES] * 2),
        "host",
        "verdict",
    )
    rules = table(
        spark, RULES_SCHEMA, [*jobs.URL_RULES, *jobs.URL_RULES, *EDGE_CASE_RULES]
    )
    hosts = table(spark, {"host": pa.string()}, zip([*jobs.BLOCKED_HOSTS, None, ""]))
    verdicts_df = apply_url_rules(pages, rules, hosts)
    rows = verdicts_df.collect()
    assert len(rows) == 2 * len(CASES)
    assert {(row.url, (row.rule, row.verdict)) for row in rows} == set(CASES.items())
    assert_colliding_columns_preserved(rows)
    assert not re.search("Join|Exchange|Python", plan_of(verdicts_df))


def test_verdicts_match_linear_scan_of_rules(spark):
    labels = ["a", "aa", "b"]
    hosts = [
        ".".join(x) for n in (1, 2, 3, 4) for x in itertools.product(labels, repeat=n)
    ]
    urls = list(itertools.product(hosts, ["", "/", "/x", "/x/y", "/xy"]))
    rules = [(["allow", "block"][n % 2], *urls[n]) for n in range(1, 200, 13)]
    blocklist = hosts[5::17]

    def reference_verdict(host: str, path: str) -> str:
        matching_rules = [
            x
            for x in rules
            if f".{host}".endswith(f".{x[1]}") and path.startswith(x[2])
        ]
        blocklist_verdict = (
            "block" if any(f".{host}".endswith(f".{x}") for x in blocklist) else "allow"
        )
        return max(
            matching_rules,
            key=lambda x: (len(x[1] + x[2]), x[0]),
            default=[blocklist_verdict],
        )[0]

    pages = table(
        spark, PAGES_SCHEMA, enumerate(f"http://{host}{path}" for host, path in urls)
    )
    blocklist_df = table(spark, {"host": pa.string()}, zip(blocklist))
    verdicts_df = apply_url_rules(
        pages, table(spark, RULES_SCHEMA, rules), blocklist_df
    )
    assert rows_of(verdicts_df, "page_id", "verdict") == [
        *enumerate(itertools.starmap(reference_verdict, urls))
    ]


def test_handles_empty_pages_rules_and_blocklist(spark):
    rules = table(spark, RULES_SCHEMA, jobs.URL_RULES)
    empty_hosts = table(spark, {"host": pa.string()}, [])
    assert apply_url_rules(table(spark, PAGES_SCHEMA, []), rules, empty_hosts).isEmpty()
    verdicts_df = apply_url_rules(
        table(spark, PAGES_SCHEMA, [(1, "a://É.B/C")]), rules.limit(0), empty_hosts
    )
    assert rows_of(verdicts_df, "host", "path", "rule", "verdict") == [
        ("É.b", "/C", None, "allow")
    ]


def test_filter_urls_matches_reference_sql(spark, corpus_dir):
    pages = duckdb.read_parquet(f"{corpus_dir}/pages.parquet")
    expected = pages.query("pages", URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(jobs.filter_urls(spark, corpus_dir), expected)
