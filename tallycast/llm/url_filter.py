"""Classify URLs using allow/block rules and a host blocklist, without joining the pages.

Each entry is encoded as a lookup key of its kind, host and path. A URL generates one candidate key
per entry shape (kind, host label count and path length). A Bloom filter cascade built over all
candidate keys then gives an exact membership test.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.bloom_cascade import BYTES_PER_KEY, BloomCascade
from tallycast.llm.rows import unique_column_name
from tallycast.operators.lookups import get_broadcast_limit
from tallycast.sources.scratch import materialize, stored

ALLOW, BLOCK = "allow", "block"
_BLOCKLIST_KIND = "hosts"
_KIND_LENGTH = 5
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches userinfo, a trailing dot and a port, none of which change the site a host refers to.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?:[0-9]*+\z|\.\z"
_KEY_SHAPES_TYPE = "array<struct<kind: string, n_labels: int, path_length: int>>"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``host_listed`` to rows with a ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match wins; ties go to block
    rules, then to the rule that sorts last. If no rule matches, a URL is blocked if and only if its
    host equals or is a subdomain of a ``host`` in ``blocked_hosts``, ignoring userinfo, port and
    trailing dot.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. A null rule path
    matches every path. Entries with no host, an unknown verdict, or a path that does not start with
    ``/`` are ignored. Duplicate entries count once; duplicate pages are each classified. Empty
    lists allow everything, URLs may have any length, and empty ``pages`` yields empty output.
    Existing columns with the same names as the added ones are overwritten.

    If the entries exceed the broadcast limit, they are split across cascades applied in sequence.
    """
    entries = stored(_build_lookup_entries(rules, blocked_hosts))
    matches_col = unique_column_name(pages, "found")
    url = F.col("url")
    result_df = pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            matches_col: F.array().cast("array<string>"),
        }
    )
    candidates = _candidate_keys(entries)
    universe = result_df.select(F.explode(candidates).alias("key"))

    n_cascades = math.ceil(
        entries.count() * BYTES_PER_KEY / get_broadcast_limit(pages.sparkSession)
    )
    for cascade_index in range(n_cascades):
        cascade_entries = entries.filter(
            F.pmod(F.hash("key"), F.lit(n_cascades)) == cascade_index
        )
        matched_keys = F.filter(
            candidates, BloomCascade.build(cascade_entries, universe).contains
        )
        result_df = materialize(result_df) if cascade_index else result_df
        result_df = result_df.withColumn(
            matches_col, F.concat(matches_col, matched_keys)
        )

    host_listed = F.exists(matches_col, lambda key: key.startswith(_BLOCKLIST_KIND))
    matched_rules = F.filter(matches_col, lambda key: ~key.startswith(_BLOCKLIST_KIND))
    best_rule = F.array_max(
        F.transform(matched_rules, lambda k: F.struct(F.length(k), k.alias("key")))
    )["key"]
    blocklist_verdict = F.when(host_listed, BLOCK).otherwise(ALLOW)
    return result_df.withColumns(
        {
            "rule": F.substr(best_rule, F.lit(_KIND_LENGTH + 1)),
            "verdict": F.coalesce(
                F.left(best_rule, F.lit(_KIND_LENGTH)), blocklist_verdict
            ),
            "host_listed": host_listed,
        }
    ).drop(matches_col)


def _build_lookup_entries(rules: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    """Return the lookup key and shape of each valid rule and blocklisted host."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    shape = F.struct(
        "kind",
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )
    return (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select(F.col("verdict").alias("kind"), "host", "path")
        .union(blocked_hosts.select(F.lit(_BLOCKLIST_KIND), "host", F.lit("")))
        .filter(
            (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
        )
        .select(F.concat("kind", host, path).alias("key"), shape.alias("shape"))
    )


def _candidate_keys(entries: DataFrame) -> Column:
    """For each entry shape, build the only key of that shape that can match a row's host and path.

    The number of shapes scales with the length of the longest entry, not the number of entries.
    """
    shapes_json = entries.agg(F.to_json(F.collect_set("shape"))).first()[0]

    def build_key(shape: Column) -> Column:
        stripped_host = F.regexp_replace("host", _HOST_STRIP_PATTERN, "")
        host = F.when(shape["kind"] == _BLOCKLIST_KIND, stripped_host).otherwise(
            F.col("host")
        )
        host = F.call_function("substring_index", host, F.lit("."), -shape["n_labels"])
        return F.concat(shape["kind"], host, F.left("path", shape["path_length"]))

    return F.transform(F.from_json(F.lit(shapes_json), _KEY_SHAPES_TYPE), build_key)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
