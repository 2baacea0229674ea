"""Test word hashing, skewed lookup joins and connected components."""

import collections
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.llm.components import connected_components
from tallycast.llm.rows import skewed_lookup_join
from tallycast.llm.words import word_ids

TEXT_FRAGMENTS = [
    "a",
    "B",
    "abcdefgh",
    "É",
    "é",
    "7",
    "語",
    " ",
    "\n",
    ",",
    "\0",
    "\u00a0",
    "—",
    "。",
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
def test_words_and_ids_map_one_to_one(texts):
    expected = [re.findall(r"語|[^\W語]+", text.lower()) for text in texts]
    ids = word_ids(pa.array(["cut off", *texts], pa.string())[1:])
    assert ids.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), ids.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(ids.values.tolist()))


def test_lookup_join_avoids_partition_skew_on_hot_key(spark, no_broadcasts, setting):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(40_000).withColumn(
        "key", F.greatest(F.col("id") - 20_000, F.lit(0))
    )
    lookup_df = skewed_df.groupBy("key").agg(
        F.max("id").alias("value"), F.count("*").alias("n_rows")
    )
    joined_df = skewed_lookup_join(
        skewed_df, F.col("key"), lookup_df.filter("key != 7"), "last", F.col("id")
    )
    assert joined_df.filter("NOT last <=> if(key = 7, NULL, key + 20000)").isEmpty()
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("last"))
        .collect()
    ]
    assert sum(partition_sizes) == 39_999 and max(partition_sizes) < 6_000


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(n, n + 1) for n in range(12)]
    star = [(500, n) for n in range(100, 900)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (1, 0), (50, 50)], "a bigint, b bigint"
    )
    members = collections.defaultdict(set)
    for node, component in (
        connected_components(edges_df).select("node", "component").collect()
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(range(13)), set(range(100, 900))]
