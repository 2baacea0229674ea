"""Bloom filter pruning that keeps non-matching rows out of a join's shuffle."""

import functools
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The false positive rate is about 0.2% with 2 million keys, and 13% with 15 million.
MAX_WORDS = 1 << 20
_BIT_SHIFTS = (46, 52, 58)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match a key and rows that cannot.

    The keys are broadcast as a Bloom filter of bounded size, so ``keys_df`` can be arbitrarily
    large. Each returned DataFrame scans ``df`` once.
    """
    key_hash = F.xxhash64(*key_columns)
    word_index = F.pmod(key_hash, F.lit(MAX_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = functools.reduce(Column.bitwiseOR, bit_masks)

    # Cast the keys to the column types of df: equal numbers of different types hash differently.
    keys_df = keys_df.select(
        *(F.col(c).try_cast(df.schema[c].dataType).alias(c) for c in key_columns)
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(key_mask) == key_mask
    candidate_df = joined_df.filter(may_match)
    unmatched_df = joined_df.filter(~may_match)
    return candidate_df.select(df.columns), unmatched_df.select(df.columns)


def is_auto_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within Spark's auto-broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold).groups()
    return n_bytes <= int(number) * 1024 ** "bkmgtp".index(unit)
