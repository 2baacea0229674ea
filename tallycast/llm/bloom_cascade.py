"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter contains the member keys. The second contains the first filter's false positives
from the key universe, the third contains the member keys that pass the second, and so on until no
false positives remain. A key in the universe is a member if and only if it passes an odd number of
consecutive filters (Larisch et al., 2017). There is no guarantee for keys outside the universe.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.generators import let
from tallycast.llm.rows import long_array
from tallycast.sources.scratch import stored

# This many hash functions give a false positive rate of 1/256.
DEFAULT_HASHES = 8
_MAX_HASHES = 40
_BITS_PER_HASH = 1 / math.log(2)
# The first filter is sized to produce about as many false positives as there are member keys, so
# the cascade grows linearly with the member set and only logarithmically with the corpus.
BYTES_PER_KEY = math.ceil((_MAX_HASHES + 2 * DEFAULT_HASHES) * _BITS_PER_HASH / 8)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter, stored as hash seeds and a bitset of 64-bit words."""

    seeds: range
    words: list[int]

    @classmethod
    def of(cls, keys_df: DataFrame, n_keys: int, seeds: range) -> "BloomFilter":
        """Build a filter from the ``key`` column; only aggregated words reach the driver."""
        n_words = math.ceil(n_keys * len(seeds) * _BITS_PER_HASH / 64)
        bits = F.array(
            *(_bit_index(F.lit(s).cast("bigint"), F.col("key"), n_words) for s in seeds)
        )
        words_df = (
            keys_df.select(F.explode(bits).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("index"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
        )
        words_by_index = dict(words_df.collect())
        return cls(seeds, [words_by_index.get(index, 0) for index in range(n_words)])

    def passes(self, key: Column) -> Column:
        """Return whether the filter might contain the key, i.e. all of the key's bits are set."""

        def is_set(bit: Column) -> Column:
            word = F.get(long_array(self.words), F.shiftright(bit, 6).cast("int"))
            return F.getbit(word, (bit % 64).cast("int")) == 1

        n_words = len(self.words)
        return F.forall(
            long_array(self.seeds),
            lambda seed: let(_bit_index(seed, key, n_words), is_set),
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters in which each level stores the previous one's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        n_hashes: int = DEFAULT_HASHES,
    ) -> "BloomCascade":
        """Build from two DataFrames with a non-null ``key`` column; both may contain duplicates."""
        n_members = members_df.count()
        if not n_members:
            return cls(())
        n_universe = universe_df.agg(F.approx_count_distinct("key")).first()[0]
        target_hashes = math.ceil(math.log2(1 + n_universe / n_members))
        levels = [
            BloomFilter.of(
                members_df,
                n_members,
                range(min(max(n_hashes, target_hashes), _MAX_HASHES)),
            )
        ]

        positives_df = universe_df.filter(levels[0].passes(F.col("key")))
        candidates_df = stored(
            positives_df.select("key", F.lit(False).alias("is_listed"))
            .union(members_df.select("key", F.lit(True)))
            .groupBy("key")
            .agg(F.max("is_listed").alias("is_listed"))
        )
        while True:
            false_positives_df = candidates_df.filter(
                F.col("is_listed") == (len(levels) % 2 == 0)
            )
            if not (n_false_positives := false_positives_df.count()):
                return cls(tuple(levels))
            first_seed = levels[-1].seeds.stop
            seeds = range(first_seed, first_seed + n_hashes)
            levels.append(BloomFilter.of(false_positives_df, n_false_positives, seeds))
            candidates_df = stored(
                candidates_df.filter(levels[-1].passes(F.col("key")))
            )

    def contains(self, key: Column) -> Column:
        """Return whether a key is a member. The result is exact only for keys in the universe."""
        in_next_level = F.lit(False)
        for level in reversed(self.levels):
            in_next_level = level.passes(key) & ~in_next_level
        return in_next_level


def _bit_index(seed: Column, key: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(seed, key), F.lit(64 * n_words))
