"""Joins against lookup tables that are usually, but not always, small enough to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.sources.key_filter import split_by_bloom_filter
from tallycast.sources.scratch import materialize

BROADCAST_SETTING = "spark.tallycast.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16
_NUM_SALTS = 64
ROWS_PER_SALT = 200_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def measure_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size, in bytes, of a DataFrame with a flat schema."""
    string_columns = (name for name, dtype in rows.dtypes if dtype == "string")
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns)
    row_size = sum(lengths, F.lit(_BYTES_PER_FIELD * len(rows.columns)).cast("bigint"))
    return rows.agg(F.sum(row_size)).first()[0] or 0


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join ``key``. ``is_small`` is true if it can be broadcast."""

    rows: DataFrame
    key: Sequence[str]
    is_small: bool

    @classmethod
    def measure(cls, rows: DataFrame, key: Sequence[str]) -> "Lookup":
        """Materialize the rows and check their size against the broadcast limit."""
        rows = materialize(rows)
        return cls(
            rows,
            key,
            measure_size_bytes(rows) <= get_broadcast_limit(rows.sparkSession),
        )

    @classmethod
    def of_keys(cls, rows: DataFrame, key: Sequence[str]) -> "Lookup":
        """Build a lookup of the distinct keys in ``rows``, for semi and anti joins."""
        return cls.measure(rows.select(*key).distinct(), key)

    def join(
        self, facts: DataFrame, how: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``facts`` (the left side) with the lookup.

        A small lookup is broadcast. A large one uses a sort-merge join, salted by the
        ``spread_by`` columns if given, so that a hot key does not end up in a single task.
        """
        key = list(self.key)
        if self.is_small:
            return facts.join(F.broadcast(self.rows), key, how)
        if not spread_by:
            return facts.join(self.rows.hint("merge"), key, how)
        salted_df = facts.withColumn(
            "_salt", F.pmod(F.hash(*spread_by), F.lit(_NUM_SALTS))
        )
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        return salted_df.join(replicated_df.hint("merge"), [*key, "_salt"], how).drop(
            "_salt"
        )

    def keep(self, facts: DataFrame) -> DataFrame:
        """Semi join ``facts`` with the lookup, using a Bloom filter to reduce any shuffle."""
        if not self.is_small:
            facts, _ = split_by_bloom_filter(facts, self.rows, self.key)
        return self.join(facts, "left_semi")


def join_skewed_keys(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join ``facts`` with a dimension table of similar size that is unique by ``key``.

    Only keys with more than ``ROWS_PER_SALT`` fact rows are salted, in proportion to their row count.
    """
    n_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias("_n_salts")
    hot_keys = Lookup.measure(
        facts.groupBy(*key).agg(n_salts).filter("_n_salts > 1"), key
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    row_salt = F.pmod(F.hash(*spread_by), n_salts)
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    salted_df = hot_keys.join(facts, "left", spread_by).withColumn("_salt", row_salt)
    replicated_df = hot_keys.join(dimension, "left").withColumn(
        "_salt", F.explode(all_salts)
    )
    return salted_df.join(replicated_df.drop("_n_salts"), [*key, "_salt"]).drop(
        "_salt", "_n_salts"
    )
