"""Document keys and helpers for joining per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.row_bits import PlacedRows
from tallycast.operators.lookups import get_broadcast_limit
from tallycast.sources.scratch import stored

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, which bounds the hot key count.
MAX_HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 64


def text_or_empty() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key(*extra_cols: str) -> Column:
    """Build a composite document key from ``doc_id`` and a hash of the text and ``extra_cols``.

    The key supports joins and sorting even with null or duplicate ids; null ids sort first.
    """
    content_hash = F.xxhash64(
        "text", *(F.coalesce(name, F.lit("\0")) for name in extra_cols)
    )
    return F.struct("doc_id", content_hash.alias("content"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def long_array(values) -> Column:
    """Build a constant ``array<bigint>`` column without a JVM call per element."""
    return F.from_json(F.lit(f"[{','.join(map(str, values))}]"), "array<bigint>")


def lookup_join(
    rows: DataFrame, doc: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df.value`` as ``name``, on ``key`` = :func:`document_key` ``doc``."""
    key_name = unique_column_name(rows, f"{name}_key")
    values = lookup_df.select(F.col("key").alias(key_name), F.col("value").alias(name))
    return _join_decisions(rows, doc, values, "left").drop(key_name)


def skewed_lookup_join(
    rows: DataFrame, key: Column, lookup_df: DataFrame, name: str, spread_by: Column
) -> DataFrame:
    """Like ``lookup_join``, but for arbitrary keys that may be heavily skewed.

    ``lookup_df.n_rows`` is the row count per key. Hot keys are resolved by a broadcast join with
    fewer than ``MAX_HOT_KEYS`` rows, and their rows are salted by ``spread_by`` in the shuffle join
    that resolves all other keys. ``lookup_df`` is read three times, so it should be materialized.
    """
    key_name, hot_name, salt = (
        unique_column_name(rows, f"{name}_{x}") for x in ("key", "hot", "salt")
    )
    is_hot = (
        F.col("n_rows")
        > (lookup_df.agg(F.sum("n_rows")).first()[0] or 0) / MAX_HOT_KEYS
    )
    lookup_key = F.col("key").alias(key_name)
    value = F.col("value")
    hot_df = lookup_df.filter(is_hot).select(lookup_key, value.alias(hot_name))
    cold_df = lookup_df.select(
        lookup_key, F.when(~is_hot, 0).alias(salt), value.alias(name)
    )
    return (
        rows.withColumn(key_name, key)
        .join(F.broadcast(hot_df), key_name, "left")
        .withColumn(salt, F.when(F.isnull(hot_name), 0).otherwise(F.hash(spread_by)))
        .join(cold_df, [key_name, salt], "left")
        .withColumn(name, F.coalesce(hot_name, name))
        .drop(key_name, hot_name, salt)
    )


def without(rows: DataFrame, doc: Column, listed: DataFrame) -> DataFrame:
    """Anti join: keep rows whose :func:`document_key` ``doc`` isn't in single-column ``listed``."""
    return _join_decisions(
        rows, doc, listed.toDF(unique_column_name(rows, "key")), "left_anti"
    )


def among(rows: DataFrame, doc: Column, listed: DataFrame) -> DataFrame:
    """Semi join: keep rows whose :func:`document_key` ``doc`` is in single-column ``listed``."""
    return _join_decisions(
        rows, doc, listed.toDF(unique_column_name(rows, "key")), "left_semi"
    )


def _join_decisions(
    rows: DataFrame, doc: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join on the first column of ``decisions``; broadcast if its measured size fits, else shuffle.

    Spark's auto-broadcast threshold ignores the size of the other side, and would shuffle all texts
    for a few decisions. Semi and anti joins on a Parquet scan first fall back to broadcasting a
    bitmap with one bit per row. The sort-merge join uses ``doc_id`` directly as a join key, so rows
    bucketed by it are not shuffled. Null ids never match on that key and are joined separately.
    """
    decisions, join_key = stored(decisions), F.col(decisions.columns[0])
    row_size = (
        F.octet_length(F.to_json(F.struct(*decisions.columns))) + _ROW_OVERHEAD_BYTES
    )
    size_bytes, n_null_ids = decisions.agg(
        F.sum(row_size), F.count_if(join_key.doc_id.isNull())
    ).first()
    broadcast_limit = get_broadcast_limit(rows.sparkSession)
    if (size_bytes or 0) <= broadcast_limit:
        return rows.join(F.broadcast(decisions), doc == join_key, how)
    if how != "left" and (positioned := PlacedRows.of(rows, broadcast_limit)):
        return positioned.filtered(doc, decisions, how)

    def merge_join(rows: DataFrame, decisions: DataFrame, *fields: str) -> DataFrame:
        return rows.join(
            decisions.hint("merge"), [doc[x] == join_key[x] for x in fields], how
        )

    if not n_null_ids:
        return merge_join(rows, decisions, "doc_id", "content")
    return merge_join(
        rows.filter(doc.doc_id.isNotNull()), decisions, "doc_id", "content"
    ).union(
        merge_join(
            rows.filter(doc.doc_id.isNull()),
            decisions.filter(join_key.doc_id.isNull()),
            "content",
        )
    )
