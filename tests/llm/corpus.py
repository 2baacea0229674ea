"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import itertools
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that the operators use for their internal temporary columns.
COLLIDING_COLUMNS = (
    "key key_ value doc node both cuts cuts_key found n_rows a.b".split()
)

_SYLLABLES = "ba ko mi ru te za lo pé nu vi sha gor".split()
_WORDS = [
    "".join(parts)
    for n in (1, 2, 3, 4)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(3, len(_WORDS) + 3))
)


def words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def prose(seed: int, count: int = 80, words_per_line: int = 12) -> str:
    lines = itertools.batched(words(seed, count), words_per_line)
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_random_words(text: str, n_changes: int, seed: int) -> str:
    """Replace ``n_changes`` randomly chosen words with high-frequency words."""
    rng, tokens = random.Random(seed), text.split(" ")
    for idx in rng.sample(range(len(tokens)), n_changes):
        tokens[idx] = rng.choice(_WORDS[:3])
    return " ".join(tokens)


def table(
    spark: SparkSession, schema: pa.Schema | dict, rows: Iterable[tuple]
) -> DataFrame:
    schema = pa.schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def add_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding colliding columns."""
    docs_df = table(spark, DOCUMENTS_SCHEMA, ((*row, "en", "web")[:4] for row in rows))
    return add_colliding_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("bigint")), *extra_columns
    )


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}
