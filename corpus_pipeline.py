"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last return exactly the columns of ``documents``. Null text is treated as empty,
nulls in other columns pass through, and empty input produces empty output. See each operator's
docstring for how it handles ties, duplicate rows and very long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.decontamination import drop_contaminated
from tallycast.llm.jobs import (
    DOCUMENT_COLUMNS,
    default_tokenizer,
    read_table,
    table_path,
)
from tallycast.llm.layout import bucket_documents
from tallycast.llm.line_dedup import remove_repeated_lines
from tallycast.llm.near_dedup import drop_near_duplicates
from tallycast.llm.quality_rules import filter_quality_documents
from tallycast.llm.rows import text_or_empty
from tallycast.sources.filesystem import Folder
from tallycast.sources.outputs import Outputs
from tallycast.sources.scratch import freeing_tables, shuffle_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Values exactly on a threshold pass, duplicate rows get the same result, and long texts are not
    truncated.
    """
    return filter_quality_documents(docs.select(*DOCUMENT_COLUMNS))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line windows, recompute ``n_chars`` and drop documents left blank.

    A window is kept in the document with the lowest id (nulls first). Null and empty texts are
    unchanged, rows with the same id and text get the same result, and long texts are not truncated.
    """
    has_removed_lines = F.col("n_removed_lines") > 0
    return (
        remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(~has_removed_lines | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster.

    Null ids sort last. Null and empty texts form a single cluster, duplicate rows collapse to one,
    the similarity threshold is inclusive, and long texts are not truncated.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, duplicate rows get the same result, match thresholds are
    inclusive, and long texts are not truncated.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and decode the token ids to verify a lossless round trip.

    Null and empty texts produce no tokens, duplicate rows are kept, and long texts are not
    truncated.
    """
    return (
        default_tokenizer(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            "lang",
            "source",
            "n_tokens",
            "token_ids",
            F.sha2("token_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
            (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trip_ok"),
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    The text is shuffled only once, into a bucketed layout that every stage preserves. After that,
    stages shuffle only their decisions, not the text. Scratch tables are released after each stage.
    """
    outputs = Outputs(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_bytes = Folder(spark, table_path(sf_dir, "documents")).size()
    with freeing_tables() as release_scratch_tables:
        docs, layout = bucket_documents(docs.select(*DOCUMENT_COLUMNS), input_bytes)
        for name, stage in STAGES:
            result_df = stage(spark, docs, sf_dir)
            with shuffle_cleanup(spark):
                docs = outputs.table(name, file_format=layout).replace(result_df)
            release_scratch_tables()
    return docs
