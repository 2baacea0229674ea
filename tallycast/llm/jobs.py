"""Jobs that run the corpus operators with default settings on a directory of Parquet tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm import byte_bpe, pii, sharding
from tallycast.llm.decontamination import find_contamination
from tallycast.llm.html_extraction import extract_main_text
from tallycast.llm.importance import resample
from tallycast.llm.line_dedup import remove_repeated_lines
from tallycast.llm.near_dedup import find_near_duplicates
from tallycast.llm.quality_classifier import score_quality
from tallycast.llm.quality_rules import evaluate_quality
from tallycast.llm.spelling import SpellingConfig, group_spellings, extract_words
from tallycast.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tallycast.sources.outputs import Outputs

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 16

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Blocklist of advertising, adult, gambling and spam sites under each crawled domain.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer(
    spark: SparkSession, rank_file: str | None = None
) -> byte_bpe.Tokenizer:
    """Load a tokenizer from a rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_bpe.Tokenizer(spark, byte_bpe.Vocabulary(byte_bpe.read_ranks(path)))


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
    blocked_hosts: Sequence[str] = BLOCKED_HOSTS,
) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to the blocklist."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        _create_literal_df(spark, rules, "verdict", "host", "path"),
        _create_literal_df(spark, [[host] for host in blocked_hosts], "host"),
    )
    return verdicts_df.drop("url")


def tokenize_documents(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of both results."""
    tokenizer = default_tokenizer(spark, rank_file)
    return tokenizer.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier co-trained from the labelled documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Write the documents to shards keyed by ``doc_id`` and read back their shard assignments."""
    docs = read_table(spark, data_dir, "documents")
    assigned_df = sharding.assign_shards(docs, F.col("doc_id"), range(n_shards))
    written_df = sharding.write_shards(
        assigned_df, Outputs(spark, out_dir).new_export("shards")
    )
    return written_df.select("doc_id", "slot", "shard")


def flag_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or paraphrased."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the baseline statistics for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the texts, keeping the first occurrence."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. The counts and digest exclude obfuscated matches."""
    pii_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    unobfuscated_spans = F.filter("pii", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("bigint")

    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        F.sha2(pii.format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        pii.format_spans(F.col("pii")).alias("spans"),
        (F.size("pii") > 0).alias("has_personal_data"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, one block per line."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def group_spelling_variants(
    spark: SparkSession, data_dir: str, settings: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Map each word in the documents to a much more frequent word it may be a misspelling of."""
    docs = read_table(spark, data_dir, "documents")
    return group_spellings(extract_words(docs, settings.min_length), settings)


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark and sample 25% by that weight."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(docs, benchmark)


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Build a small DataFrame from string literals in the query plan, so it needs no Python worker."""
    values = F.array(*(F.lit(list(row)) for row in rows)).cast("array<array<string>>")
    df = spark.range(0, 1, 1, 1).select(F.explode(values).alias("row"))
    return df.select(*(F.col("row")[i].alias(name) for i, name in enumerate(columns)))
