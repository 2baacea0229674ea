"""Bucket a corpus once, so that a chain of filters shuffles only its filter results."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.sources.buckets import MAX_BUCKETS, BucketedParquet
from tallycast.sources.formats import PARQUET, FileFormat
from tallycast.sources.scratch import shuffle_cleanup, stored

BUCKET_BYTES = 64 << 20


def bucket_documents(docs: DataFrame, n_bytes: int) -> tuple[DataFrame, FileFormat]:
    """Bucket documents by ``doc_id`` and return them with a format that preserves the bucketing.

    ``n_bytes`` is their size in storage. If any id, including null, has more rows than an average
    bucket, bucketing would skew those rows into one task. The documents are then returned
    unbucketed, and joins distribute them by id and text. Empty input is also returned unbucketed.
    Rows and columns never change.
    """
    spark = docs.sparkSession
    n_buckets = max(
        math.ceil(n_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    layout = BucketedParquet(key="doc_id", n_buckets=min(n_buckets, MAX_BUCKETS))
    with shuffle_cleanup(spark):
        max_per_id, n_rows = (
            docs.groupBy("doc_id").count().agg(F.max("count"), F.sum("count")).first()
        )
        if not n_rows or max_per_id > math.ceil(n_rows / layout.n_buckets):
            return docs, PARQUET
        return stored(layout.dealt(docs), layout), layout
