"""Replay a stored table through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallycast.functions.dates import epoch_micros
from tallycast.sources.filesystem import Folder
from tallycast.sources.journal import Journal
from tallycast.sources.scratch import is_local, new_scratch_folder

NUM_BATCHES = 3
# The state partition count is fixed for a stream's lifetime, so size it for future state growth.
STATE_PARTITIONS_KEY = "spark.tallycast.statePartitions"

_LOCAL_STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    landing_dir: Folder,
    batches: int = NUM_BATCHES,
    in_order_of: str | None = None,
) -> None:
    """Write ``df`` to ``landing_dir`` in batches, waiting for the stream to process each one.

    If ``in_order_of`` names a timestamp column, rows are range-partitioned on it into batches of
    roughly equal size, nulls first. Otherwise they are hash-partitioned on the first column and
    arrive heavily out of order. The query is stopped after the first batch and restarted from its
    checkpoint.

    Replaying to the same directory again reuses the original batch assignment and delivers only
    the missing batches. It raises ``ValueError`` if the input rows have changed.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_folder(spark, "replay")
    journal = Journal(landing_dir / "_journal")
    batch_plan = journal.latest()
    if in_order_of is None:
        batch_index = F.pmod(
            F.xxhash64(df.columns[0]), F.lit(batch_plan.setdefault("batches", batches))
        )
    else:
        event_time = epoch_micros(F.col(in_order_of))
        if not batch_plan:
            upper_bounds = F.percentile_approx(
                event_time, [n / batches for n in range(1, batches + 1)]
            )
            batch_plan["ends"] = df.agg(upper_bounds).first()[0] or [0]
        batch_index = F.size(
            F.filter(F.lit(batch_plan["ends"]), lambda bound: event_time > bound)
        )
    checksum = str(df.agg(F.sum(F.hash(*df.columns))).first()[0])
    if batch_plan.setdefault("digest", checksum) != checksum:
        raise ValueError(
            f"{landing_dir} holds the replay of other rows; choose a new output folder"
        )
    journal.add(batch_plan)

    df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
        staging_dir.path
    )
    if not staging_dir.names():
        # Write one batch even for empty input, so the job still creates its tables.
        df.write.parquet(str(staging_dir / "batch=0"))

    delivered = landing_dir.names()
    pending = sorted(
        (name for name in staging_dir.names() if name not in delivered), key=len
    )
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    for batch_names in (pending[:1], pending[1:]):
        query = _start_query(spark, build_writer(reader.parquet(landing_dir.path)))
        try:
            for name in batch_names:
                (staging_dir / name).move_to(landing_dir / name)
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with its own shuffle partition count, which it captures at startup.

    Spark cannot coalesce state partitions and commits each one in every micro-batch. If
    ``STATE_PARTITIONS_KEY`` is unset, the session's count is used, capped in local mode.
    """
    session_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    default_partitions = (
        min(session_partitions, _LOCAL_STATE_PARTITIONS)
        if is_local(spark)
        else session_partitions
    )
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        spark.conf.get(STATE_PARTITIONS_KEY, str(default_partitions)),
    )
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, session_partitions)
