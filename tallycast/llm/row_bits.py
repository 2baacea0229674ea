"""Filter a Parquet scan by a key list too large to broadcast, without shuffling the scanned rows.

Parquet scans expose each row's file path and row index. Only the keys and these row positions are
joined with the key list. The result is packed into a bitmap with one bit per row and broadcast:
64 MiB covers 450 million rows, regardless of how many of them match.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.generators import let
from tallycast.sources.scratch import shuffle_cleanup, stored

# Number of consecutive rows of a file covered by one row of the broadcast bitmap table.
RUN_ROWS = 4096
_RUN_OVERHEAD_BYTES = 96
_RUN_KEYS = ("file", "run")


@dataclass(frozen=True)
class PlacedRows:
    """Rows with a unique position: a ``file``, a ``run`` of rows in it and an offset (``slot``)."""

    rows: DataFrame
    file: Column
    run: Column
    slot: Column

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int) -> "PlacedRows | None":
        """Return the rows with their positions if the measured bitmap size fits in ``max_bytes``.

        Also returns None if positions are unavailable (not a direct Parquet scan) or not unique
        (possible after an explode or a join). The files must not change during filtering.
        """
        try:
            metadata = df.metadataColumn("_metadata")
            file_hash = F.xxhash64(metadata["file_path"])
            row_index = metadata["row_index"]
            positioned = cls(
                df,
                file_hash,
                F.floor(row_index / RUN_ROWS),
                (row_index % RUN_ROWS).cast("int"),
            )
            bitmaps = _pack_bitmaps(positioned._places())
        except AnalysisException:
            return None
        with shuffle_cleanup(df.sparkSession):
            size_bytes, n_invalid_runs = bitmaps.agg(
                F.sum(8 * F.size("words") + _RUN_OVERHEAD_BYTES),
                F.count_if(~F.col("is_sound")),
            ).first()
        return (
            positioned
            if not n_invalid_runs and (size_bytes or 0) <= max_bytes
            else None
        )

    def filtered(self, key: Column, keys_df: DataFrame, how: str) -> DataFrame:
        """Apply a ``left_semi`` or ``left_anti`` join on ``key`` with single-column ``keys_df``."""
        matched = self._places(key.alias("key")).join(
            keys_df.toDF("key"), "key", "left_semi"
        )
        with shuffle_cleanup(self.rows.sparkSession):
            bitmaps = stored(_pack_bitmaps(matched).select(*_RUN_KEYS, "words"))
        is_set = (
            F.getbit(
                F.get(bitmaps["words"], F.shiftright(self.slot, 6)), self.slot % 64
            )
            == 1
        )
        in_run = (self.file == bitmaps["file"]) & (self.run == bitmaps["run"])
        return self.rows.join(F.broadcast(bitmaps), in_run & is_set, how)

    def _places(self, *extra_cols: Column) -> DataFrame:
        position_cols = (
            self.file.alias("file"),
            self.run.alias("run"),
            self.slot.alias("slot"),
        )
        return self.rows.select(*position_cols, *extra_cols)


def _pack_bitmaps(positions: DataFrame) -> DataFrame:
    """Pack each run's slots into 64-bit ``words``; ``is_sound`` means every row has its own bit."""
    index = F.zeroifnull(F.shiftright("slot", 6)).alias("index")
    word = F.zeroifnull(F.expr("bit_or(shiftleft(1L, slot % 64))")).alias("word")

    def to_dense_array(words_by_index: Column) -> Column:
        indexes = F.sequence(F.lit(0), F.array_max(F.map_keys(words_by_index)))
        return F.transform(
            indexes, lambda i: F.zeroifnull(F.try_element_at(words_by_index, i))
        )

    return (
        positions.groupBy(*_RUN_KEYS, index)
        .agg(word, F.count("*").alias("n_rows"))
        .groupBy(*_RUN_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("index", "word"))).alias(
                "words"
            ),
            F.bool_and(F.bit_count("word") == F.col("n_rows")).alias("is_sound"),
        )
        .withColumn("words", let(F.col("words"), to_dense_array))
    )
