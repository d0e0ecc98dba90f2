"""Stateful stream jobs: running counts and first-arrival deduplication.

Neither uses a watermark: late rows are counted in their own month and a copy
is recognised however late it comes, so the state is kept for every key. Both
are JVM streaming aggregates; the state lives in the checkpoint (use the RocksDB
state store provider for large key sets), and a restart resumes from it without
counting or emitting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions.timefmt import month_label

DEDUPE_KEYS = ("ts", "device", "msg", "ec")


def running_counts(stream: DataFrame) -> DataFrame:
    """Rows per device and month of ``ts`` (NULL month for NULL ``ts``), as a streaming aggregate."""
    return stream.groupBy("device", month_label(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"))


def write_running_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         timeout: float | None = None) -> StreamingQuery:
    """Keep the counts table current: each micro-batch replaces it with the complete result."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").format("parquet").saveAsTable(table)

    writer = (running_counts(stream).writeStream.outputMode("complete").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Per micro-batch, the groups of copies seen for the first time, with their earliest ``recv``.

    Copies are rows with equal ``ts``, ``device``, ``msg`` and ``ec`` (NULL
    equal to NULL). A streaming aggregate keeps, per group, the smallest
    ``recv`` and the first and last batch times that touched it; in a
    micro-batch ``current_timestamp()`` is that batch's own fixed time (kept in
    the offset log, so a replay sees the same value). A group is new in a batch
    exactly when its first and last batch times are equal. Run in update mode,
    so each batch emits the groups it touched.
    """
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    return (stamped.groupBy(*DEDUPE_KEYS)
            .agg(F.min("recv").alias("recv"), F.min("_batch_time").alias("_first_batch"),
                 F.max("_batch_time").alias("_last_batch")))


def write_first_arrivals(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         timeout: float | None = None) -> StreamingQuery:
    """Append first arrivals to a table; a replayed micro-batch replaces its own rows."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select(*DEDUPE_KEYS, "recv")
        labeled = new.withColumn("epoch", F.lit(epoch_id))
        spark = batch.sparkSession
        if not spark.catalog.tableExists(table):
            labeled.limit(0).write.format("parquet").partitionBy("epoch").saveAsTable(table)
        labeled.write.insertInto(table, overwrite=True)

    writer = (first_arrivals(stream).writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query
