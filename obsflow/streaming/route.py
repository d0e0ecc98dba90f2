"""Streaming routers: arriving rows go to the month of their own ``ts`` in the store.

Each micro-batch is handled in ``foreachBatch``: classify, check that the month
exists, write under a label made of the stream's checkpoint and the batch id
(dynamic overwrite, so a replayed batch replaces its own rows), then publish
the rows just stored. The checkpoint is the commit point: after a stop or a
lost executor the stream resumes at the first uncommitted batch, and that
batch's rewrite leaves exactly one copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions.timefmt import month_label
from obsflow.operators.filters import allow_list, within_limits
from obsflow.presets import LIVE_RULES, TELEM_CHANNEL, TELEM_LIMITS, USER_LOG_CHANNEL, USER_LOG_EC, Rule
from obsflow.sources.store import MonthlyStore, write_side_table
from obsflow.streaming.feeds import publish_batch


def stream_label(checkpoint: str, epoch_id: int) -> str:
    """A batch label unique to one stream (its checkpoint) and one micro-batch."""
    return f"stream-{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:10]}-{epoch_id:08d}"


FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet file stream with a declared schema, over one file or a folder of part files.

    The last letter of the path goes into brackets: as a pattern it matches this path
    alone, and Spark's file stream then takes a single file as well as a folder.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = source.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query_writer, available_now: bool, timeout: float | None) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def route_telemetry(stream: DataFrame, store: MonthlyStore, checkpoint: str, feed_table: str,
                    rejected_table: str, rules: Iterable[Rule] = LIVE_RULES,
                    limits: dict[str, int] = TELEM_LIMITS, available_now: bool = True,
                    timeout: float | None = None) -> StreamingQuery:
    """Store each arriving row that passes the live allow-list into its existing month.

    Rows of months that do not exist are skipped; over-long rows are set aside
    in ``rejected_table``; every stored row is published on ``telem_updated``.
    """
    rules = tuple(rules)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        label = stream_label(checkpoint, epoch_id)
        rows = (batch.where(F.col("ts").isNotNull() & allow_list(rules))
                .withColumn("month", month_label(F.col("ts"))).persist())
        arrived = rows
        months = store.existing(r[0] for r in rows.select("month").distinct().collect())
        rows = rows.where(F.col("month").isin(months))
        fits = within_limits(limits)
        write_side_table(rows.where(~fits), rejected_table, label)
        store.write(rows.where(fits), label, on_missing="create")
        arrived.unpersist()
        publish_batch(store, label, feed_table, TELEM_CHANNEL)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout)


def route_user_log(stream: DataFrame, store: MonthlyStore, checkpoint: str, feed_table: str,
                   rejected_table: str, available_now: bool = True, timeout: float | None = None) -> StreamingQuery:
    """Store arriving log entries in their existing months, keeping ``ts`` unique.

    A candidate is set aside when its ``ts`` is already stored by another load,
    or when it occurs more than once among the stream's candidates: copies in
    one batch are all set aside, and a copy arriving in a later batch also
    withdraws the copy stored earlier. Withdrawal rewrites only the affected
    ``(month, batch)`` partitions, from a checkpointed copy.
    """
    spark = stream.sparkSession
    prefix = stream_label(checkpoint, 0).rsplit("-", 1)[0]

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        label = stream_label(checkpoint, epoch_id)
        cand = (batch.where(F.col("ts").isNotNull() & (F.col("ec") == USER_LOG_EC))
                .withColumn("month", month_label(F.col("ts"))).select(*store.kind.names, "month"))
        touched = store.existing(r[0] for r in cand.select("month").distinct().collect())
        cand = cand.where(F.col("month").isin(touched))
        stored = (store.read(with_partition=True)
                  .where(F.col("month").isin(touched) & (F.col("batch") != label))
                  .select("ts", F.col("batch").alias("_held_by")))
        counts = cand.groupBy("ts").agg(F.count(F.lit(1)).alias("_copies"))
        labeled = cand.join(counts, "ts").join(stored, "ts", "left")
        if spark.catalog.tableExists(rejected_table):
            earlier = (spark.table(rejected_table).where((F.col("batch") != label) & (F.col("status") == "repeated"))
                       .where(F.col("month").isin(touched)).select("ts").distinct().withColumn("_was_repeated", F.lit(True)))
            labeled = labeled.join(earlier, "ts", "left")
        else:
            labeled = labeled.withColumn("_was_repeated", F.lit(None).cast("boolean"))
        from_stream = F.col("_held_by").startswith(prefix)
        status = (F.when(F.col("_held_by").isNotNull() & ~from_stream, F.lit("stored"))
                  .when(F.col("_held_by").isNotNull() | F.col("_was_repeated").isNotNull()
                        | (F.col("_copies") > 1), F.lit("repeated"))
                  .otherwise(F.lit("accepted")))
        labeled = labeled.withColumn("status", status).checkpoint()
        accepted = labeled.where(F.col("status") == "accepted")
        store.write(accepted.select(*store.kind.names), label)
        withdraw = labeled.where((F.col("status") == "repeated") & from_stream).select("ts", "_held_by", "month")
        _withdraw(store, withdraw, rejected_table, label)
        rejected = labeled.where(F.col("status") != "accepted").select(*store.kind.names, "month", "status")
        write_side_table(rejected, rejected_table, label)
        publish_batch(store, label, feed_table, USER_LOG_CHANNEL)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout)


def _withdraw(store: MonthlyStore, keys: DataFrame, rejected_table: str, label: str) -> None:
    """Remove stored rows whose key turned out to repeat, moving them to the rejected table.

    The moved rows are recorded under ``<label>-withdrawn`` before their
    partitions are rewritten, so a replay of the batch still sees them; it adds to
    this record and never shortens it. A partition is overwritten in one step, and
    dropped only when none of its rows stay.
    """
    parts = keys.select("month", "_held_by").distinct().collect()
    moved_all = None
    rewrites = []
    for part in parts:
        month, held_by = part["month"], part["_held_by"]
        rows = store.read(with_partition=True).where((F.col("month") == month) & (F.col("batch") == held_by))
        gone = keys.where((F.col("month") == month) & (F.col("_held_by") == held_by)).select("ts").distinct()
        keep = rows.join(gone, "ts", "left_anti").select(*store.kind.names, "month").checkpoint()
        moved = rows.join(gone, "ts", "left_semi").select(*store.kind.names, "month").withColumn(
            "status", F.lit("repeated"))
        moved_all = moved if moved_all is None else moved_all.unionByName(moved)
        rewrites.append((month, held_by, keep))
    if moved_all is None:
        return
    record = f"{label}-withdrawn"
    if store.spark.catalog.tableExists(rejected_table):
        earlier = store.spark.table(rejected_table).where(F.col("batch") == record).drop("batch")
        moved_all = moved_all.unionByName(earlier).dropDuplicates()
    write_side_table(moved_all.checkpoint(), rejected_table, record)
    for month, held_by, keep in rewrites:
        if keep.take(1):
            store.append_batch(keep, held_by)
        else:
            store.drop_batches(month, [held_by])
