"""Reports kept current by streams, with late rows in their place.

A row's place in time order depends on all rows before it, so one late row moves every later one. No stored
place is ever rewritten for that: beside its rows, each micro-batch stores how many rows it brought for each time. Readers get
places from these counts, minute by minute. The work of a micro-batch depends on its own rows only, and no watermark drops late ones.

Micro-batches write under their own number, and the checkpoint is the commit point. A micro-batch that is repeated after a stop
replaces what it wrote, so no row is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions.timefmt import month_label
from obsflow.operators.filters import allow_list, within_limits
from obsflow.operators.ordering import distinct_counts, pairs_of_counts, ranks_of_counts
from obsflow.operators.periods import heartbeats
from obsflow.plans.reports import report_rows
from obsflow.presets import LIVE_RULES, REPORT_COLUMNS, TELEM_LIMITS, Rule
from obsflow.sources.store import replace_partition


def keep_parts(stream: DataFrame, parts: Mapping[str, Callable[[DataFrame], DataFrame]], checkpoint: str,
               available_now: bool = True, timeout: float | None = None) -> StreamingQuery:
    """Write what each function makes of every micro-batch to its table, partitioned by ``epoch``."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        for table, make in parts.items():
            rows = make(batch)
            if not rows.sparkSession.catalog.tableExists(table):
                rows.limit(0).withColumn("epoch", F.lit("")).write.partitionBy("epoch").format("parquet").saveAsTable(table)
            replace_partition(rows, table, epoch=f"{epoch_id:09d}")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def arrived(spark: SparkSession, table: str) -> DataFrame:
    """Rows that have arrived so far for each distinct time, from the counts that micro-batches stored."""
    return spark.table(table).groupBy("ts").agg(F.sum("_n").alias("_n"))


def keep_report(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                timeout: float | None = None) -> StreamingQuery:
    """Keep the telemetry report of a stream of curated rows in ``table`` and its counts in ``table__times``."""
    return keep_parts(stream, {f"{table}__times": distinct_counts, table: report_rows}, checkpoint, available_now, timeout)


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The report over every row that has arrived, each with its rank among them."""
    ranks = ranks_of_counts(arrived(spark, f"{table}__times"))
    return spark.table(table).join(ranks, "ts", "left").select(*REPORT_COLUMNS)


def keep_periods(stream: DataFrame, table: str, checkpoint: str, months: Iterable[str], rules: Iterable[Rule] = LIVE_RULES,
                 available_now: bool = True, timeout: float | None = None) -> StreamingQuery:
    """Keep the times of all heartbeats that the live routing of raw telemetry stores in ``months``, in ``table``."""
    months, rules = list(months), tuple(rules)

    def beats(batch: DataFrame) -> DataFrame:
        routed = batch.where(allow_list(rules) & within_limits(TELEM_LIMITS) & month_label(F.col("ts")).isin(months))
        return distinct_counts(heartbeats(routed))

    return keep_parts(stream, {table: beats}, checkpoint, available_now, timeout)


def read_periods(spark: SparkSession, table: str) -> DataFrame:
    """One observing period for each heartbeat so far, until the next one; a late heartbeat splits its period."""
    pairs = pairs_of_counts(arrived(spark, table), out="observing_end")
    return pairs.select(F.col("ts").alias("observing_start"), "observing_end")
