"""Change feeds: one JSON message per stored row, on a named channel.

A message is a JSON object with the row's columns in table order. ``ts`` is
ISO-8601 with microseconds and offset, NULLs are kept as ``null``, and the
payload ``msg`` is embedded as a JSON value (verbatim when it is strict JSON,
``null`` when it is not). Feeds are written from the rows a load just stored,
under the same batch label, so a retried load republishes nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.scalar import row_json
from obsflow.presets import TELEM_CHANNEL, USER_LOG_CHANNEL
from obsflow.schema import LOG_COLUMNS, TELEM_COLUMNS
from obsflow.sources.store import MonthlyStore, write_side_table


def feed_messages(rows: DataFrame, channel: str, columns: Sequence[str]) -> DataFrame:
    """``(channel, payload)`` for each row."""
    payload = row_json(*[(c, F.col(c)) for c in columns], json_columns=("msg",))
    return rows.select(F.lit(channel).alias("channel"), payload.alias("payload"))


def feed_telemetry(inserted: DataFrame) -> DataFrame:
    """Messages for rows inserted into the curated telemetry store."""
    return feed_messages(inserted, TELEM_CHANNEL, TELEM_COLUMNS)


def feed_user_log(inserted: DataFrame) -> DataFrame:
    """Messages for rows inserted into the curated log store."""
    return feed_messages(inserted, USER_LOG_CHANNEL, LOG_COLUMNS)


def publish_batch(store: MonthlyStore, batch: str, feed_table: str, channel: str) -> None:
    """Publish the rows stored under ``batch`` into the feed table, under the same label."""
    stored = store.read(with_partition=True).where(F.col("batch") == batch)
    columns = store.kind.names
    write_side_table(feed_messages(stored, channel, columns), feed_table, batch)


def read_feed(spark, feed_table: str) -> DataFrame:
    return spark.table(feed_table).select("channel", "payload")
