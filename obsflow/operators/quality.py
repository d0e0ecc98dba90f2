"""Data-quality checks on raw telemetry: validation labels, late arrivals, month existence."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.payload import is_json_object
from obsflow.functions.timefmt import month_label
from obsflow.operators.filters import allow_list, within_limits
from obsflow.presets import BACKFILL_RULES, TELEM_LIMITS, Rule


def quarantine(df: DataFrame, rules: Iterable[Rule] = BACKFILL_RULES,
               limits: dict[str, int] = TELEM_LIMITS) -> DataFrame:
    """Add ``reason``: the first rule a row breaks, or ``ok``.

    In order: ``null_ts``; ``bad_payload`` (NULL or not a strict JSON object);
    ``too_long`` (a text column over its character limit); ``not_allowed``
    (fails the allow-list).
    """
    reason = (F.when(F.col("ts").isNull(), F.lit("null_ts"))
              .when(F.col("msg").isNull() | ~is_json_object(F.col("msg")), F.lit("bad_payload"))
              .when(~within_limits(limits), F.lit("too_long"))
              .when(~allow_list(rules), F.lit("not_allowed"))
              .otherwise(F.lit("ok")))
    return df.withColumn("reason", reason)


def set_aside(labeled: DataFrame, table: str) -> None:
    """Append the rows whose ``reason`` is not ``ok`` to a quarantine table, by reason."""
    bad = labeled.where(F.col("reason") != "ok")
    bad.write.mode("append").format("parquet").partitionBy("reason").saveAsTable(table)


def late_arrivals(df: DataFrame) -> DataFrame:
    """Rows that reached the store after their own month had ended, with the lag."""
    month = month_label(F.col("ts"))
    recv_month = month_label(F.col("recv"))
    lag = F.floor((F.unix_micros(F.col("recv")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000))
    return (df.where(F.col("ts").isNotNull() & (recv_month > month))
            .withColumn("month", month).withColumn("recv_month", recv_month)
            .withColumn("lag_seconds", lag.cast("bigint")))


def existing_months_only(df: DataFrame, months: DataFrame, anti: bool = False) -> DataFrame:
    """Rows whose month is listed in ``months`` (a one-column ``month`` frame), plus ``month``.

    The month list has one row per calendar month, so its size is bounded by the
    time span, not by the data; it is broadcast to a semi (or anti) join.
    """
    keyed = df.where(F.col("ts").isNotNull()).withColumn("month", month_label(F.col("ts")))
    listed = F.broadcast(months.select("month").distinct())
    return keyed.join(listed, "month", "left_anti" if anti else "left_semi").select(*df.columns, "month")
