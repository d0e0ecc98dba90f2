"""Observing periods, observing sessions, and the range join of events to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.payload import json_text
from obsflow.functions.timefmt import as_timestamp
from obsflow.operators.ordering import (DEFAULT_BUCKET_SECONDS, bucket_of, next_timestamp, next_where,
                                        previous_value)

OBSERVERS = "observers"


def heartbeats(observer_rows: DataFrame, device: str = OBSERVERS) -> DataFrame:
    """Rows of the observer device whose ``observing`` field reads exactly ``true``."""
    flag = json_text(F.col("msg"), "observing")
    return observer_rows.where((F.col("device") == device) & F.coalesce(flag == "true", F.lit(False)))


def observing_periods(month_rows: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Heartbeat periods: each active-observer row paired with the next one.

    The filter comes before the pairing, so a period ends at the next heartbeat,
    idle gaps included; repeated heartbeats give zero-length periods and the
    last period has a NULL end.
    """
    beats = heartbeats(month_rows)
    return next_timestamp(beats, "ts", "observing_end", bucket_seconds).select(
        F.col("ts").alias("observing_start"), "observing_end")


def observer_readings(month_rows: DataFrame, device: str = OBSERVERS) -> DataFrame:
    """One reading per distinct ``ts``: true when every row at that time says observing ``true``."""
    flag = F.coalesce(json_text(F.col("msg"), "observing") == "true", F.lit(False))
    return (month_rows.where(F.col("device") == device)
            .groupBy("ts").agg(F.bool_and(flag).alias("observing")))


def observing_sessions(month_rows: DataFrame, month_end: str | dt.datetime,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions ``[start, end)``: from a switch to observing until the next switch away.

    An open session ends at ``month_end``.
    """
    readings = observer_readings(month_rows)
    with_prev = previous_value(readings, "observing", out="_prev", bucket_seconds=bucket_seconds)
    starts = with_prev.where(F.col("observing") & ~F.coalesce(F.col("_prev"), F.lit(False)))
    ends = next_where(readings.withColumn("_off", ~F.col("observing")), "_off", out="_end",
                      bucket_seconds=bucket_seconds)
    return (starts.select("ts").join(ends.select("ts", "_end"), "ts")
            .select(F.col("ts").alias("session_start"),
                    F.coalesce(F.col("_end"), as_timestamp(month_end)).alias("session_end")))


def choose_bin_seconds(periods: DataFrame, start: str, end: str, floor_seconds: int = 60,
                       ceiling_seconds: int = 86_400) -> int:
    """A bin width near the mean period length, clamped to ``[floor, ceiling]``.

    Runs one small aggregate over the periods (never over the events).
    """
    row = periods.agg(F.avg(F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))).alias("m")).first()
    mean = (row["m"] or 0) / 1_000_000
    return int(min(max(mean, floor_seconds), ceiling_seconds))


def period_join(events: DataFrame, periods: DataFrame, start: str = "observing_start",
                end: str = "observing_end", closed: str = "both", bin_seconds: int | None = None,
                ts: str = "ts") -> DataFrame:
    """Events inside periods, one output row per (event, matching period).

    ``closed="both"`` matches ``start <= ts <= end``; ``closed="left"`` matches
    ``start <= ts < end``. A NULL end matches nothing. Instead of a nested-loop
    theta join, each period is exploded into the fixed time bins it touches and
    joined to the events on the bin, then the exact bounds are applied.
    """
    valid = periods.where(F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    if closed == "left":
        valid = valid.where(F.col(start) < F.col(end))
    elif closed != "both":
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    width = bin_seconds or choose_bin_seconds(valid, start, end)
    bins = valid.select(start, end, F.explode(F.sequence(bucket_of(F.col(start), width),
                                                         bucket_of(F.col(end), width))).alias("_bin"))
    keyed = events.withColumn("_bin", bucket_of(F.col(ts), width))
    upper = F.col(ts) <= F.col(end) if closed == "both" else F.col(ts) < F.col(end)
    joined = keyed.join(bins, "_bin").where((F.col(ts) >= F.col(start)) & upper)
    return joined.select(*events.columns)
