"""Grouped summaries of event tables: first sightings, counts, profiles and seeing.

All are ``groupBy`` aggregates, so Spark combines partial results on the map
side before the shuffle and a hot group costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.payload import json_number, json_text, object_map
from obsflow.functions.timefmt import month_label, night_of
from obsflow.presets import LOG_COLUMNS

ENVELOPE_KEYS = ("ts", "device", "msg", "ec")


def first_per_key(df: DataFrame, keys: Sequence[str] = ("obsname", "observer"), order: str = "ts_utc",
                  columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """The earliest row per key pair, NULL matching NULL, among rows with any key set.

    Rows tying on ``order`` within a key carry no other values, so the minimum of
    ``order`` per key identifies the row; padding columns stay NULL.
    """
    any_key = F.lit(False)
    for k in keys:
        any_key = any_key | F.col(k).isNotNull()
    firsts = df.where(any_key).groupBy(*keys).agg(F.min(order).alias(order))
    return firsts.select(*[F.col(c) if c in firsts.columns else F.lit(None).cast("string").alias(c)
                           for c in columns])


def dedupe_rows(df: DataFrame, keys: Sequence[str] = ENVELOPE_KEYS, arrival: str = "recv") -> DataFrame:
    """One row per group of copies (NULL equal to NULL), with its count and first arrival."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min(arrival).alias("first_recv"))


def device_month_counts(df: DataFrame) -> DataFrame:
    """Rows per device and UTC month, with the first and last ``ts``."""
    return (df.groupBy("device", month_label(F.col("ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def payload_key_profile(df: DataFrame) -> DataFrame:
    """Rows per device and top-level payload key, over payloads that are strict JSON objects."""
    keys = df.select("device", F.explode(F.array_distinct(F.map_keys(object_map(F.col("msg"))))).alias("payload_key"))
    return keys.groupBy("device", "payload_key").agg(F.count(F.lit(1)).alias("rows"))


def seeing_readings(df: DataFrame) -> DataFrame:
    """Corrected seeing readings: ``tcsi`` rows whose ``dimm_fwhm_corr`` is a JSON number."""
    value = json_number(F.col("msg"), "dimm_fwhm_corr")
    return (df.where((F.col("device") == "tcsi") & (F.col("ec") == "telem_telsee"))
            .select(night_of(F.col("ts")).alias("night"), value.alias("fwhm"))
            .where(F.col("fwhm").isNotNull()))


def seeing_by_night(df: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean corrected seeing per observing night."""
    return (seeing_readings(df).groupBy("night")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("fwhm").alias("min_fwhm"),
                 F.max("fwhm").alias("max_fwhm"), F.avg("fwhm").alias("mean_fwhm")))


def seeing_quantiles_approx(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of seeing per night (mergeable sketches)."""
    q = F.percentile_approx("fwhm", [0.5, 0.9], accuracy)
    return (seeing_readings(df).groupBy("night").agg(q.alias("_q"))
            .select("night", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def distinct_targets_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``obsName`` texts per month among observer rows (HyperLogLog++)."""
    name = json_text(F.col("msg"), "obsName")
    rows = df.where((F.col("device") == "observers") & F.col("ts").isNotNull()).select(
        month_label(F.col("ts")).alias("month"), name.alias("obsname")).where(F.col("obsname").isNotNull())
    return rows.groupBy("month").agg(F.approx_count_distinct("obsname", rsd).cast("double")
                                     .alias("distinct_targets"))
