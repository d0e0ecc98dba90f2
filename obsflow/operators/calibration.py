"""Which camera settings were used for science, and when each was last exposed in the dark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.timefmt import night_of
from obsflow.operators.timeline import holding_times, state_timeline
from obsflow.presets import REPORT_FIELDS, STATUS_FIELDS

#: What makes a dark exposure match a science exposure of the same camera.
SETTING = ("exptime", "emgain", "read_out_speed", "roi")
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def by_value(text: Column) -> Column:
    """A form that two texts share when they spell the same number, or are the same text; NULL only for NULL."""
    number = F.concat(F.lit("="), (text.try_cast("double") + F.lit(0.0)).cast("string"))  # adding 0 makes -0 a 0
    return F.when(text.rlike(JSON_NUMBER), number).otherwise(F.concat(F.lit("'"), text))


def dark_frames_due(telem: DataFrame, cameras: Sequence[str] = ("camsci1", "camsci2")) -> DataFrame:
    """Hours of science per night, camera and setting, with the latest dark exposure at that setting up to that night.

    A state is science while the instrument observes with the camera's shutter open, and dark whenever the shutter
    is shut. It holds until the next telemetry row, and counts for the night in which it began. ``last_dark`` is NULL
    where no dark exposure matches. Repeated rows change nothing.
    """
    wanted = {"observing", *(f"{c}_{name}" for c in cameras for name in ("shutter_state", *SETTING))}
    states = state_timeline(telem, [f for f in STATUS_FIELDS + REPORT_FIELDS if f.column in wanted])
    used = F.explode(F.array(*[
        F.struct(F.lit(c).alias("camera"), *[F.col(f"{c}_{name}").alias(name) for name in SETTING],
                 ((F.col("observing") == "true") & (F.col(f"{c}_shutter_state") == "OPEN")).alias("science"),
                 (F.col(f"{c}_shutter_state") == "SHUT").alias("dark")) for c in cameras]))
    keys = [f"_{name}" for name in SETTING]
    nightly = (states.select("ts", used.alias("_used")).select("ts", "_used.*").where("science or dark")
               .join(holding_times(telem), "ts")
               .groupBy(night_of(F.col("ts")).alias("night"), "camera", *[by_value(F.col(n)).alias(k) for n, k in zip(SETTING, keys)])
               .agg(*[F.min(F.when(F.col("science"), F.col(n))).alias(n) for n in SETTING],
                    (F.sum(F.when(F.col("science"), F.col("_held"))) / F.lit(3_600_000_000)).alias("hours"),
                    F.max(F.when(F.col("dark"), F.col("ts"))).alias("dark")))
    until = Window.partitionBy("camera", *keys).orderBy("night")  # at most one row for each night
    return (nightly.withColumn("last_dark", F.max("dark").over(until)).where(F.col("hours").isNotNull())
            .select("night", "camera", *SETTING, "hours", "last_dark"))
