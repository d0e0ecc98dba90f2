"""Change detection along each device's time line: presets, camera settings, gaps,
and the settings in force when an operator wrote a comment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from obsflow.functions.payload import field_of, parse_fields
from obsflow.operators.ordering import DEFAULT_BUCKET_SECONDS, carry_forward, with_previous
from obsflow.presets import REPORT_FIELDS, STAGE_DEVICES, Field


def preset_changes(df: DataFrame, devices: Sequence[str] = STAGE_DEVICES, ec: str = "telem_stage",
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every change of preset per device, with the preset before it.

    Readings are ordered by ``ts`` and, at equal ``ts``, by preset with NULL
    first; repeated readings collapse first, so they never make a change.
    """
    preset = parse_fields(F.col("msg"), [("presetName",)]).getField("presetName")
    readings = (df.where(F.col("device").isin(list(devices)) & (F.col("ec") == ec))
                .select("device", "ts", preset.alias("preset")).distinct())
    prev = with_previous(readings, ["device"], ["ts", "preset"], ["preset"], bucket_seconds=bucket_seconds)
    change = ~F.col("has_prev") | ~F.col("preset").eqNullSafe(F.col("prev_preset"))
    return prev.where(change).select("device", "ts", "preset", F.col("prev_preset").alias("previous_preset"))


SETTING_COLUMNS = ("exptime", "emgain", "read_out_speed", "shutter_state", "roi")


def _camera_fields(device: str) -> list[Field]:
    return [f for f in REPORT_FIELDS if f.device == device]


def camera_setting_changes(df: DataFrame, devices: Sequence[str] = ("camsci1", "camsci2"),
                           ec: str = "telem_stdcam", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every change of the settings tuple per camera, with the new setting.

    Readings are ordered by ``ts`` and, at equal ``ts``, by payload text.
    JSON numbers compare by value, text exactly (so ``"1"`` and ``"1.0"`` differ), NULL equal only to NULL.
    """
    template = _camera_fields("camsci1")
    parsed = parse_fields(F.col("msg"), [p for f in template for p in f.paths])
    single = {name: f.paths[0] for f, name in zip(template, SETTING_COLUMNS) if len(f.paths) == 1}
    as_numbers = parse_fields(F.col("msg"), single.values(), DoubleType())
    values = [field_of(as_numbers, path).alias(f"{name}_number") for name, path in single.items()]
    for f, name in zip(template, SETTING_COLUMNS):
        parts = [field_of(parsed, p) for p in f.paths]
        v = parts[0]
        for part in parts[1:]:
            v = F.concat(v, F.lit(f.sep), part)
        values.append(v.alias(name))
    readings = (df.where(F.col("device").isin(list(devices)) & (F.col("ec") == ec))
                .select("device", "ts", "msg", *values).dropDuplicates(["device", "ts", "msg"]))
    numbers = [f"{name}_number" for name in single]
    prev = with_previous(readings, ["device"], ["ts", "msg"], [*SETTING_COLUMNS, *numbers],
                         bucket_seconds=bucket_seconds)
    same = F.lit(True)
    for c in SETTING_COLUMNS:
        equal = F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        if c in single:
            equal = equal | F.coalesce(F.col(f"{c}_number") == F.col(f"prev_{c}_number"), F.lit(False))
        same = same & equal
    return prev.where(~F.col("has_prev") | ~same).select("device", "ts", *SETTING_COLUMNS)


def heartbeat_gaps(df: DataFrame, hours: float = 2.0, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Silences longer than ``hours`` between consecutive distinct times of each device."""
    times = df.select("device", "ts").where(F.col("ts").isNotNull()).distinct()
    prev = with_previous(times, ["device"], ["ts"], ["ts"], bucket_seconds=bucket_seconds)
    gap = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))) / F.lit(3_600_000_000)
    return (prev.where(F.col("has_prev")).select("device", F.col("prev_ts").alias("gap_start"),
                                                 F.col("ts").alias("gap_end"), gap.alias("gap_hours"))
            .where(F.col("gap_hours") > hours))


def context_asof(notes: DataFrame, readings: dict[str, DataFrame], ts: str = "ts",
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Attach to each note the latest reading of each kind at or before its time.

    ``readings`` maps an output column to a frame of ``(ts, value)``; when several
    readings share the latest time, the greatest value text wins. Notes and
    readings are merged into one time line and each value is carried forward.
    """
    names = list(readings)
    pieces = []
    for name, frame in readings.items():
        collapsed = frame.where(F.col("value").isNotNull()).groupBy(ts).agg(F.max("value").alias(name))
        cols = [F.col(ts), F.lit(0).alias("_phase")] + [
            (F.col(name) if n == name else F.lit(None).cast("string")).alias(n) for n in names]
        pieces.append(collapsed.select(*cols))
    note_cols = [c for c in notes.columns if c != ts]
    marked = notes.select(F.col(ts), F.lit(1).alias("_phase"), *[F.lit(None).cast("string").alias(n) for n in names],
                          F.struct(*note_cols).alias("_note"))
    line = marked
    for p in pieces:
        line = line.unionByName(p.withColumn("_note", F.lit(None).cast(marked.schema["_note"].dataType)))
    # At equal times readings (phase 0) sort before notes (phase 1), so they count as "at or before".
    filled = carry_forward(line, [ts, "_phase"], names, ts=ts, bucket_seconds=bucket_seconds)
    return filled.where(F.col("_phase") == 1).select(ts, "_note.*", *names)
