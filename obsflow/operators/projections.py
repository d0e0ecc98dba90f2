"""Sparse wide projections of payloads, and the observation log's row shapes.

Each payload is parsed once, into a struct holding every path any column needs,
in its own projection; the report columns then read that struct under their
device and event-code guards. A row never shows another row's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.payload import field_of, parse_fields
from obsflow.functions.timefmt import format_timestamp, night_of
from obsflow.presets import (COMBINED_COLUMNS, LOG_COLUMNS, LOG_FIELDS, OBSNAME_FIELD, REPORT_FIELDS,
                             TELEMETRY_COLUMNS, Field)

_PARSED = "_payload"


def _null_text() -> Column:
    return F.lit(None).cast("string")


def field_column(field: Field, parsed: Column) -> Column:
    """The column's value on its device's rows (and event code), NULL elsewhere."""
    guard = F.col("device") == field.device
    if field.ec is not None:
        guard = guard & (F.col("ec") == field.ec)
    parts = [field_of(parsed, p) for p in field.paths]
    value = parts[0]
    for part in parts[1:]:
        value = F.concat(value, F.lit(field.sep), part)
    return F.when(guard, value).alias(field.column)


def with_payload(df: DataFrame, fields: Sequence[Field], msg: str = "msg") -> DataFrame:
    """Add one parsed payload struct covering every path of the fields.

    The struct comes out of a one-row generator. A later filter on a payload
    field then stays above the parse, instead of being pushed below it with a
    second copy of the parse; filters on the envelope columns still reach the scan.
    """
    paths = [p for f in fields for p in f.paths]
    parsed = parse_fields(F.col(msg), paths).alias(_PARSED)
    return df.select("*", F.inline(F.array(F.struct(parsed))))


def project_fields(df: DataFrame, fields: Sequence[Field] = REPORT_FIELDS, keep: Sequence[str] = ("ts",),
                   obsname: bool = True) -> DataFrame:
    """``keep`` columns, then (optionally) ``obsname``, then one text column per field."""
    every = ([OBSNAME_FIELD] if obsname else []) + list(fields)
    parsed = with_payload(df, every)
    cols = [F.col(c) for c in keep] + [field_column(f, F.col(_PARSED)) for f in every]
    return parsed.select(*cols)


def project_fields_log(df: DataFrame, keep: Sequence[str] = ("ts",)) -> DataFrame:
    """The observation log's field map: no ``obsname``, no event-code test on camsci1."""
    return project_fields(df, LOG_FIELDS, keep=keep, obsname=False)


def _padded(df: DataFrame, values: dict[str, Column], order: Sequence[str]) -> DataFrame:
    return df.select(*[values.get(c, _null_text()).alias(c) for c in order])


def project_comments(log: DataFrame, order: Sequence[str] = COMBINED_COLUMNS) -> DataFrame:
    """Operator log rows as comment rows: ``ts_utc`` and the ``message`` text, NULL padded; ``order`` can name ``night`` too."""
    parsed = with_payload(log, [Field("comments_changes", "", None, (("message",),))])
    return _padded(parsed, {"ts_utc": format_timestamp(F.col("ts")), "night": night_of(F.col("ts")),
                            "comments_changes": F.col(_PARSED).getField("message")}, order)


def project_observers(active: DataFrame, order: Sequence[str] = COMBINED_COLUMNS) -> DataFrame:
    """Observer status rows as target and observer rows, NULL padded."""
    parsed = with_payload(active, [Field("obsname", "", None, (("obsName",), ("observer",)))])
    return _padded(parsed, {"ts_utc": format_timestamp(F.col("ts")),
                            "obsname": F.col(_PARSED).getField("obsName"),
                            "observer": F.col(_PARSED).getField("observer")}, order)


def project_telemetry(telem: DataFrame, order: Sequence[str] = COMBINED_COLUMNS) -> DataFrame:
    """Telemetry rows in the observation log's shape: ``ts_utc`` and the 23 columns."""
    wide = project_fields_log(telem, keep=("ts",))
    values = {c: F.col(c) for c in TELEMETRY_COLUMNS}
    values["ts_utc"] = format_timestamp(F.col("ts"))
    return _padded(wide, values, order)


def comments_only(combined: DataFrame) -> DataFrame:
    """Every row with a comment, repeats kept, in the observation log's column order."""
    return combined.where(F.col("comments_changes").isNotNull()).select(*LOG_COLUMNS)


def has_telemetry() -> Column:
    """True when any of the 23 telemetry columns has a value."""
    cond = F.lit(False)
    for c in TELEMETRY_COLUMNS:
        cond = cond | F.col(c).isNotNull()
    return cond


def drop_empty_telemetry(df: DataFrame) -> DataFrame:
    """Rows carrying at least one telemetry value; column order unchanged."""
    return df.where(has_telemetry())
