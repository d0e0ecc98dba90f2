"""Fixed envelope schemas of the event tables."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampType


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


_TS = ("ts", TimestampType())
_DEVICE = ("device", StringType())
_EC = ("ec", StringType())
_MSG = ("msg", StringType())

# Envelope of raw telemetry as the loggers write it, with arrival time.
RAW_TELEM = _struct(_TS, _DEVICE, _MSG, _EC, ("recv", TimestampType()))

# Event envelope: the four columns every event table shares.
ENVELOPE = _struct(_TS, _DEVICE, _EC, _MSG)

# Column orders of the curated tables.
TELEM_COLUMNS = ("ts", "device", "msg", "ec")
LOG_COLUMNS = ("ts", "device", "ec", "msg")

# Raw operator log.
RAW_USER_LOG = _struct(_TS, _DEVICE, _EC, _MSG)

# Observer status kept by the observing tool.
ACTIVE_OBSERVING = _struct(_TS, _DEVICE, _MSG, _EC)

# Stored tables add their partition columns.
STORED_TELEM = _struct(_TS, _DEVICE, _MSG, _EC, ("month", StringType()), ("batch", StringType()))
STORED_LOG = _struct(_TS, _DEVICE, _EC, _MSG, ("month", StringType()), ("batch", StringType()))

MONTH_CATALOG = _struct(("table_name", StringType()), ("month", StringType()),
                        ("partition_name", StringType()), ("range_start", TimestampType()),
                        ("range_end", TimestampType()), ("created", TimestampType()))
