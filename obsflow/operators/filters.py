"""Row filters: event codes, time ranges, NULL tests, allow-lists and payload flags.

All are plain predicates, so Catalyst pushes the column tests into the Parquet
scan; payload tests run after the scan on the rows that survive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.payload import json_text
from obsflow.functions.timefmt import as_timestamp, clock, shift_days
from obsflow.presets import BACKFILL_RULES, LIVE_RULES, Rule

Bound = str | dt.datetime | dt.date


def filter_event_code(df: DataFrame, ec: str | Sequence[str], devices: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``ec`` equals the code (or one of the codes), optionally of some devices."""
    cond = F.col("ec").isin(list(ec)) if not isinstance(ec, str) else F.col("ec") == ec
    if devices is not None:
        cond = cond & F.col("device").isin(list(devices))
    return df.where(cond)


def time_range(start: Bound, end: Bound, ts: str = "ts") -> Column:
    """``start <= ts <= end``, both closed; a bare date means midnight."""
    return F.col(ts).between(as_timestamp(start), as_timestamp(end))


def filter_time_range(df: DataFrame, start: Bound, end: Bound, ts: str = "ts") -> DataFrame:
    """Rows inside the closed range; NULL ``ts`` is out."""
    return df.where(time_range(start, end, ts))


def filter_since(df: DataFrame, start: Bound, inclusive: bool = True, ts: str = "ts") -> DataFrame:
    """Rows from a start time on, with no upper bound."""
    bound = as_timestamp(start)
    return df.where(F.col(ts) >= bound if inclusive else F.col(ts) > bound)


def filter_recent(df: DataFrame, days: int, as_of: Bound | None = None, ts: str = "ts") -> DataFrame:
    """Rows strictly later than ``as_of`` minus ``days``, with no upper bound."""
    return df.where(F.col(ts) > shift_days(clock(as_of), -days))


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where at least one of the columns has a value."""
    cols = list(cols)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def allow_list(rules: Iterable[Rule] = BACKFILL_RULES) -> Column:
    """The rules folded into one predicate; NULL device or event code fails (never NULL)."""
    cond = F.lit(False)
    for rule in rules:
        test = F.col("device").isin(list(rule.devices))
        if rule.ec is not None:
            test = test & (F.col("ec") == rule.ec)
        cond = cond | F.coalesce(test, F.lit(False))
    return cond


def allow_list_backfill(df: DataFrame, rules: Iterable[Rule] = BACKFILL_RULES) -> DataFrame:
    """Rows passing the loading allow-list."""
    return df.where(allow_list(rules))


def allow_list_live(df: DataFrame, rules: Iterable[Rule] = LIVE_RULES) -> DataFrame:
    """Rows passing the routing allow-list."""
    return df.where(allow_list(rules))


def payload_equals(key: str, text: str, msg: str = "msg") -> Column:
    """True when the payload field, read as text, equals ``text`` (never NULL)."""
    return F.coalesce(json_text(F.col(msg), key) == text, F.lit(False))


def filter_payload(df: DataFrame, key: str, text: str, device: str | None = None) -> DataFrame:
    """Rows whose payload field reads as exactly ``text``; JSON ``true`` and ``"true"`` both read ``true``."""
    cond = payload_equals(key, text)
    if device is not None:
        cond = (F.col("device") == device) & cond
    return df.where(cond)


def within_limits(limits: dict[str, int]) -> Column:
    """True when every listed text column fits its character limit (NULL fits)."""
    cond = F.lit(True)
    for col, limit in limits.items():
        cond = cond & F.coalesce(F.length(F.col(col)) <= limit, F.lit(True))
    return cond
