"""Loads into the monthly store: backfills, key checks, merges and upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.timefmt import month_label
from obsflow.operators.filters import allow_list_backfill, filter_event_code, filter_since, filter_time_range
from obsflow.presets import BACKFILL_RULES, USER_LOG_EC, Rule
from obsflow.sources.store import INIT_BATCH, LOG_STORE, TELEM_STORE, MonthlyStore, new_batch_label, write_side_table

Bound = str | dt.datetime | dt.date
ENVELOPE_KEYS = ("ts", "device", "msg", "ec")


def telemetry_candidates(raw: DataFrame, start: Bound, end: Bound,
                         rules: Iterable[Rule] = BACKFILL_RULES) -> DataFrame:
    """Raw telemetry with a ``ts`` in the closed range that passes the allow-list."""
    return allow_list_backfill(filter_time_range(raw, start, end), rules).select(*TELEM_STORE.names)


def backfill_telemetry(raw: DataFrame, store: MonthlyStore, start: Bound, end: Bound,
                       batch: str = INIT_BATCH, rules: Iterable[Rule] = BACKFILL_RULES) -> str:
    """Copy allow-listed raw rows of the range into their months under ``batch``.

    Missing months are created. Over-long ``device`` or ``ec`` values fail the
    write as a whole (the store columns are VARCHAR). Rerunning with the same
    label replaces that label's rows.
    """
    return store.write(telemetry_candidates(raw, start, end, rules), batch, on_missing="create")


def log_candidates(raw_log: DataFrame, since: Bound) -> DataFrame:
    """Raw log rows with ``ec = 'user_log'`` and ``ts >= since``."""
    return filter_since(filter_event_code(raw_log, USER_LOG_EC), since).select(*LOG_STORE.names)


def label_keys(batch: DataFrame, stored: DataFrame | None = None, key: str = "ts") -> DataFrame:
    """Add ``status`` per row: ``stored`` when the key is already stored, ``repeated``
    when it occurs more than once in the batch (every copy), else ``accepted``.

    Counts come from a ``groupBy`` (partial aggregation first), and the stored
    keys from a distinct projection, both joined back on the key.
    """
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    out = batch.join(counts, key, "left")
    status = F.when(F.col("_copies") > 1, F.lit("repeated")).otherwise(F.lit("accepted"))
    if stored is not None:
        keys = stored.select(key).distinct().withColumn("_stored", F.lit(True))
        out = out.join(keys, key, "left")
        status = F.when(F.col("_stored").isNotNull(), F.lit("stored")).otherwise(status)
    cols = [c for c in batch.columns]
    return out.select(*cols, status.alias("status"))


def unique_key_check(batch: DataFrame, stored: DataFrame | None, key: str = "ts") -> DataFrame:
    """Label each row of a log batch against the timestamp key (see ``label_keys``)."""
    return label_keys(batch, stored, key)


def stored_keys_for(store: MonthlyStore, batch: DataFrame, key: str = "ts") -> DataFrame:
    """The store's keys in the months the batch touches (partition-pruned)."""
    months = [r[0] for r in batch.select(month_label(F.col(key))).distinct().collect()]
    return store.read(with_partition=True).where(F.col("month").isin(months)).select(key)


def backfill_user_log(raw_log: DataFrame, store: MonthlyStore, since: Bound, batch: str = INIT_BATCH,
                      rejected: str | None = None) -> str:
    """Copy log entries since ``since`` into their months, keyed by ``ts``.

    Every candidate whose ``ts`` repeats among the candidates is set aside (all
    copies) into the ``rejected`` table when given; the rest are stored under ``batch``.
    """
    labeled = label_keys(log_candidates(raw_log, since), None)
    store.write(labeled.where(F.col("status") == "accepted"), batch)
    if rejected is not None:
        write_side_table(labeled.where(F.col("status") != "accepted"), rejected, batch)
    return batch


def merge_user_log(raw_log: DataFrame, store: MonthlyStore, since: Bound, batch: str | None = None,
                   rejected: str | None = None) -> str:
    """Insert-only merge of new log entries: stored keys win, repeated keys are all set aside.

    Rejected rows go to the ``rejected`` table with their reason in ``status``
    (``stored`` or ``repeated``). A rerun adds nothing, because every key it
    would add is then stored.
    """
    batch = batch or new_batch_label("merge")
    candidates = log_candidates(raw_log, since)
    labeled = label_keys(candidates, stored_keys_for(store, candidates)).checkpoint()
    store.write(labeled.where(F.col("status") == "accepted"), batch)
    if rejected is not None:
        write_side_table(labeled.where(F.col("status") != "accepted"), rejected, batch)
    return batch


def upsert_telemetry(raw: DataFrame, store: MonthlyStore, start: Bound, end: Bound, batch: str | None = None,
                     rules: Iterable[Rule] = BACKFILL_RULES, keys: Sequence[str] = ENVELOPE_KEYS) -> str:
    """Add each distinct candidate row that is not stored yet, once, under a new label.

    Matching is on all envelope columns with NULL equal to NULL. The store is
    read only in the months the candidates touch. The new rows are staged with
    ``checkpoint()`` before the insert, since they are computed from the table
    being written.
    """
    batch = batch or new_batch_label("upsert")
    candidates = telemetry_candidates(raw, start, end, rules).distinct()
    months = [r[0] for r in candidates.select(month_label(F.col("ts"))).distinct().collect()]
    stored = store.read(with_partition=True).where(F.col("month").isin(months)).select(*keys)
    cond = None
    for k in keys:
        term = candidates[k].eqNullSafe(stored[k])
        cond = term if cond is None else cond & term
    new_rows = candidates.join(stored, cond, "left_anti").checkpoint()
    store.write(new_rows, batch)
    return batch


def adopt(spark: SparkSession, rows: DataFrame, table: str, kind=TELEM_STORE, months: Iterable[str] = ()) -> MonthlyStore:
    """Create a store from rows that already carry ``month`` and ``batch``, plus empty ``months``."""
    store = MonthlyStore(spark, table, kind).create()
    rows.select(*kind.names, "month", "batch").write.insertInto(table, overwrite=True)
    store.add_months(months)
    return store
