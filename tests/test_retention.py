"""Archiving, quiet compaction, reconciliation and nightly logs: nothing is lost or doubled, also after a stop."""

import datetime as dt
from collections import Counter

import pytest

from obsflow.plans import nights
from obsflow.plans.archive import Archive
from obsflow.plans.reconcile import reconcile
from obsflow.plans.rollover import MonthCatalog
from obsflow.session import new_database
from obsflow.sources.quiet import QuietStore
from obsflow.sources.store import TELEM_STORE, MonthlyStore

SCHEMA = "ts timestamp, device string, msg string, ec string"
DAY = dt.datetime(2024, 11, 5)


def _rows(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def _store(spark, purpose):
    store = MonthlyStore(spark, f"{new_database(spark, purpose)}.telem", TELEM_STORE).create()
    store.write(_rows(spark, (DAY, "holoop", "{}", None), (DAY, "holoop", "{}", None), (DAY, None, " {bad", "x")), "a")
    store.write(_rows(spark, (DAY, "holoop", "{}", None), (DAY.replace(month=12), "tcsi", "{}", None)), "b")
    return store


class Stop(Exception):
    pass


def _stop_at(monkeypatch, owner, name, call):
    """Let the given call of a method fail, as if the run had been stopped there."""
    calls, real = [], getattr(owner, name)

    def step(*args, **named):
        calls.append(name)
        if len(calls) == call:
            raise Stop
        return real(*args, **named)

    monkeypatch.setattr(owner, name, step)


@pytest.mark.parametrize("name, call", [(None, 0), ("note", 1), ("note", 2), ("note", 3), ("forget", 1), ("drop", 1), ("unlist", 1)])
def test_archive_survives_a_stop_anywhere(spark, monkeypatch, name, call):
    store = _store(spark, "archive")
    catalog = spark.createDataFrame([("t", m, m, DAY, DAY, DAY) for m in ("2024_10", "2024_11", "2024_12")],
                                    "table_name string, month string, partition_name string, range_start timestamp, "
                                    "range_end timestamp, created timestamp")
    cat = MonthCatalog(spark, f"{store.table}__catalog", {"t": store}).install(catalog)
    archive = Archive(cat, f"{store.table}__archive")
    before = Counter(tuple(r) for r in store.read(with_partition=True).select("ts", "device", "ec", "msg", "batch").collect())
    if name:
        with monkeypatch.context() as patch:
            _stop_at(patch, *{"drop": (MonthlyStore, "drop_batches"), "unlist": (MonthCatalog, "unlist")}.get(name, (Archive, name)), call)
            try:
                archive.archive_expired("2025-01-15")
            except Stop:
                pass
    for _ in range(2):  # the second run changes nothing
        archive.archive_expired("2025-01-15")
        archived = archive.read()
        after = Counter(tuple(r) for r in archived.select("ts", "device", "ec", "msg", "batch").collect())
        after += Counter(tuple(r) for r in store.read(with_partition=True).select("ts", "device", "ec", "msg", "batch").collect())
        assert after == before
        assert archived.count() == 4 and store.months() == ["2024_10", "2024_12"]
        assert sorted(r["month"] for r in cat.read().collect()) == ["2024_10", "2024_12"]


def test_archive_keeps_rows_that_arrive_after_the_copy(spark, monkeypatch):
    store = _store(spark, "late")
    cat = MonthCatalog(spark, f"{store.table}__catalog", {"t": store}).install(spark.createDataFrame(
        [("t", "2024_11", "p", DAY, DAY, DAY)], "table_name string, month string, partition_name string, "
        "range_start timestamp, range_end timestamp, created timestamp"))
    archive = Archive(cat, f"{store.table}__archive")
    copy = Archive.copy

    def copy_then_load(self, *args):
        checked = copy(self, *args)
        if "late" not in store.batches_of("2024_11") and archive.read().count() == 4:
            store.write(_rows(spark, (DAY, "tcsi", "{}", "late")), "late")
        return checked

    monkeypatch.setattr(Archive, "copy", copy_then_load)
    archive.archive_expired("2025-01-15")
    assert archive.read().count() == 5 and store.read().count() == 1


@pytest.mark.parametrize("stop", [None, "switch", "clean"])
def test_readers_see_each_month_whole_while_it_is_compacted(spark, monkeypatch, stop):
    store = _store(spark, "quiet")
    store.add_months(["2025_01"])
    quiet = QuietStore(store)
    whole = Counter(tuple(r) for r in store.read_with_month().collect())

    def seen():
        return Counter(tuple(r) for r in quiet.read().select(*TELEM_STORE.names, "month").collect())

    begun = quiet.read().select(*TELEM_STORE.names, "month")
    quiet.write("2024_11")
    assert seen() == whole and store.read().count() == 5 + 4
    quiet.switch("2024_11")
    assert seen() == whole == Counter(tuple(r) for r in begun.collect())
    if stop:
        with monkeypatch.context() as patch:
            _stop_at(patch, QuietStore, stop, 1)
            with pytest.raises(Stop):
                quiet.compact(["2024_11", "2024_12"])
        assert seen() == whole
    store.write(_rows(spark, (DAY, "new", "{}", None)), "c")  # a load during compaction stays visible
    whole[(DAY, "new", "{}", None, "2024_11")] += 1
    quiet.compact(store.months())
    assert seen() == whole == Counter(tuple(r) for r in store.read_with_month().collect())
    assert store.months() == ["2024_11", "2024_12", "2025_01"]


def test_compaction_keeps_months_without_rows(spark):
    store = _store(spark, "empty")
    store.add_months(["2025_01"])
    store.compact(["2024_11", "2025_01"])
    assert store.months() == ["2024_11", "2024_12", "2025_01"] and store.read().count() == 5


def test_missing_rows_are_written_as_often_as_they_are_missing(spark):
    row, other = (DAY, "holoop", "{}", None), (DAY, "observers", None, None)
    table = f"{new_database(spark, 'reconcile')}.missing"
    months = spark.createDataFrame([("2024_11",)], "month string")
    got = reconcile(_rows(spark, row, row, row, (None, "holoop", "{}", None)), _rows(spark, row, other, other), months, table, "a")
    assert sorted(map(tuple, got.collect())) == [("holoop", "2024_11", 3, 1, 2, 0), ("observers", "2024_11", 0, 2, 0, 2)]
    assert [tuple(r)[:4] for r in spark.table(table).collect()] == [row, row]


def test_nightly_logs_are_replaced(spark):
    log = spark.createDataFrame([(DAY, None, "user_log", '{"message":""}')], "ts timestamp, device string, ec string, msg string")
    telem = [(DAY.replace(day=d), "observers", '{"observing":true,"obsName":"t"}', None) for d in (7, 7, 8)]
    table = f"{new_database(spark, 'nights')}.logs"
    for kept in (telem, telem[:2], telem):
        nights.write_nightly_logs(nights.nightly_logs(_rows(spark, *kept), log), table)
        assert spark.table(table).count() == 1 + len({t[0] for t in kept})
        assert spark.sql(f"SHOW PARTITIONS {table}").count() == 1 + len({t[0] for t in kept})
