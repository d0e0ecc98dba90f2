"""The monthly store: month placement, label reruns, limits, pruning, truncation, compaction, rollover."""

import datetime as dt

import pytest

from obsflow.plans import loads
from obsflow.plans.rollover import MonthCatalog, plan_rollover, replay_schedule
from obsflow.session import new_database
from obsflow.sources.store import LOG_STORE, TELEM_STORE, MonthlyStore

SCHEMA = "ts timestamp, device string, msg string, ec string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def store(spark):
    return MonthlyStore(spark, f"{new_database(spark, 'test')}.telem_stored", TELEM_STORE).create()


def test_month_edges_and_reruns(spark, store):
    edge = _rows(spark, [(dt.datetime(2024, 11, 30, 23, 59, 59, 999999), "holoop", "{}", None),
                         (dt.datetime(2024, 12, 1), "holoop", "{}", None)])
    store.write(edge, "a")
    assert sorted(r["month"] for r in store.read_with_month().collect()) == ["2024_11", "2024_12"]
    store.write(edge, "a")
    assert store.read().count() == 2
    store.write(edge, "b")
    assert store.read().count() == 4
    assert store.months() == ["2024_11", "2024_12"]


def test_length_limit_fails_whole_write(spark, store):
    rows = _rows(spark, [(dt.datetime(2024, 11, 2), "observers", "{}", "x" * 21),
                         (dt.datetime(2024, 11, 3), "observers", "{}", "ok")])
    with pytest.raises(Exception):
        store.write(rows, "a")
    assert store.read().count() == 0


def test_on_missing(spark, store):
    store.add_months(["2024_11"])
    rows = _rows(spark, [(dt.datetime(2024, 11, 2), "holoop", "{}", None),
                         (dt.datetime(2025, 1, 1), "holoop", "{}", None)])
    store.write(rows, "s", on_missing="skip")
    assert store.read().count() == 1
    with pytest.raises(ValueError):
        store.write(rows, "e", on_missing="error")


def test_scan_prunes_months(spark, store):
    rows = _rows(spark, [(dt.datetime(2024, m, 18), "holoop", "{}", None) for m in (10, 11, 12)])
    store.write(rows, "a")
    df = store.scan_range("2024-11-18", "2024-11-20")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1][:200]
    assert df.count() == 1
    month = store.scan_month("2024_11")
    assert "PartitionFilters" in month._jdf.queryExecution().executedPlan().toString()


def test_truncate_keeps_months(spark, store):
    store.write(_rows(spark, [(dt.datetime(2024, 11, 2), "holoop", "{}", None)]), "a")
    store.add_months(["2025_01"])
    store.truncate()
    assert store.read().count() == 0
    assert store.months() == ["2024_11", "2025_01"]


def test_compaction_keeps_rows(spark, store):
    rows = [(dt.datetime(2024, 11, d), "holoop", "{}", None) for d in range(1, 20)]
    store.write(_rows(spark, rows[:10]), "a")
    store.write(_rows(spark, rows[5:]), "b")
    before = sorted(tuple(r) for r in store.read().collect())
    store.compact(["2024_11"], rows_per_file=4)
    assert sorted(tuple(r) for r in store.read().collect()) == before
    assert len({b for _, b in store.partitions()}) == 1
    store.compact(["2024_11"], rows_per_file=4)
    assert sorted(tuple(r) for r in store.read().collect()) == before


def test_log_key_checks(spark):
    db = new_database(spark, "keys")
    store = MonthlyStore(spark, f"{db}.user_log_stored", LOG_STORE).create()
    raw = spark.createDataFrame([(dt.datetime(2024, 11, 2), "observers", "user_log", '{"message":"a"}'),
                                 (dt.datetime(2024, 11, 2), "observers", "user_log", '{"message":"b"}'),
                                 (dt.datetime(2024, 11, 3), None, "user_log", '{"message":"c"}'),
                                 (dt.datetime(2024, 10, 3), None, "user_log", '{"message":"old"}'),
                                 (dt.datetime(2024, 11, 4), None, "User_Log", '{"message":"case"}')],
                                "ts timestamp, device string, ec string, msg string")
    loads.backfill_user_log(raw, store, "2024-11-01", rejected=f"{db}.rejected")
    assert [r["msg"] for r in store.read().collect()] == ['{"message":"c"}']
    assert spark.table(f"{db}.rejected").count() == 2
    loads.merge_user_log(raw, store, "2024-11-01", rejected=f"{db}.rejected2")
    assert store.read().count() == 1


def _catalog(spark, months):
    rows = [("t", m, f"t_{m}", dt.datetime(int(m[:4]), int(m[5:]), 1), dt.datetime(2030, 1, 1),
             dt.datetime(2024, 1, 1)) for m in months]
    return spark.createDataFrame(rows, "table_name string, month string, partition_name string, "
                                       "range_start timestamp, range_end timestamp, created timestamp")


@pytest.mark.parametrize("catch_up, dropped", [(False, ["2024_10"]), (True, ["2024_09", "2024_10"])])
def test_rollover(spark, catch_up, dropped):
    db = new_database(spark, "roll")
    store = MonthlyStore(spark, f"{db}.t", TELEM_STORE).create()
    store.write(_rows(spark, [(dt.datetime(2024, 10, 5), "holoop", "{}", None),
                              (dt.datetime(2024, 11, 5), "holoop", "{}", None)]), "a")
    cat = MonthCatalog(spark, f"{db}.month_catalog", {"t": store}).install(
        _catalog(spark, ["2024_09", "2024_10", "2024_11", "2024_12"]))
    actions = sorted(tuple(r) for r in cat.run("2024-12-15", catch_up=catch_up).collect())
    assert actions == sorted([("t", m, "dropped") for m in dropped] + [("t", "2025_01", "created")])
    assert store.read().count() == 1
    assert cat.run("2024-12-15", catch_up=catch_up).count() == 0


def test_schedule(spark):
    state = replay_schedule(_catalog(spark, ["2024_10"]), ["2024-10-01", "2024-11-01", "2024-12-01"])
    got = sorted((r["month"], str(r["created_at"])) for r in state.collect())
    assert got == [("2024_11", "2024-10-01"), ("2024_12", "2024-11-01"), ("2025_01", "2024-12-01")]
    plan = plan_rollover(_catalog(spark, ["2024_10", "2024_11"]), "2024-12-01")
    assert sorted(tuple(r) for r in plan.collect()) == [("t", "2024_10", "dropped"), ("t", "2024_12", "created"),
                                                        ("t", "2025_01", "created")]


def test_storage_profile_after_compaction(spark, store):
    rows = [(dt.datetime(2024, 11, d), "holoop", "{}", None) for d in range(1, 20)]
    store.write(_rows(spark, rows[:10]), "a")
    store.write(_rows(spark, rows[10:]), "b")
    before = {(r["month"], r["batch"]): r for r in store.storage_profile().collect()}
    assert {k[1] for k in before} == {"a", "b"}
    assert sum(r["rows"] for r in before.values()) == 19
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in before.values())
    store.compact(["2024_11"])
    after = store.storage_profile().collect()
    assert len(after) == 1 and after[0]["rows"] == 19
    assert after[0]["first_ts"] == rows[0][0] and after[0]["last_ts"] == rows[-1][0]


ROLLOVER_EXPECTED = {
    "ensure_months": {("telem_stored", "2025_03", "created"), ("user_log_stored", "2025_02", "created"),
                      ("user_log_stored", "2025_03", "created"), ("test_telem_stored", "2025_02", "created"),
                      ("test_telem_stored", "2025_03", "created")},
    "expire_months": {("telem_stored", "2024_11", "dropped"), ("user_log_stored", "2024_11", "dropped")},
    "monthly_rollover": {("telem_stored", "2024_11", "dropped"), ("user_log_stored", "2024_11", "dropped"),
                         ("user_log_stored", "2025_02", "created"), ("test_telem_stored", "2025_02", "created")},
    "monthly_rollover_catch_up": {("telem_stored", "2024_10", "dropped"), ("telem_stored", "2024_11", "dropped"),
                                  ("user_log_stored", "2024_09", "dropped"),
                                  ("user_log_stored", "2024_11", "dropped"),
                                  ("user_log_stored", "2025_02", "created"),
                                  ("test_telem_stored", "2025_02", "created")},
}


@pytest.mark.parametrize("name", sorted(ROLLOVER_EXPECTED))
def test_catalog_jobs_on_the_month_catalog(spark, data_root, name):
    from obsflow.plans import jobs

    got = {tuple(r) for r in getattr(jobs, name)(spark, f"{data_root}/sf0.001").collect()}
    assert got == ROLLOVER_EXPECTED[name]


def test_schedule_on_the_month_catalog(spark, data_root):
    from obsflow.plans import jobs

    got = {(r[0], r[1], None if r[2] is None else str(r[2]))
           for r in jobs.rollover_schedule(spark, f"{data_root}/sf0.001").collect()}
    assert got == {("telem_stored", "2025_01", None), ("telem_stored", "2025_02", None),
                   ("telem_stored", "2025_03", "2025-02-01"), ("user_log_stored", "2025_01", None),
                   ("user_log_stored", "2025_02", "2025-01-01"), ("user_log_stored", "2025_03", "2025-02-01"),
                   ("test_telem_stored", "2025_01", None), ("test_telem_stored", "2025_02", "2025-01-01"),
                   ("test_telem_stored", "2025_03", "2025-02-01")}


def test_recombine_shifts_columns_by_position(spark):
    from obsflow.plans.reports import recombine
    from obsflow.presets import COMBINED_COLUMNS, LOG_COLUMNS

    # One made-up comment row in the combined order.
    row = {c: None for c in COMBINED_COLUMNS}
    row.update(ts_utc="2024-11-18 01:00:00", comments_changes="dome open")
    rest = spark.createDataFrame([tuple(row[c] for c in COMBINED_COLUMNS)],
                                 ", ".join(f"{c} string" for c in COMBINED_COLUMNS))
    empty = rest.limit(0).select(*LOG_COLUMNS)
    by_name = recombine(empty, empty, rest).collect()[0]
    by_position = recombine(empty, empty, rest, align="position").collect()[0]
    assert by_name["comments_changes"] == "dome open" and by_name["obsname"] is None
    assert by_position["obsname"] == "dome open" and by_position["comments_changes"] is None
