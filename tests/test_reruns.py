"""Loads, maintenance and streams that stop halfway or run again; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from obsflow.functions.payload import is_json_object, is_json_value, json_text
from obsflow.operators.aggregates import payload_key_profile
from obsflow.operators.ordering import next_timestamp
from obsflow.schema import RAW_TELEM
from obsflow.session import new_database, workspace
from obsflow.sources.store import LOG_STORE, TELEM_STORE, MonthlyStore, write_side_table
from obsflow.streaming import route


def events(spark, times, device="tcsi"):
    rows = [(t, device, '{"a":1}', "telem_telsee") for t in times]
    return spark.createDataFrame(rows, "ts string, device string, msg string, ec string").withColumn(
        "ts", F.col("ts").cast("timestamp"))


class Stopped(Exception):
    """Stands for a job that is ended from outside."""


@pytest.mark.parametrize("step", ["append_batch", "drop_batches", "drop_second"])
def test_compaction_finishes_after_a_stop(spark, monkeypatch, step):
    store = MonthlyStore(spark, f"{new_database(spark, 'stop')}.t", TELEM_STORE).create()
    store.write(events(spark, ["2024-11-01 00:00:00"] * 7 + ["2024-11-02 00:00:00"] * 3), "one")
    store.write(events(spark, ["2024-11-03 00:00:00"] * 9), "two")
    real = MonthlyStore.drop_batches

    def stop(self, *args):
        if step == "drop_second":
            real(self, args[0], list(args[1])[:1])
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(MonthlyStore, "append_batch" if step == "append_batch" else "drop_batches", stop)
        store.compact(["2024_11"])
    store.compact(["2024_11"])
    assert store.read().count() == 19 and len(store.partitions()) == 1


def test_a_rerun_with_fewer_months_leaves_no_old_rows(spark):
    database = new_database(spark, "rerun")
    store = MonthlyStore(spark, f"{database}.t", TELEM_STORE).create()
    store.write(events(spark, ["2024-11-01 00:00:00", "2024-12-01 00:00:00"]), "load")
    store.write(events(spark, ["2024-12-05 00:00:00"]), "load")
    assert [str(r.ts) for r in store.read().collect()] == ["2024-12-05 00:00:00"]
    rows = events(spark, ["2024-11-01 00:00:00"])
    write_side_table(rows, f"{database}.aside", "load")
    write_side_table(rows.limit(0), f"{database}.aside", "load")
    assert spark.table(f"{database}.aside").count() == 0


def test_withdrawal_survives_a_stop(spark, monkeypatch):
    database = new_database(spark, "withdraw")
    store = MonthlyStore(spark, f"{database}.log", LOG_STORE).create()
    times = [f"2024-11-0{day} 00:00:00" for day in (1, 2, 3)]
    store.write(events(spark, times), "held")
    keys = spark.createDataFrame([(times[0], "held", "2024_11")], "ts string, _held_by string, month string").withColumn(
        "ts", F.col("ts").cast("timestamp"))

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(MonthlyStore, "append_batch", stop)
        route._withdraw(store, keys, f"{database}.aside", "next")
    assert store.read().count() == 3
    for _ in range(2):
        route._withdraw(store, keys, f"{database}.aside", "next")
        assert store.read().count() == 2 and spark.table(f"{database}.aside").count() == 1


def test_streams_read_a_file_and_a_folder_alike(spark, data_root):
    whole = spark.read.parquet(f"{data_root}/sf0.001/telem.parquet")
    folder = workspace(spark, "folder-table")
    whole.repartition(3).write.parquet(f"{folder}/telem.parquet")
    counts = []
    for number, source in enumerate((f"{data_root}/sf0.001/telem.parquet", f"{folder}/telem.parquet")):
        name = f"seen_{number}"
        stream = route.read_stream(spark, source, RAW_TELEM, files_per_batch=1)
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).option(
            "checkpointLocation", f"{folder}/checkpoint-{number}").start().awaitTermination(120)
        counts.append(spark.table(name).count())
    assert counts == [whole.count()] * 2


@pytest.mark.parametrize("text, valid", [('{"a":1}', True), ('{"a":1}] junk', False), ('{"a":1}]', False),
                                         ('{"a":1}{"a":2}', False), ('{"a":1},{"a":2}', False), ('{"a":1', False)])
def test_text_after_an_object_is_not_json(spark, text, valid):
    row = spark.createDataFrame([(text,)], "msg string").select(
        json_text(F.col("msg"), "a"), is_json_object(F.col("msg")), is_json_value(F.col("msg"))).first()
    assert tuple(row) == (("1", True, True) if valid else (None, False, False))


def test_a_repeated_key_counts_once(spark):
    rows = spark.createDataFrame([("d", '{"a":1,"a":2}')], "device string, msg string")
    assert payload_key_profile(rows).first()["rows"] == 1


def test_equal_times_are_paired_once_each(spark):
    times = spark.range(250_000).select(F.timestamp_seconds(F.when(F.col("id") < 249_999, 0).otherwise(9)).alias("ts"))
    got = {(r[0].second, r[1] and r[1].second): r["count"] for r in next_timestamp(times).groupBy("ts", "next_ts").count().collect()}
    assert got == {(0, 0): 249_998, (0, 9): 1, (9, None): 1}
