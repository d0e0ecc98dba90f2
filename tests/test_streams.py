"""Streams equal their batch counterparts, also across a stop and restart."""

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from obsflow.schema import RAW_TELEM, RAW_USER_LOG
from obsflow.session import new_database
from obsflow.sources.store import LOG_STORE, TELEM_STORE, MonthlyStore
from obsflow.streaming import route, stateful


def _write_parts(spark, rows, schema, parts, folder=None, first=0, count=None):
    folder = folder or tempfile.mkdtemp(prefix="obsflow-stream-src-")
    size = -(-len(rows) // parts)
    for i in range(first, parts if count is None else first + count):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


def _telem_rows():
    base = dt.datetime(2024, 11, 28)
    rows = []
    for i in range(60):
        ts = base + dt.timedelta(hours=i * 3)
        recv = ts + dt.timedelta(seconds=1)
        device = ["camwfs", "holoop", "observers", "CamSci1", "tcsi"][i % 5]
        ec = {"camwfs": "telem_stdcam", "holoop": "other" if i % 2 else "telem_loopgain",
              "observers": None, "CamSci1": "telem_stdcam", "tcsi": "telem_telsee"}[device]
        rows.append((ts, device, '{"k":%d}' % (i % 7), ec, recv))
    rows.append((rows[3][0], rows[3][1], rows[3][2], rows[3][3], rows[-1][4] + dt.timedelta(days=1)))
    rows.append((None, "observers", "{}", None, rows[-1][4]))
    rows.append((dt.datetime(2024, 12, 5), "observers", "{}", "x" * 21, rows[-1][4]))
    return rows


def test_route_telemetry_equals_batch(spark):
    rows = _telem_rows()
    folder = _write_parts(spark, rows, RAW_TELEM, 4, first=0, count=2)
    db = new_database(spark, "stream_t")
    store = MonthlyStore(spark, f"{db}.telem_stored", TELEM_STORE).create()
    store.add_months(["2024_11", "2024_12"])
    checkpoint = tempfile.mkdtemp(prefix="obsflow-ckpt-") + "/c"

    def start(stream, ckpt):
        return route.route_telemetry(stream, store, ckpt, f"{db}.feed", f"{db}.rejected")

    # The first run sees two files; after a stop, two more arrive and the restart picks them up.
    for _ in range(2):
        start(spark.readStream.schema(RAW_TELEM).option("maxFilesPerTrigger", 1).parquet(folder + "/*"),
              checkpoint).stop()
        if not _:
            _write_parts(spark, rows, RAW_TELEM, 4, folder=folder, first=2, count=2)
    got = sorted(tuple(r) for r in store.read_with_month().collect())
    live = {"camwfs": "telem_stdcam", "holoop": "telem_loopgain", "tcsi": "telem_telsee"}
    want = []
    for ts, device, msg, ec, _ in rows:
        if ts is None or ts.strftime("%Y_%m") not in ("2024_11", "2024_12"):
            continue
        if (device == "observers" and (ec is None or len(ec) <= 20)) or live.get(device) == ec:
            want.append((ts, device, msg, ec, ts.strftime("%Y_%m")))
    assert got == sorted(want)
    assert spark.table(f"{db}.feed").count() == len(want)
    assert spark.table(f"{db}.rejected").count() == 1


def test_stateful_streams_equal_batch(spark):
    rows = _telem_rows()
    folder = _write_parts(spark, rows, RAW_TELEM, 3)
    db = new_database(spark, "stream_s")
    ckpt = tempfile.mkdtemp(prefix="obsflow-ckpt-")
    for _ in range(2):
        stream = spark.readStream.schema(RAW_TELEM).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
        stateful.write_running_counts(stream, f"{db}.counts", ckpt + "/counts")
        stream = spark.readStream.schema(RAW_TELEM).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
        stateful.write_first_arrivals(stream, f"{db}.first", ckpt + "/first")
    batch = spark.createDataFrame(rows, RAW_TELEM)
    want = batch.groupBy("device", F.date_format("ts", "yyyy_MM").alias("month")).count()
    assert Counter(tuple(r) for r in spark.table(f"{db}.counts").collect()) == Counter(tuple(r) for r in want.collect())
    firsts = spark.table(f"{db}.first").drop("epoch")
    assert firsts.count() == batch.select("ts", "device", "msg", "ec").distinct().count()
    late = [r for r in firsts.collect() if r["ts"] == rows[3][0] and r["device"] == rows[3][1]]
    assert len(late) == 1 and late[0]["recv"] == rows[3][4]


def test_route_user_log_withdraws_later_repeat(spark):
    # Made-up operator notes for the test.
    base = dt.datetime(2024, 11, 10)
    rows = [(base + dt.timedelta(hours=i), "observers", "user_log", '{"message":"n%d"}' % i) for i in range(6)]
    rows.append((rows[1][0], "observers", "user_log", '{"message":"again"}'))
    rows.append((rows[4][0], "observers", "user_log", '{"message":"dup in batch"}'))
    rows = rows[:4] + [rows[4], rows[7], rows[5], rows[6]]
    folder = _write_parts(spark, rows, RAW_USER_LOG, 3)
    db = new_database(spark, "stream_l")
    store = MonthlyStore(spark, f"{db}.user_log_stored", LOG_STORE).create()
    store.add_months(["2024_11"])
    store.write(spark.createDataFrame([(rows[0][0], None, "user_log", '{"message":"kept"}')],
                                      "ts timestamp, device string, ec string, msg string"), "init")
    ckpt = tempfile.mkdtemp(prefix="obsflow-ckpt-") + "/c"
    stream = spark.readStream.schema(RAW_USER_LOG).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    route.route_user_log(stream, store, ckpt, f"{db}.feed", f"{db}.rejected")
    stored = {r["ts"]: r["msg"] for r in store.read().collect()}
    assert stored[rows[0][0]] == '{"message":"kept"}'
    assert rows[1][0] not in stored and rows[4][0] not in stored
    assert sorted(stored) == sorted([rows[0][0], rows[2][0], rows[3][0], rows[6][0]])
