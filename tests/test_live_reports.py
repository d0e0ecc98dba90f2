"""Reports kept by streams equal the batch ones for any order and grouping of rows, also after a stop."""

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from obsflow.operators.periods import observing_periods
from obsflow.plans.reports import telemetry_report
from obsflow.schema import RAW_TELEM, STORED_TELEM
from obsflow.session import new_database
from obsflow.streaming import arrivals

START = dt.datetime(2024, 11, 30, 23, 58)


def _rows():
    rows = []
    for i in range(40):
        ts = START + dt.timedelta(seconds=7 * (i // 2))
        device, msg = [("observers", '{"observing":true,"obsName":"t%d"}' % i), ("holoop", '{"state":%d}' % i)][i % 3 % 2]
        rows.append((ts, device, msg, None))
    return rows + rows[5:8]


@pytest.mark.parametrize("seed, files", [(1, 2), (2, 5)])
def test_streams_equal_batch_after_each_run(spark, seed, files):
    rows = _rows()
    order = random.Random(seed).sample(range(len(rows)), len(rows))  # late rows everywhere
    db, folder = new_database(spark, "live"), tempfile.mkdtemp(prefix="obsflow-live-")
    months = ["2024_11", "2024_12"]
    for first, last in ((0, 20), (20, len(rows))):  # the second run continues where the first one stopped
        part = order[first:last]
        stored = [(*r, r[0].strftime("%Y_%m"), "init") for r in rows]
        raw = [(*r, r[0]) for r in rows]
        for kind, schema, table in (("s", STORED_TELEM, stored), ("r", RAW_TELEM, raw)):
            sub = f"{folder}/{kind}"
            spark.createDataFrame([table[j] for j in part], schema).repartition(files).write.mode("append").parquet(sub)
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(sub)
            if kind == "s":
                arrivals.keep_report(stream, f"{db}.report", f"{folder}/report-checkpoint")
            else:
                arrivals.keep_periods(stream, f"{db}.beats", f"{folder}/beats-checkpoint", months)
        arrived = spark.createDataFrame([rows[j] for j in order[:last]], "ts timestamp, device string, msg string, ec string")
        assert Counter(arrivals.read_report(spark, f"{db}.report").collect()) == Counter(telemetry_report(arrived).collect())
        assert Counter(arrivals.read_periods(spark, f"{db}.beats").collect()) == Counter(observing_periods(arrived).collect())


def test_a_repeated_micro_batch_replaces_its_rows(spark):
    db, folder = new_database(spark, "replay"), tempfile.mkdtemp(prefix="obsflow-replay-")
    stored = [(*r, "2024_11", "init") for r in _rows()]
    spark.createDataFrame(stored, STORED_TELEM).coalesce(1).write.parquet(f"{folder}/source")
    for run in ("a", "b"):  # a lost checkpoint repeats the micro-batch
        stream = spark.readStream.schema(STORED_TELEM).parquet(f"{folder}/source")
        arrivals.keep_report(stream, f"{db}.report", f"{folder}/checkpoint-{run}")
    assert arrivals.read_report(spark, f"{db}.report").count() == len(stored)
