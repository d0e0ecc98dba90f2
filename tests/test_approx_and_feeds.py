"""Approximate summaries stay within their error bounds; feeds carry exactly the stored rows."""

import datetime as dt
import json
import math
from collections import Counter

import pytest

from obsflow.plans import jobs, oracle
from tests.compare import duck

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_targets_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r[0]: r[1] for r in duck(data_dir).execute(oracle.DISTINCT_TARGETS_APPROX).fetchall()}
    got = {r["month"]: r["distinct_targets"] for r in jobs.distinct_targets_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_seeing_quantiles_within_two_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    readings = duck(data_dir).execute(
        "SELECT night, list(v ORDER BY v) FROM (" + oracle._SEEING + ") s GROUP BY night").fetchall()
    got = {r["night"]: (r["p50"], r["p90"]) for r in jobs.seeing_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == {r[0] for r in readings}
    for night, values in readings:
        for q, value in zip((0.5, 0.9), got[night]):
            exact = values[math.ceil(q * len(values)) - 1]
            assert abs(value - exact) <= 0.02 * abs(exact)


def _utc(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def _embedded(msg):
    try:
        return json.dumps(json.loads(msg, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))),
                          sort_keys=True)
    except (TypeError, ValueError):
        return None


def _expected(rows, columns):
    out = Counter()
    for row in rows:
        values = dict(zip(columns, row))
        out[tuple((c, _utc(values[c]) if c == "ts" else _embedded(values[c]) if c == "msg" else values[c])
                  for c in columns)] += 1
    return out


def _got(df, channel):
    out = Counter()
    for r in df.collect():
        assert r["channel"] == channel
        payload = json.loads(r["payload"])
        out[tuple((k, json.dumps(v, sort_keys=True) if k == "msg" and v is not None else v)
                  for k, v in payload.items())] += 1
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_telemetry_feed_is_the_backfill(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duck(data_dir).execute(f"SELECT ts, device, msg, ec FROM ({oracle.BACKFILL_TELEMETRY})").fetchall()
    assert _got(jobs.feed_telemetry(spark, data_dir), "telem_updated") == _expected(rows, ("ts", "device", "msg", "ec"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_log_feed_is_the_backfill(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duck(data_dir).execute(f"SELECT ts, device, ec, msg FROM ({oracle.BACKFILL_USER_LOG})").fetchall()
    assert _got(jobs.feed_user_log(spark, data_dir), "user_log_update") == _expected(rows, ("ts", "device", "ec", "msg"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_night_summary(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    exact = {r[0]: tuple(r[1:]) for r in con.execute(oracle.NIGHT_SUMMARY_COUNTS).fetchall()}
    readings = {r[0]: r[1] for r in con.execute(
        "SELECT night, list(v ORDER BY v) FROM (" + oracle._SEEING + ") s GROUP BY night").fetchall()}
    got = jobs.night_summary(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        counts = (r["telemetry_rows"], r["comments"], r["targets"], r["observers"], r["seeing_readings"])
        assert counts == exact[r["night"]]
        values = readings.get(r["night"])
        if values:
            median = values[math.ceil(0.5 * len(values)) - 1]
            assert abs(r["seeing_p50"] - median) <= 0.02 * abs(median)
        else:
            assert r["seeing_p50"] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_storage_profile_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(r[0], r[1]): (r[2], r[3], r[4]) for r in duck(data_dir).execute(
        "SELECT month, batch, count(*), min(ts), max(ts) FROM telem_stored GROUP BY ALL").fetchall()}
    got = jobs.month_storage_profile(spark, data_dir).collect()
    assert {(r["month"], r["batch"]) for r in got} == set(exact)
    for r in got:
        rows, first, last = exact[(r["month"], r["batch"])]
        assert r["rows"] == rows and r["files"] >= 1 and r["bytes"] > 0
        assert _utc(r["first_ts"]) == _utc(first) and _utc(r["last_ts"]) == _utc(last)
