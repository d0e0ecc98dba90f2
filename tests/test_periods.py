"""Observing periods, sessions and the binned range join, on hand-made rows."""

import datetime as dt

import pandas as pd
import pytest

from obsflow.operators.periods import observing_periods, observing_sessions, period_join


def _ts(h, m=0):
    return dt.datetime(2024, 11, 18, h, m)


@pytest.fixture()
def month(spark):
    beats = [(_ts(1), "observers", '{"observing":true}', None), (_ts(2), "observers", '{"observing":true}', None),
             (_ts(3), "observers", '{"observing":false}', None), (_ts(5), "observers", '{"observing":true}', None)]
    return spark.createDataFrame(beats, "ts timestamp, device string, msg string, ec string")


@pytest.fixture()
def events(spark):
    rows = [(_ts(0, 30), "camwfs", "{}", "telem_stdcam"), (_ts(1, 30), "camwfs", "{}", "telem_stdcam"),
            (_ts(2), "camwfs", "{}", "telem_stdcam"), (_ts(4), "camwfs", "{}", "telem_stdcam"),
            (_ts(6), "camwfs", "{}", "telem_stdcam")]
    return spark.createDataFrame(rows, "ts timestamp, device string, msg string, ec string")


def _copies(df):
    counts = df.groupBy("ts").count().collect()
    return {r["ts"]: r["count"] for r in counts}


def test_heartbeat_periods(month):
    got = sorted((r[0], r[1]) for r in observing_periods(month).collect())
    assert got == [(_ts(1), _ts(2)), (_ts(2), _ts(5)), (_ts(5), None)]


def test_sessions(month):
    got = sorted(tuple(r) for r in observing_sessions(month, "2024-12-01 00:00:00").collect())
    assert got == [(_ts(1), _ts(3)), (_ts(5), dt.datetime(2024, 12, 1))]


@pytest.mark.parametrize("closed, want", [("both", {_ts(1, 30): 1, _ts(2): 2, _ts(4): 1}),
                                          ("left", {_ts(1, 30): 1, _ts(2): 1, _ts(4): 1})])
def test_heartbeat_join(month, events, closed, want):
    got = period_join(events, observing_periods(month), closed=closed, bin_seconds=600)
    assert _copies(got) == want


def test_session_join(month, events):
    sessions = observing_sessions(month, "2024-12-01 00:00:00")
    got = period_join(events, sessions, "session_start", "session_end", closed="left", bin_seconds=900)
    assert _copies(got) == {_ts(1, 30): 1, _ts(2): 1, _ts(6): 1}


def test_binned_join_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2024, 11, 1)
    periods = []
    for _ in range(40):
        start = base + dt.timedelta(seconds=rnd.randint(0, 86_400 * 3))
        end = None if rnd.random() < 0.1 else start + dt.timedelta(seconds=rnd.choice([0, 30, 600, 7200, 50_000]))
        periods.append((start, end))
    events = [(base + dt.timedelta(seconds=rnd.randint(0, 86_400 * 3)),) for _ in range(400)]
    events += [(p[0],) for p in periods[:10]] + [(p[1],) for p in periods[:10] if p[1]]
    pdf = spark.createDataFrame(periods, "observing_start timestamp, observing_end timestamp")
    edf = spark.createDataFrame(events, "ts timestamp")
    for closed in ("both", "left"):
        for width in (None, 60, 3600):
            got = sorted(r[0] for r in period_join(edf, pdf, closed=closed, bin_seconds=width).collect())
            want = []
            for (t,) in events:
                for s, e in periods:
                    if e is not None and s <= t and (t <= e if closed == "both" else t < e):
                        want.append(t)
            assert got == sorted(want), (closed, width)


def test_periods_match_pandas_lead(spark):
    import random

    rnd = random.Random(3)
    base = dt.datetime(2024, 11, 1)
    times = [base + dt.timedelta(seconds=rnd.randint(0, 86_400 * 5)) for _ in range(200)]
    times += times[:20]
    rows = [(t, "observers", '{"observing":true}', None) for t in times]
    df = spark.createDataFrame(rows, "ts timestamp, device string, msg string, ec string")
    got = sorted(((r[0], r[1]) for r in observing_periods(df).collect()), key=lambda x: (x[0], x[1] or dt.datetime.max))
    s = pd.Series(sorted(times))
    want = sorted(zip(s, s.shift(-1)), key=lambda x: (x[0], x[1] if not pd.isna(x[1]) else dt.datetime.max))
    want = [(a.to_pydatetime(), None if pd.isna(b) else b.to_pydatetime()) for a, b in want]
    assert got == want
