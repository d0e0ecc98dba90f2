"""Time-ordered operators against pandas, with small buckets so stitching is exercised."""

import datetime as dt
import random

import pandas as pd
import pytest

from obsflow.operators.ordering import next_timestamp, time_rank, with_previous


@pytest.fixture(scope="module")
def times():
    rnd = random.Random(11)
    base = dt.datetime(2024, 11, 1)
    ts = [base + dt.timedelta(seconds=rnd.randint(0, 86_400 * 2)) for _ in range(300)]
    return ts + ts[:30] + [ts[5]] * 5


def test_rank_matches_pandas(spark, times):
    df = spark.createDataFrame([(t,) for t in times] + [(None,)], "ts timestamp")
    for bucket in (60, 3600):
        got = sorted((r["ts"], r["ts_rank"]) for r in time_rank(df, bucket_seconds=bucket).collect() if r["ts"])
        s = pd.Series(times)
        ranks = s.rank(method="min").astype(int)
        assert got == sorted(zip(times, ranks.tolist()))


def test_next_timestamp_multiset(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    for bucket in (60, 3600):
        got = sorted(((r[0], r[1]) for r in next_timestamp(df, bucket_seconds=bucket).collect()),
                     key=lambda p: (p[0], p[1] or dt.datetime.max))
        s = sorted(times)
        want = sorted(zip(s, s[1:] + [None]), key=lambda p: (p[0], p[1] or dt.datetime.max))
        assert got == want


def test_previous_per_key(spark, times):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), t, rnd.choice(["x", "y", None])) for t in set(times)]
    df = spark.createDataFrame(rows, "device string, ts timestamp, v string").distinct()
    got = {(r["device"], r["ts"], r["v"]): (r["has_prev"], r["prev_v"])
           for r in with_previous(df, ["device"], ["ts", "v"], ["v"], bucket_seconds=120).collect()}
    pdf = pd.DataFrame(rows, columns=["device", "ts", "v"]).drop_duplicates()
    pdf["dkey"] = pdf["device"].fillna("<null>")
    pdf["vkey"] = pdf["v"].fillna("")
    pdf = pdf.sort_values(["dkey", "ts", "vkey"], na_position="first")
    for _, group in pdf.groupby("dkey", sort=False):
        prev = None
        first = True
        for _, r in group.iterrows():
            d = None if r["device"] is None else r["device"]
            v = None if r["v"] is None else r["v"]
            assert got[(d, r["ts"].to_pydatetime(), v)] == (not first, prev)
            prev, first = v, False
