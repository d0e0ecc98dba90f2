"""Hourly summaries of readings, and dark exposures matched to science settings."""

import datetime as dt
import json
import math
from collections import defaultdict

from obsflow.operators.calibration import dark_frames_due
from obsflow.plans import jobs
from obsflow.sources.tables import Tables

SCHEMA = "ts timestamp, device string, msg string, ec string"
HOUR = dt.datetime(2024, 11, 5, 3)


def test_hourly_metrics_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    seen = {(r.ts, r.device, r.msg, r.ec) for r in Tables(spark, data_dir).telem_stored().collect()}
    groups = defaultdict(list)

    def walk(node, path, ts, device):
        for key, value in node.items():
            if isinstance(value, dict):
                walk(value, [*path, key], ts, device)
            elif type(value) in (int, float) and math.isfinite(value):
                groups[ts.replace(minute=0, second=0, microsecond=0), device, ".".join([*path, key])].append((ts, float(value)))

    for ts, device, msg, _ in seen:
        try:
            parsed = json.loads(msg or "", parse_constant=lambda _: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(parsed, dict):
            walk(parsed, [], ts, device)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.hourly_metrics(spark, data_dir).collect()}
    assert got.keys() == groups.keys() and got
    for key, (count, low, high, mean, last) in got.items():
        values = [v for _, v in groups[key]]
        assert (count, low, high, last) == (len(values), min(values), max(values), max(groups[key])[1])
        assert math.isclose(mean, math.fsum(values) / count, rel_tol=1e-9, abs_tol=1e-9)


def test_dark_frames_match_settings_by_value(spark):
    def camera(hour, exptime, shutter, gain="1"):
        msg = f'{{"exptime":{exptime},"emGain":{gain},"adcSpeed":"fast","shutter":{{"state":"{shutter}"}},"roi":{{"h":8,"w":8}}}}'
        return (HOUR.replace(hour=hour), "camsci1", msg, "telem_stdcam")

    rows = [camera(0, "0.50", "SHUT"), (HOUR.replace(hour=1), "observers", '{"observing":true}', "telem_observers"),
            camera(2, "5e-1", "OPEN"), camera(4, "2", "OPEN"), camera(5, "2", "SHUT"), camera(13, "0.5", "SHUT"),
            camera(14, '"x"', "OPEN"), camera(15, '"X"', "SHUT")]
    got = {(r.night.day, r.exptime): (r.hours, r.last_dark and r.last_dark.hour)
           for r in dark_frames_due(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()}
    # The shutter is still shut when the observers report at one o'clock.
    assert got == {(4, "0.5"): (2.0, 1), (4, "2"): (1.0, 5), (5, "x"): (1.0, None)}
