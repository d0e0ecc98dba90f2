"""Camera settings: numbers compare by value, text exactly. The readings are made up for the test."""

import datetime as dt

from obsflow.operators.changes import camera_setting_changes


def test_numbers_by_value_and_text_exactly(spark):
    speeds = ['1', '1.0', '"1.0"', '"1"', '"1"', 'null', 'null', '2']
    rows = [(dt.datetime(2024, 1, 1, 0, i), "camsci1", "telem_stdcam", f'{{"exptime":{value}}}') for i, value in enumerate(speeds)]
    got = camera_setting_changes(spark.createDataFrame(rows, "ts timestamp, device string, ec string, msg string"))
    assert sorted(r.ts.minute for r in got.collect()) == [0, 3, 5, 7]
