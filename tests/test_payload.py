"""Reading payload fields as text: strictness, paths, flags and numbers."""

from pyspark.sql import functions as F

from obsflow.functions.payload import is_json_object, is_json_value, json_nested_text, json_number, json_text
from obsflow.operators.projections import project_fields
from obsflow.presets import LOG_FIELDS


def _one(spark, msgs, col):
    df = spark.createDataFrame([(m,) for m in msgs], "msg string")
    return [r[0] for r in df.select(col).collect()]


def test_flag_forms(spark):
    msgs = ['{"observing":true}', '{"observing":"true"}', '{"observing":"True"}', '{"observing":1}', '{}',
            '{"observing":false}', None, 'NaN']
    got = _one(spark, msgs, json_text(F.col("msg"), "observing") == "true")
    assert got == [True, True, False, False, None, False, None, None]


def test_strictness(spark):
    msgs = ['{"a":1}', '{"a":1}}', "{'a':1}", 'NaN', '', '{"a":1', '{"a":NaN}', '{"a":1} x', '[1]', '{"a":1}  ']
    assert _one(spark, msgs, is_json_object(F.col("msg"))) == [True, False, False, False, False, False, False,
                                                                 False, False, True]
    assert _one(spark, msgs, is_json_value(F.col("msg")))[8] is True
    assert _one(spark, msgs, json_text(F.col("msg"), "a")) == ["1", None, None, None, None, None, None, None,
                                                               None, "1"]


def test_paths_and_text(spark):
    msgs = ['{"roi":{"h":64}}', '{"roi":5}', '{"roi":{"h":64,"w":32}}', '{"emgain":5}',
            '{"shutter":{"state":"OPEN"}}', '{"obsName":"\\u00f1and\\u00fa "}']
    assert _one(spark, msgs, json_nested_text(F.col("msg"), "roi", "h")) == ["64", None, "64", None, None, None]
    assert _one(spark, msgs, json_text(F.col("msg"), "emGain")) == [None] * 6
    assert _one(spark, msgs, json_nested_text(F.col("msg"), "shutter", "state"))[4] == "OPEN"
    assert _one(spark, msgs, json_text(F.col("msg"), "obsName"))[5] == "ñandú "


def test_numbers(spark):
    msgs = ['{"x":1.50}', '{"x":0.00001}', '{"x":"1.5"}', '{"x":true}', '{"x":null}', '{"x":3}']
    assert _one(spark, msgs, json_number(F.col("msg"), "x")) == [1.5, 1e-5, None, None, None, 3.0]
    assert [float(v) for v in _one(spark, msgs[:2], json_text(F.col("msg"), "x"))] == [1.5, 1e-5]


def test_sparse_columns_and_roi(spark):
    rows = [("camsci1", "telem_stdcam", '{"exptime":2,"roi":{"h":64,"w":32}}'),
            ("camsci1", "other", '{"exptime":2,"roi":{"h":64,"w":32}}'),
            ("camsci1", "telem_stdcam", '{"roi":{"h":64}}'),
            ("CamSci1", "telem_stdcam", '{"exptime":2}'),
            ("observers", None, '{"obsName":"t1"}')]
    df = spark.createDataFrame([(None,) + r for r in rows], "ts timestamp, device string, ec string, msg string")
    report = project_fields(df).collect()
    assert [r["camsci1_roi"] for r in report] == ["64x32", None, None, None, None]
    assert [r["camsci1_exptime"] for r in report] == ["2", None, None, None, None]
    assert report[4]["obsname"] == "t1" and report[4]["camsci1_exptime"] is None
    log = project_fields(df, LOG_FIELDS, obsname=False).collect()
    assert [r["camsci1_exptime"] for r in log] == ["2", "2", None, None, None]


def test_a_payload_cannot_close_the_array_itself(spark):
    # Made-up corrupted payloads that imitate the end mark.
    texts = ['{"a":1},{"_end":21}]x', '{"a":1},{"_end":22}] ', '{"a":1}']
    rows = spark.createDataFrame([(t,) for t in texts], "msg string")
    assert [r[0] for r in rows.select(json_text(F.col("msg"), "a")).collect()] == [None, None, "1"]
