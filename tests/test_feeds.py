"""Change messages: key order, NULLs, embedded payloads and time format."""

import datetime as dt
import json

from pyspark.sql import functions as F

from obsflow.functions.scalar import row_json
from obsflow.streaming.feeds import feed_telemetry, feed_user_log


def test_log_message_keeps_nulls_and_embeds_payload(spark):
    # Made-up operator note for the test.
    rows = [(dt.datetime(2024, 11, 18, 1, 2, 3, 450), None, "user_log", '{"message":"dome \\u00f1 \\"x\\"\\n"}'),
            (dt.datetime(2024, 11, 18, 1, 2, 4), "observers", "user_log", '{"message":"cut')]
    df = spark.createDataFrame(rows, "ts timestamp, device string, ec string, msg string")
    out = [json.loads(r["payload"]) for r in feed_user_log(df).orderBy("payload").collect()]
    first = [o for o in out if o["device"] is None][0]
    assert list(first) == ["ts", "device", "ec", "msg"]
    assert first["ts"] == "2024-11-18T01:02:03.000450+00:00"
    assert first["msg"] == {"message": 'dome ñ "x"\n'}
    assert [o for o in out if o["device"] == "observers"][0]["msg"] is None
    assert {r["channel"] for r in feed_user_log(df).collect()} == {"user_log_update"}


def test_telemetry_message_order(spark):
    rows = [(dt.datetime(2024, 11, 18), "holoop", '{"state":1.50}', None)]
    df = spark.createDataFrame(rows, "ts timestamp, device string, msg string, ec string")
    r = feed_telemetry(df).collect()[0]
    payload = json.loads(r["payload"])
    assert r["channel"] == "telem_updated"
    assert list(payload) == ["ts", "device", "msg", "ec"]
    assert payload["msg"] == {"state": 1.5} and payload["ec"] is None


def test_messages_parse_whatever_characters_a_text_holds(spark):
    # Made-up device names with line separators, quotes and brackets.
    names = ["a b", "a b", "a\u0085b", "a\nb\r\n", 'say "x"]', "]\\", "", None]
    rows = spark.createDataFrame([(n,) for n in names], "device string")
    got = [json.loads(r[0])["device"] for r in rows.select(row_json(("device", F.col("device")))).collect()]
    assert got == names
