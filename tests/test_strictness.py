"""Cases that are easy to get wrong: almost-JSON payloads, topics at different speeds, constant rates, long chains."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clickwatch.config import work_dir
from clickwatch.functions.decode import with_decoded
from clickwatch.operators.baselines import user_ctr_baseline_outliers
from clickwatch.operators.ip_groups import shared_ip_user_groups
from clickwatch.operators.measures import click_gaps
from clickwatch.sources.anomaly_lines import read_anomaly_lines, write_anomaly_lines

GOOD = '{"eventType":"click","uid":"u","timestamp":5}'


@pytest.mark.parametrize(
    "text",
    [
        GOOD.replace('"', "'"),
        GOOD + " xyz",
        GOOD + " " + GOOD,
        GOOD + "," + GOOD,
        GOOD + "}",
        GOOD + "]",
        GOOD + "],[" + GOOD,
        "[" + GOOD + "]",
        GOOD[:-1] + ',"x":NaN}',
        GOOD[:-1],
        "5",
        '"text"',
        "null",
    ],
)
def test_only_one_json_object_is_a_payload(spark, text):
    rows = spark.createDataFrame([(bytearray(text.encode()),), (bytearray(f" {GOOD}\n".encode()),)], "value binary")
    reasons = [r["reason"] for r in with_decoded(rows).collect()]
    assert reasons[0] in ("not_json", "bad_field") and reasons[1] is None
    if text[0] == "{":
        assert reasons[0] == "not_json"


def _record(topic, offset, seconds):
    when = datetime(2026, 5, 4, tzinfo=timezone.utc) + timedelta(seconds=seconds)
    # Made-up events of one user.
    value = json.dumps({"eventType": "click", "uid": "u", "timestamp": int(when.timestamp())})
    return topic, 0, offset, when, None, bytearray(value.encode())


def test_constant_rate_is_no_outlier(spark):
    start = F.timestamp_seconds(F.col("id") * 300)
    train = spark.range(12).select(F.lit("u").alias("uid"), start.alias("window_start"), F.lit(0.1).alias("value"))
    live = spark.createDataFrame([("u", 0.1), ("u", 0.2)], "uid string, value double")
    live = live.withColumns({"window_start": F.timestamp_seconds(F.lit(0)), "window_end": F.timestamp_seconds(F.lit(1800))})
    rows = user_ctr_baseline_outliers(train, live).collect()
    assert [(r["value"], r["baseline_mean"], r["baseline_std"]) for r in rows] == [(0.2, 0.1, 0.0)]


def test_anomaly_lines_keep_odd_ids_and_may_be_none(spark):
    schema = "uid string, window_start timestamp, window_end timestamp, anomaly string, value double"
    end = datetime(2026, 5, 4, 1, tzinfo=timezone.utc)
    ids = ["a\rb", "a\nb,(c)", "a\\nb", "\\", "\\\n\\\\n", "\\(a", "", " ,)"]
    rows = spark.createDataFrame([(uid, end, end, "ctr", i / 2) for i, uid in enumerate(ids)], schema)
    out = work_dir(spark, "lines")
    write_anomaly_lines(rows, out + "/some")
    assert {r["value"]: r["uid"] for r in read_anomaly_lines(spark, out + "/some").collect()} == {i / 2: uid for i, uid in enumerate(ids)}
    write_anomaly_lines(rows.limit(0), out + "/none")
    assert read_anomaly_lines(spark, out + "/none").collect() == []


def test_long_chain_of_users_is_one_group(spark):
    users = spark.range(400).selectExpr("format_string('u%04d', id) uid", "explode(array(id, id + 1)) ip")
    rows = shared_ip_user_groups(users.withColumn("ip", F.col("ip").cast("string"))).distinct()
    assert {tuple(r)[1:] for r in rows.collect()} == {("u0000", 400)} and rows.count() == 400


def test_gaps_of_a_busy_window(spark):
    n = 20_000
    events = spark.range(n).selectExpr("'u' uid", "id * 2 ts", "true is_click")
    gaps = click_gaps(events, size=2 * n, slide=2 * n)
    assert {tuple(r) for r in gaps.groupBy("gap_s").count().collect()} == {(2, n - 1), (0, 1)}
