"""Spark jobs against the plain-Python model on small tables, odd rows included."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from clickwatch.functions.timecols import seconds_of
from clickwatch.operators import detectors as det
from clickwatch.operators import events as ev
from clickwatch.operators import measures as ms
from clickwatch.plans import batch
from clickwatch.plans import tables as tb

TABLE_SETS = ["odd_dir", "small_dir"]


def _approx_equal(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model_events(tables):
    return bf.live_events(tables)


def test_decode_matches_model(spark, tables):
    records = bf.read_records(tables)
    expected = {}
    for coord, r in records.items():
        reason, fields = bf.decode_value(r["value"])
        expected[coord] = (reason, fields)
    got_live = batch.decode_messages(spark, tables).collect()
    got_bad = batch.quarantine_messages(spark, tables).collect()
    assert len(got_live) + len(got_bad) == len(records)
    for row in got_live:
        coord = (row["topic"], row["kafka_partition"], row["kafka_offset"])
        reason, fields = expected[coord]
        assert reason is None, (coord, reason)
        for k in ("uid", "event_type", "ts", "ip", "impression_id"):
            assert row[k] == fields[k], (coord, k)
        assert row["is_click"] == (fields["event_type"] == "click")
    for row in got_bad:
        coord = (row["topic"], row["kafka_partition"], row["kafka_offset"])
        assert row["reason"] == expected[coord][0], coord


def test_read_ad_topics_keeps_each_record_once(spark, tables):
    df = batch.read_ad_topics(spark, tables)
    assert df.count() == len(bf.read_records(tables))
    assert df.select("topic", "kafka_partition", "kafka_offset").distinct().count() == df.count()


def test_strict_decoding_fails_with_coordinates(spark, tables):
    with pytest.raises(ValueError, match="kafka_offset="):
        batch.decode_messages_strict(spark, tables)


def test_counts_and_ctr(spark, tables, model_events):
    groups = bf.group_windows(model_events)
    got = {
        (r["uid"], int(r["ws"])): (r["clicks"], r["displays"])
        for r in batch.click_display_counts(spark, tables)
        .select("uid", seconds_of(F.col("window_start")).alias("ws"), "clicks", "displays")
        .collect()
    }
    assert got == {k: (len(c), len(d)) for k, (c, d) in groups.items()}
    ctr = {
        (r["uid"], int(r["ws"])): r["value"]
        for r in batch.ctr(spark, tables).select("uid", seconds_of(F.col("window_start")).alias("ws"), "value").collect()
    }
    assert ctr == {k: len(c) / len(d) for k, (c, d) in groups.items() if d}


@pytest.mark.parametrize("mode", ["original", "documented"])
def test_window_measures(spark, tables, model_events, mode):
    groups = bf.group_windows(model_events)
    live = tb.live(spark, tables)
    wide = ms.window_measures(live, mode=mode).withColumn("ws", seconds_of(F.col("window_start"))).collect()
    assert len(wide) == len(groups)
    for r in wide:
        c, d = groups[(r["uid"], r["ws"])]
        want = bf.measures(c, d, mode)
        for k in ("clicks", "displays", "ctr", "avg_gap", "gap_variance", "avg_delay"):
            assert _approx_equal(r[k], want[k]), (r["uid"], r["ws"], k, r[k], want[k])


@pytest.mark.parametrize("mode", ["original", "documented"])
def test_click_gaps_and_delays(spark, tables, model_events, mode):
    groups = bf.group_windows(model_events)
    live = tb.live(spark, tables)
    want_gaps, want_delays = Counter(), Counter()
    for (uid, s), (c, d) in groups.items():
        g = bf.gaps(c, mode)
        for i, gap in enumerate(g):
            want_gaps[(uid, s, c[i], gap)] += 1
        dl = bf.delays(c, d, mode)
        kept = [x for x in c if (mode == "original" and len(d) >= 2 and x <= d[-1])
                or (mode == "documented" and any(y <= x for y in d))]
        for x, delay in zip(kept, dl):
            want_delays[(uid, s, x, delay)] += 1
    got_gaps = Counter(
        (r["uid"], r["ws"], r["click_ts"], r["gap_s"])
        for r in ms.click_gaps(live, mode=mode).withColumn("ws", seconds_of(F.col("window_start"))).collect()
    )
    got_delays = Counter(
        (r["uid"], r["ws"], r["click_ts"], r["delay_s"])
        for r in ms.click_delays(live, mode=mode).withColumn("ws", seconds_of(F.col("window_start"))).collect()
    )
    assert got_gaps == want_gaps
    assert got_delays == want_delays


@pytest.mark.parametrize(
    "detectors,mode",
    [(("ctr", "avg_gap", "click_delay"), "original"), (("ctr", "avg_gap", "click_delay", "gap_variance"), "documented")],
)
def test_detectors(spark, tables, model_events, detectors, mode):
    from clickwatch.config import DEFAULT_PROFILE

    groups = bf.group_windows(model_events)
    want = Counter((k, s, a) for k, s, a, v in bf.detect(groups, mode, detectors=detectors))
    got = det.detect(tb.live(spark, tables), DEFAULT_PROFILE, detectors, mode=mode)
    got = Counter(
        (r["uid"], r["ws"], r["anomaly"])
        for r in got.withColumn("ws", seconds_of(F.col("window_start"))).collect()
    )
    assert got == want


def test_arrival_time_windows(spark, tables, model_events):
    def broker_secs(e):
        return int(e["broker_ts"].timestamp() // 1)

    groups = bf.group_windows(model_events, time_of=broker_secs)
    want = Counter((k, s, a) for k, s, a, v in bf.detect(groups))
    got = batch.detect_fraud_arrival_time(spark, tables)
    got = Counter(
        (r["uid"], r["ws"], r["anomaly"]) for r in got.withColumn("ws", seconds_of(F.col("window_start"))).collect()
    )
    assert got == want


def test_event_sequences(spark, tables, model_events):
    groups = bf.group_windows(model_events)
    rows = batch.event_sequences(spark, tables).withColumn("ws", seconds_of(F.col("window_start"))).collect()
    assert len(rows) == len(groups)
    for r in rows:
        c, d = groups[(r["uid"], r["ws"])]
        assert list(r["click_times"]) == c and list(r["display_times"]) == d


def test_sliding_windows_give_six_rows_per_event(spark, tables):
    live = batch.decode_messages(spark, tables).count()
    assert batch.sliding_windows(spark, tables).count() == 6 * live


def test_classify_law(spark, tables):
    df = batch.classify_events(spark, tables)
    assert df.where(F.col("is_click") + F.col("is_display") != 1).count() == 0
