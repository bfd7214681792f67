"""More jobs against plain-Python versions: rollups, IP keys, settings, baselines, quantiles."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from clickwatch.plans import batch, reports


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model_events(tables):
    return bf.live_events(tables)


def secs(dt):
    return int(dt.replace(tzinfo=timezone.utc).timestamp()) if dt.tzinfo is None else int(dt.timestamp())


def utc(s):
    return datetime.fromtimestamp(s, timezone.utc)


def test_rollups_of_anomalies(spark, tables, model_events):
    anoms = bf.detect(bf.group_windows(model_events))
    hourly = defaultdict(lambda: [0, set()])
    daily = defaultdict(lambda: [Counter(), None])
    windows = defaultdict(set)
    for uid, s, name, v in anoms:
        end = s + 1800
        b = f"{utc(end):%Y-%m-%d--%H}"
        hourly[(name, b)][0] += 1
        hourly[(name, b)][1].add(uid)
        key = (utc(end).date(), uid)
        daily[key][0][name] += 1
        daily[key][1] = s if daily[key][1] is None else min(daily[key][1], s)
        windows[(uid, s)].add(name)
    got = {(r["anomaly"], r["bucket"]): (r["anomalies"], r["users"]) for r in reports.anomaly_hourly_counts(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in hourly.items()}
    got = {
        (r["day"], r["uid"]): (r["ctr_windows"], r["avg_gap_windows"], r["click_delay_windows"], secs(r["first_window_start"]))
        for r in reports.flagged_users_daily(spark, tables).collect()
    }
    assert got == {k: (c["ctr"], c["avg_gap"], c["click_delay"], first) for k, (c, first) in daily.items()}
    got = {(r["uid"], secs(r["window_start"])): (tuple(r["anomalies"]), r["signals"]) for r in reports.multi_signal_windows(spark, tables).collect()}
    assert got == {k: (tuple(sorted(v)), len(v)) for k, v in windows.items() if len(v) >= 2}


def test_ip_keyed_jobs(spark, tables, model_events):
    groups = bf.group_windows(model_events, key="ip")
    got = {(r["ip"], secs(r["window_start"])): (r["clicks"], r["displays"], r["value"]) for r in batch.ctr_by_ip(spark, tables).collect()}
    assert got == {k: (len(c), len(d), len(c) / len(d)) for k, (c, d) in groups.items() if d}
    want = Counter((k, s, a) for k, s, a, v in bf.detect(groups))
    got = Counter((r["ip"], secs(r["window_start"]), r["anomaly"]) for r in batch.detect_anomalies_by_ip(spark, tables).collect())
    assert got == want


def test_settings_driven_equals_default_detectors(spark, tables):
    cols = ["uid", "window_start", "anomaly", "value"]
    a = Counter(tuple(r) for r in batch.settings_driven_detection(spark, tables).select(*cols).collect())
    b = Counter(tuple(r) for r in batch.detect_anomalies(spark, tables).select(*cols).collect())
    assert a == b and sum(a.values()) > 0


def test_hot_users_and_tumbling(spark, tables, model_events):
    groups = bf.group_windows(model_events)
    per_user = defaultdict(list)
    for (uid, s), (c, d) in groups.items():
        per_user[uid].append((len(c) + len(d), s))
    stats = []
    for uid, rows in per_user.items():
        top = max(e for e, _ in rows)
        stats.append((uid, top, min(s for e, s in rows if e == top), len(rows)))
    stats.sort(key=lambda x: (-x[1], x[0].encode()))
    want = [(i + 1, uid, top, s, n) for i, (uid, top, s, n) in enumerate(stats[:20])]
    got = sorted(
        (r["skew_rank"], r["uid"], r["max_events"], secs(r["max_window_start"]), r["windows"])
        for r in reports.hot_user_windows(spark, tables).collect()
    )
    assert got == want
    tumbling = bf.group_windows(model_events, size=300, slide=300)
    got = {(r["uid"], secs(r["window_start"])): (r["clicks"], r["displays"]) for r in batch.tumbling_windows(spark, tables).collect()}
    assert got == {k: (len(c), len(d)) for k, (c, d) in tumbling.items()}
    assert sum(a + b for a, b in got.values()) == len(model_events)


def test_event_filters(spark, tables, model_events):
    clicks = {e["coord"] for e in model_events if e["is_click"]}
    got = {(r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in batch.click_events(spark, tables).collect()}
    assert got == clicks
    mismatch = {
        e["coord"] for e in model_events
        if (e["coord"][0] == "clicks" and not e["is_click"]) or (e["coord"][0] == "displays" and e["is_click"])
    }
    got = {(r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in batch.topic_payload_mismatch(spark, tables).collect()}
    assert got == mismatch


def test_ingest_lag(spark, tables, model_events):
    want = defaultdict(list)
    for e in model_events:
        arrival = e["broker_ts"].timestamp()
        want[(e["coord"][0], int(arrival // 3600) * 3600)].append(round(arrival - e["ts"], 6))
    got = {
        (r["topic"], secs(r["hour"])): (r["events"], round(r["min_lag_s"], 6), round(r["max_lag_s"], 6), r["over_5s"], r["over_1h"])
        for r in reports.ingest_lag_report(spark, tables).collect()
    }
    assert got == {
        k: (len(v), min(v), max(v), sum(x > 5 for x in v), sum(x > 3600 for x in v)) for k, v in want.items()
    }


def _delays(model_events):
    out = []
    for (uid, s), (c, d) in bf.group_windows(model_events).items():
        kept = [x for x in c if len(d) >= 2 and x <= d[-1]]
        out += [(uid, x, dl) for x, dl in zip(kept, bf.delays(c, d))]
    return out


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(positions) and positions[0] - 0.01 * n <= target <= positions[-1] + 0.01 * n


def test_delay_histogram_and_percentiles(spark, tables, model_events):
    rows = _delays(model_events)
    hist = defaultdict(lambda: [0, set()])
    for uid, x, dl in rows:
        hist[dl][0] += 1
        hist[dl][1].add(uid)
    got = {r["delay_s"]: (r["clicks"], r["users"]) for r in reports.delay_histogram(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in hist.items()}
    per_hour = defaultdict(list)
    for uid, x, dl in rows:
        per_hour[x - x % 3600].append(dl)
    out = {secs(r["hour"]): r for r in reports.approx_delay_percentiles(spark, tables).collect()}
    assert set(out) == set(per_hour)
    for h, vals in per_hour.items():
        r = out[h]
        assert r["delays"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, q, r[col]), (h, q)


def test_ctr_quantiles(spark, tables, model_events):
    per_hour = defaultdict(list)
    for (uid, s), (c, d) in bf.group_windows(model_events).items():
        if d:
            per_hour[s - s % 3600].append(len(c) / len(d))
    out = {secs(r["hour"]): r for r in reports.approx_ctr_quantiles(spark, tables).collect()}
    assert set(out) == set(per_hour)
    for h, vals in per_hour.items():
        assert out[h]["windows"] == len(vals)
        assert _rank_ok(vals, 0.5, out[h]["p50"]) and _rank_ok(vals, 0.95, out[h]["p95"])


def _archive_events(tables):
    rows = pq.read_table(f"{tables}/event_archive.parquet").to_pylist()
    return [
        {"uid": r["uid"], "ts": r["event_ts"], "is_click": r["event_type"] == "click"}
        for r in rows
        if r["uid"] is not None and r["event_type"] is not None and r["event_ts"] is not None
        and -(2**31) <= r["event_ts"] < 2**31
    ]


def test_baseline_outliers(spark, tables, model_events):
    train = defaultdict(list)
    for (uid, s), (c, d) in bf.group_windows(_archive_events(tables)).items():
        if d:
            train[uid].append(len(c) / len(d))
    want = {}
    for (uid, s), (c, d) in bf.group_windows(model_events).items():
        vals = train.get(uid, [])
        if d and len(vals) >= 12:
            mean = sum(vals) / len(vals)
            std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
            if len(c) / len(d) > mean + 3 * std:
                want[(uid, s)] = len(vals)
    got = {(r["uid"], secs(r["window_start"])): r["n_train"] for r in reports.user_ctr_baseline_outliers(spark, tables).collect()}
    assert got == want


def test_learned_thresholds(spark, tables, model_events):
    train = [bf.measures(c, d) for c, d in bf.group_windows(_archive_events(tables)).values()]
    live = [bf.measures(c, d) for c, d in bf.group_windows(model_events).values()]
    got = {r["detector"]: r for r in reports.learned_thresholds(spark, tables).collect()}
    specs = [
        ("ctr", "ctr", 0.99, lambda v: True, lambda v, t: v > t),
        ("avg_gap", "avg_gap", 0.01, lambda v: v > 0, lambda v, t: 0 < v < t),
        ("click_delay", "avg_delay", 0.01, lambda v: True, lambda v, t: v < t),
    ]
    for det, col, q, keep, hit in specs:
        vals = sorted(m[col] for m in train if m[col] is not None and keep(m[col]))
        t = vals[max(1, math.ceil(q * len(vals))) - 1]
        r = got[det]
        assert r["training_windows"] == len(vals)
        assert r["threshold"] == t
        assert r["live_flagged"] == sum(1 for m in live if m[col] is not None and hit(m[col], t))


def test_flagged_group_spread(spark, tables, model_events):
    groups = {r["uid"]: (r["group_id"], r["group_size"]) for r in reports.shared_ip_user_groups(spark, tables).collect()}
    flagged = {uid for uid, s, name, v in bf.detect(bf.group_windows(model_events))}
    want = defaultdict(lambda: [0, 0])
    for uid in flagged:
        gid, size = groups[uid]
        want[gid][0] = size
        want[gid][1] += 1
    got = {r["group_id"]: (r["users"], r["flagged_users"], r["flagged_share"]) for r in reports.flagged_group_spread(spark, tables).collect()}
    assert got == {g: (s, f, f / s) for g, (s, f) in want.items()}


def test_generic_event_log_counts(spark):
    import os

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert batch.event_log_ctr_anomalies(spark, sf).count() == 72
    per = {r["anomaly"]: r["count"] for r in batch.event_log_wide_detection(spark, sf).groupBy("anomaly").count().collect()}
    assert per == {"ctr": 191, "avg_gap": 35, "gap_variance": 38, "click_delay": 88}


def test_fraud_batch_writes_lines_for_its_rows(spark, tables):
    import glob

    rows = reports.detect_fraud_batch(spark, tables)
    cols = ["uid", "window_start", "anomaly", "value"]
    assert Counter(tuple(r) for r in rows.select(*cols).collect()) == Counter(
        tuple(r) for r in batch.archive_anomalies(spark, tables).select(*cols).collect()
    )
    base = os.path.dirname(rows.inputFiles()[0].removeprefix("file:"))
    lines = spark.read.text(os.path.dirname(base) + "/lines/anomaly=*/bucket=*")
    assert lines.count() == rows.count()
    assert glob.glob(os.path.dirname(base) + "/lines/anomaly=ctr/bucket=*")


def test_measure_clusters_cover_every_window(spark, tables):
    out = reports.measure_clusters(spark, tables)
    n = batch.user_window_measures(spark, tables).count()
    assert out.count() == n
    ids = {r["cluster"] for r in out.select("cluster").distinct().collect()}
    assert ids and all(0 <= i < 6 for i in ids)
