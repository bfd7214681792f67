"""Reports, quality checks, archive jobs and IP groups against plain-Python versions."""

import math
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from clickwatch.functions.timecols import seconds_of
from clickwatch.plans import batch, reports


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model_events(tables):
    return bf.live_events(tables)


def _anoms(model_events):
    return bf.detect(bf.group_windows(model_events))


def test_anomaly_lines_round_trip(spark, tables, model_events):
    want = Counter()
    for uid, s, name, v in _anoms(model_events):
        end = s + 1800
        bucket = f"{__import__('datetime').datetime.fromtimestamp(end, timezone.utc):%Y-%m-%d--%H}"
        want[(name, bucket, f"({uid},{bf.java_double(v)})")] += 1
    got = Counter(tuple(r) for r in reports.write_anomaly_lines(spark, tables).select("anomaly", "bucket", "line").collect())
    assert got == want
    parsed = Counter(
        (r["anomaly"], r["bucket"], r["uid"], r["value"]) for r in reports.read_anomaly_lines(spark, tables).collect()
    )
    want_parsed = Counter()
    for (name, bucket, line), k in want.items():
        body = line[1:-1]
        uid, value = body[: body.rindex(",")], float(body[body.rindex(",") + 1 :])
        want_parsed[(name, bucket, uid, value)] += k
    assert parsed == want_parsed


def test_first_detection_and_episodes(spark, tables, model_events):
    by_key = defaultdict(list)
    for uid, s, name, v in _anoms(model_events):
        by_key[(uid, name)].append((s, v))
    got = {
        (r["uid"], r["anomaly"]): (seconds_of_py(r["first_window_start"]), r["first_value"], r["flagged_windows"])
        for r in reports.first_detection(spark, tables).collect()
    }
    want = {k: (min(v)[0], min(v)[1], len(v)) for k, v in by_key.items()}
    assert got == want
    want_eps = Counter()
    for (uid, name), rows in by_key.items():
        rows.sort()
        run = [rows[0]]
        for s, v in rows[1:]:
            if s - run[-1][0] == 300:
                run.append((s, v))
            else:
                want_eps[(uid, name, run[0][0], run[-1][0] + 1800, len(run), max(x[1] for x in run))] += 1
                run = [(s, v)]
        want_eps[(uid, name, run[0][0], run[-1][0] + 1800, len(run), max(x[1] for x in run))] += 1
    got_eps = Counter(
        (r["uid"], r["anomaly"], seconds_of_py(r["episode_start"]), seconds_of_py(r["episode_end"]), r["windows"], r["max_value"])
        for r in reports.anomaly_episodes(spark, tables).collect()
    )
    assert got_eps == want_eps


def seconds_of_py(dt):
    return int(dt.replace(tzinfo=timezone.utc).timestamp()) if dt.tzinfo is None else int(dt.timestamp())


def test_late_events(spark, tables, model_events):
    order = sorted(model_events, key=lambda e: (e["broker_ts"], e["coord"]))
    want = {}
    best = None
    for e in order:
        if best is not None:
            wm = best - 5
            if e["ts"] < wm:
                first = e["ts"] - e["ts"] % 300
                missed = sum(1 for k in range(6) if first - 300 * k + 1800 <= wm)
                want[e["coord"]] = (wm, wm - e["ts"], missed)
        best = e["ts"] if best is None else max(best, e["ts"])
    got = {
        (r["topic"], r["kafka_partition"], r["kafka_offset"]): (r["watermark"], r["lateness_s"], r["missed_windows"])
        for r in reports.late_events(spark, tables).collect()
    }
    assert got == want


def test_duplicates_and_retries(spark, tables):
    rows = []
    for name in ("display_messages", "click_messages"):
        rows += pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    copies = Counter((r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in rows)
    got = {
        (r["topic"], r["kafka_partition"], r["kafka_offset"]): r["copies"]
        for r in reports.duplicate_messages(spark, tables).collect()
    }
    assert got == {k: v for k, v in copies.items() if v >= 2}
    records = bf.read_records(tables)
    first = {}
    want = {}
    for coord, r in sorted(records.items(), key=lambda kv: (kv[1]["broker_ts"], kv[0][1], kv[0][2])):
        if not r["value"]:
            continue
        key = (coord[0], r["value"])
        if key in first:
            want[coord] = first[key]
        else:
            first[key] = (coord[1], coord[2])
    got = {
        (r["topic"], r["kafka_partition"], r["kafka_offset"]): (r["orig_partition"], r["orig_offset"])
        for r in reports.retry_duplicates(spark, tables).collect()
    }
    assert got == want


def test_message_quality_law(spark, tables):
    df = reports.message_quality_report(spark, tables)
    bad = df.where(
        F.col("valid") + F.col("empty") + F.col("not_utf8") + F.col("not_json") + F.col("bad_field") + F.col("bad_timestamp")
        != F.col("records")
    )
    assert bad.count() == 0
    totals = df.agg(F.sum("rows_read"), F.sum("records"), F.sum("valid")).first()
    assert totals[1] == len(bf.read_records(tables))
    assert totals[2] == len(bf.live_events(tables))


def test_top_clickers_and_activity(spark, tables, model_events):
    per_hour = defaultdict(Counter)
    for e in model_events:
        if e["is_click"]:
            per_hour[e["ts"] - e["ts"] % 3600][e["uid"]] += 1
    want = set()
    for h, c in per_hour.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        for i, (uid, n) in enumerate(ranked, 1):
            want.add((h, i, uid, n))
    got = {
        (seconds_of_py(r["hour"]), r["click_rank"], r["uid"], r["clicks"])
        for r in reports.top_clickers_hourly(spark, tables).collect()
    }
    assert got == want
    acts = {r["uid"]: r for r in reports.user_activity_summary(spark, tables).collect()}
    users = defaultdict(list)
    for e in model_events:
        users[e["uid"]].append(e)
    assert set(acts) == set(users)
    for uid, evs in users.items():
        r = acts[uid]
        clicks = sum(e["is_click"] for e in evs)
        displays = len(evs) - clicks
        assert (r["clicks"], r["displays"]) == (clicks, displays)
        assert (r["first_ts"], r["last_ts"]) == (min(e["ts"] for e in evs), max(e["ts"] for e in evs))
        assert r["ips"] == len({e["ip"] for e in evs if e["ip"] is not None})
        assert r["overall_ctr"] == (clicks / displays if displays else None)


def test_ctr_histogram_and_sweep(spark, tables, model_events):
    groups = bf.group_windows(model_events)
    hist = defaultdict(lambda: [0, set()])
    for (uid, s), (c, d) in groups.items():
        if d:
            b = min((10 * len(c)) // len(d), 20) / 10
            hist[b][0] += 1
            hist[b][1].add(uid)
    got = {r["bucket_low"]: (r["windows"], r["users"]) for r in reports.ctr_histogram(spark, tables).collect()}
    assert got == {b: (v[0], len(v[1])) for b, v in hist.items()}
    sweep = {(r["detector"], r["threshold"]): (r["flagged_windows"], r["flagged_users"]) for r in reports.threshold_sweep(spark, tables).collect()}
    assert len(sweep) == 20
    for t in [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]:
        hits = [(u, s) for (u, s), (c, d) in groups.items() if d and len(c) / len(d) > t]
        assert sweep[("ctr", t)] == (len(hits), len({u for u, _ in hits}))


def test_archive_jobs(spark, tables):
    rows = pq.read_table(f"{tables}/event_archive.parquet").to_pylist()

    def reason(r):
        if r["uid"] is None:
            return "null_uid"
        if r["event_type"] is None:
            return "null_event_type"
        if r["event_ts"] is None:
            return "null_ts"
        if not (-(2**31) <= r["event_ts"] < 2**31):
            return "ts_out_of_range"
        return None

    usable = [r for r in rows if reason(r) is None]
    assert batch.clean_archive_events(spark, tables).count() == len(usable)
    dedup = batch.dedup_archive_events(spark, tables)
    assert dedup.agg(F.sum("copies")).first()[0] == len(rows)
    assert dedup.count() == len({tuple(r[c] for c in ("ip", "uid", "event_type", "event_ts", "impression_id")) for r in rows})
    quality = Counter()
    for r in rows:
        why = reason(r)
        day = None if why else __import__("datetime").datetime.fromtimestamp(r["event_ts"], timezone.utc).date()
        quality[(day, why or "ok")] += 1
    got = {(r["day"], r["status"]): r["rows"] for r in batch.archive_quality_report(spark, tables).collect()}
    assert got == dict(quality)
    events = [
        {"uid": r["uid"], "ts": r["event_ts"], "is_click": r["event_type"] == "click"} for r in usable
    ]
    want = Counter((k, s, a) for k, s, a, v in bf.detect(bf.group_windows(events)))
    got = Counter(
        (r["uid"], r["ws"], r["anomaly"])
        for r in batch.archive_anomalies(spark, tables).withColumn("ws", seconds_of(F.col("window_start"))).collect()
    )
    assert got == want


def test_shared_ip_groups(spark, tables, model_events):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in model_events:
        parent.setdefault(("u", e["uid"]), ("u", e["uid"]))
        if e["ip"] is not None:
            parent.setdefault(("i", e["ip"]), ("i", e["ip"]))
            a, b = find(("u", e["uid"])), find(("i", e["ip"]))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in parent:
        if node[0] == "u":
            members[find(node)].append(node[1])
    want = {}
    for group in members.values():
        gid = min(group, key=lambda u: u.encode())
        for u in group:
            want[u] = (gid, len(group))
    got = {r["uid"]: (r["group_id"], r["group_size"]) for r in reports.shared_ip_user_groups(spark, tables).collect()}
    assert got == want


def test_sketch_bounds(spark, tables, model_events):
    hours = defaultdict(set)
    for e in model_events:
        hours[e["ts"] - e["ts"] % 3600].add(e["uid"])
    got = {seconds_of_py(r["hour"]): r["users_estimate"] for r in reports.approx_distinct_users_hourly(spark, tables).collect()}
    assert set(got) == set(hours)
    for h, users in hours.items():
        assert abs(got[h] - len(users)) <= 0.05 * len(users)
    clicks = Counter(e["uid"] for e in model_events if e["is_click"])
    n = sum(clicks.values())
    top = {r["uid"]: r["clicks_estimate"] for r in reports.approx_top_clickers(spark, tables).collect()}
    for uid, c in clicks.items():
        if c > 0.01 * n:
            assert uid in top and abs(top[uid] - c) <= 0.001 * n
        if c <= 0.005 * n:
            assert uid not in top
    assert math.isfinite(n)
