"""Periodic clickers, change points, coordinated users, risky addresses and blocklists against plain Python."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from clickwatch.config import stored
from clickwatch.operators.behaviour import click_share_changes, periodic_clickers
from clickwatch.operators.detectors import detect
from clickwatch.operators.early_scores import learn_early_scores, score_clicks
from clickwatch.operators.networks import coordinated_users, ip_risk_scores
from clickwatch.plans import batch
from clickwatch.plans import tables as tb


@pytest.fixture(params=["odd_dir", "small_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def archive(tables_dir):
    rows = pq.read_table(f"{tables_dir}/event_archive.parquet").to_pylist()
    usable = lambda r: r["uid"] is not None and r["event_type"] is not None and r["event_ts"] is not None and bf.TS_MIN <= r["event_ts"] <= bf.TS_MAX
    return [{"uid": r["uid"], "ts": r["event_ts"], "is_click": r["event_type"] == "click"} for r in rows if usable(r)]


def periods_by_hand(clicks):
    """{(uid, window start): (period, strength, seconds)} from (uid, second) pairs."""
    windows = defaultdict(set)
    for uid, ts in clicks:
        for start in bf.windows_of(ts):
            windows[uid, start].add(ts)
    out = {}
    for key, seconds in windows.items():
        if len(seconds) < 10:
            continue
        follows = lambda p: sum(any(t + p + d in seconds for d in (-1, 0, 1)) for t in seconds)
        excess, exact, period = max((follows(p) - follows(p + p // 2), sum(t + p in seconds for t in seconds), -p) for p in range(4, 181))
        if excess / len(seconds) >= 0.5:
            out[key] = (-period, excess / len(seconds), len(seconds))
    return out


def test_periodic_clickers(spark, tables):
    want = periods_by_hand({(e["uid"], e["ts"]) for e in bf.live_events(tables) if e["is_click"]})
    rows = batch.periodic_clickers(spark, tables).collect()
    assert {(r["uid"], int(r["window_start"].timestamp())): tuple(r[3:]) for r in rows} == want and len(rows) == len(want)


def test_periods_with_jitter_and_missing_clicks(spark):
    rng = random.Random(1)
    clicks = {("robot", 600 + 40 * i + rng.choice([-1, 0, 0, 1])) for i in range(60) if rng.random() < 0.8}
    clicks |= {("edge", 13 * i) for i in range(139)} | {("human", rng.randrange(3600)) for _ in range(60)}
    events = spark.createDataFrame([(u, t, True) for u, t in clicks] + [("robot", 605, False)], "uid string, ts long, is_click boolean")
    rows = periodic_clickers(events).collect()
    assert {(r["uid"], int(r["window_start"].timestamp())): tuple(r[3:]) for r in rows} == periods_by_hand(clicks)
    # With clicks missing, a multiple of the period can be as strong.
    assert {(r["uid"], r["period_s"] % (40 if r["uid"] == "robot" else 13)) for r in rows} == {("robot", 0), ("edge", 0)}


def changes_by_hand(events):
    users = defaultdict(Counter)
    for e in events:
        users[e["uid"]][e["ts"], e["is_click"]] += 1
    out = {}
    for uid, counts in users.items():
        total, clicks = sum(counts.values()), sum(n for (_, click), n in counts.items() if click)
        if clicks in (0, total):
            continue
        n = c = 0
        best = (-1,)
        for ts in sorted({t for t, _ in counts}):
            n += counts[ts, True] + counts[ts, False]
            c += counts[ts, True]
            best = max(best, (abs(total * c - clicks * n), -ts, n, c))
        change, ts, n, c = best
        strength = change / math.sqrt(total * clicks * (total - clicks))
        out[uid] = (-ts, c / n, (clicks - c) / (total - n) if n < total else None, pytest.approx(strength), strength > 1.36)
    return out


def test_change_points(spark, tables):
    want = changes_by_hand(archive(tables))
    rows = batch.ctr_change_points(spark, tables).collect()
    assert len(rows) == len(want) > 0 and {r["uid"]: tuple(r)[1:] for r in rows} == want


def test_change_point_of_an_account_taken_over(spark):
    rng = random.Random(2)
    events = [{"uid": "u", "ts": 100 * i - 50_000, "is_click": rng.random() < (0.1 if i < 600 else 0.6)} for i in range(1000)]
    (row,) = click_share_changes(spark.createDataFrame(events)).collect()
    assert tuple(row)[1:] == changes_by_hand(events)["u"] and row["changed"] and abs(row["change_ts"] - 10_000) < 1000


def pairs_by_hand(events):
    places = defaultdict(set)
    for e in events:
        if e["ip"] is not None:
            places[e["uid"]].add((e["ip"], e["ts"] // 300))
    users = sorted(places, key=str.encode)
    out = {}
    for i, a in enumerate(users):
        for b in users[i + 1 :]:
            both = len(places[a] & places[b])
            if both >= 3 and 4 * both >= len(places[a] | places[b]):
                out[a, b] = (both, both / len(places[a] | places[b]))
    return out


def test_coordinated_users(spark, tables):
    want = pairs_by_hand(bf.live_events(tables))
    rows = batch.coordinated_users(spark, tables).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)


def test_coordinated_users_on_crowded_addresses(spark):
    rng = random.Random(3)
    events = []
    for user in range(60):
        size = rng.choice([3, 4, 12, 30])
        for _ in range(size):
            events.append({"uid": f"u{user}", "ip": rng.choice(["a", "a", "a", "b", "c", f"d{user // 4}"]), "ts": 300 * rng.randrange(-5, 5 if size < 10 else 12)})
    rows = coordinated_users(spark.createDataFrame(events)).collect()
    want = pairs_by_hand(events)
    assert len(want) > 50 and {tuple(r[:2]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)


def scores_by_hand(events, flagged):
    uids, ips = (sorted({e[k] for e in events if e["ip"] is not None}) for k in ("uid", "ip"))
    counts = np.zeros((len(uids), len(ips)))
    u, v = {x: i for i, x in enumerate(uids)}, {x: i for i, x in enumerate(ips)}
    for e in events:
        if e["ip"] is not None:
            counts[u[e["uid"]], v[e["ip"]]] += 1
    start = np.array([x in flagged for x in uids], float)
    used = (counts > 0).sum(0), (counts[start > 0] > 0).sum(0)
    if start.any():
        start /= start.sum()
    users, there, back = start / 2, counts / counts.sum(1, keepdims=True), (counts / counts.sum(0)).T
    for _ in range(60):
        addresses = users @ there / 2
        users = start / 2 + addresses @ back / 2
    return {ip: (addresses[i], used[0][i], used[1][i]) for ip, i in v.items()}


def test_ip_risk_scores(spark, odd_dir):
    events = bf.live_events(odd_dir)
    want = scores_by_hand(events, {uid for uid, *_ in bf.detect(bf.group_windows(events))})
    rows = batch.ip_risk_scores(spark, odd_dir).collect()
    assert {r["ip"]: tuple(r)[1:] for r in rows} == {ip: (pytest.approx(s, rel=1e-3, abs=1e-8), a, b) for ip, (s, a, b) in want.items()}
    assert sum(r["score"] for r in rows) == pytest.approx(1 / 3, abs=1e-6)


def test_no_flagged_user_means_no_risk(spark):
    events = spark.createDataFrame([("u", "i"), ("v", None)], "uid string, ip string")
    flagged = spark.createDataFrame([("v",)], "uid string")
    assert [tuple(r) for r in ip_risk_scores(events, flagged).collect()] == [("i", 0.0, 1, 0)]


def test_backtested_blocklist(spark, tables):
    events = archive(tables) + bf.live_events(tables)
    flagged, blocked = set(), {}
    for uid, start, *_ in bf.detect(bf.group_windows(events)):
        flagged.add((uid, start))
        day = -(-(start + 1800) // 86400)
        blocked[uid] = min(day, blocked.get(uid, day))
    days, uids = defaultdict(Counter), defaultdict(set)
    for e in events:
        if e["is_click"]:
            day = e["ts"] // 86400
            bad = any((e["uid"], s) in flagged for s in bf.windows_of(e["ts"]))
            stopped = e["uid"] in blocked and blocked[e["uid"]] <= day
            days[day].update({"all": 1, "bad": bad, "stopped": stopped, "both": bad and stopped})
            if stopped:
                uids[day].add(e["uid"])
    want = {date(1970, 1, 1) + timedelta(day): (n["all"], n["bad"], n["stopped"], n["both"], len(uids[day])) for day, n in days.items()}
    rows = batch.backtest_blocklist(spark, tables).collect()
    assert {r["day"]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_early_scores_tell_suspicious_clicks(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")  # smaller ones have too few clicks to learn from
    scores = batch.early_click_scores(spark, tables)
    rows = {tuple(r[:3]): r["score"] for r in scores.collect()}
    judged = {tuple(r[:3]): r["suspicious"] for r in batch.screen_clicks(spark, tables).collect()}
    assert rows.keys() == judged.keys() and all(0 <= s <= 1 for s in rows.values())
    bad, good = (np.array([s for k, s in rows.items() if judged[k] == kind]) for kind in (True, False))
    ahead = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
    assert ahead >= 0.75


def test_later_arrivals_change_no_early_score(spark, small_dir):
    past = tb.archive_events(spark, small_dir)
    model = stored(learn_early_scores(past, detect(past)), "model")
    events = stored(tb.live(spark, small_dir, fields=("uid", "ts", "broker_ts")), "events")
    noon = events.selectExpr("percentile_approx(unix_micros(broker_ts), 0.5) t").first()["t"]
    early = lambda df: {tuple(r) for r in score_clicks(df, model).where(f"unix_micros(broker_ts) <= {noon}").drop("event_time").collect()}
    assert early(events) == early(events.where(f"unix_micros(broker_ts) <= {noon}")) != set()
    nothing = stored(learn_early_scores(past.limit(0), detect(past.limit(0))), "no-model")
    assert {r["score"] for r in score_clicks(events, nothing).collect()} == {0.5}
