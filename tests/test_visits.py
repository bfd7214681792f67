"""Visits and event patterns against plain Python."""

import random
from collections import defaultdict

import pytest

import bruteforce as bf
from clickwatch.operators.visits import event_patterns, visit_measures
from clickwatch.plans import batch

EVENT = "uid string, ts long, is_click boolean"


def visits_by_hand(events, pause=1800):
    """{(uid, first second): (last second, clicks, displays, ctr, average gap, gap variance, average delay)}."""
    users = defaultdict(list)
    for e in events:
        if e["uid"] is not None:
            users[e["uid"]].append((e["ts"], e["is_click"]))
    out = {}
    for uid, rows in users.items():
        rows.sort()
        visits = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > pause:
                visits.append([])
            visits[-1].append(row)
        for visit in visits:
            clicks, displays = ([t for t, c in visit if c == kind] for kind in (True, False))
            gaps = [b - a for a, b in zip(clicks, clicks[1:])]
            mean = sum(gaps) / len(gaps) if gaps else 0.0
            variance = sum((g - mean) ** 2 for g in gaps) / len(gaps) if len(gaps) > 1 else -1.0
            delays = [c - max(d for d in displays if d <= c) for c in clicks if displays and displays[0] <= c]
            out[uid, visit[0][0]] = (
                visit[-1][0],
                len(clicks),
                len(displays),
                len(clicks) / len(displays) if displays else None,
                pytest.approx(mean) if clicks else None,
                pytest.approx(variance, abs=1e-6) if clicks else None,
                pytest.approx(sum(delays) / len(delays)) if delays else None,
            )
    return out


def as_visits(df):
    rows = df.collect()
    found = {(r["uid"], int(r["visit_start"].timestamp())): (int(r["visit_end"].timestamp()), *r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def patterns_by_hand(events, pattern=("display", "click", "click"), within=10):
    users = defaultdict(list)
    for e in events:
        if e["uid"] is not None:
            users[e["uid"]].append((e["ts"], e["is_click"]))
    out = {}
    for uid, rows in users.items():
        rows.sort()
        for i, (start, _) in enumerate(rows):
            step = 0
            for ts, is_click in rows[i:]:
                if ts - start > within or (step == 0 and ts > start):
                    break
                step += pattern[step] == ("click" if is_click else "display")
                if step == len(pattern):
                    out[uid, start] = min(ts, out.get((uid, start), ts))
                    break
    return out


def as_patterns(df):
    rows = df.collect()
    found = {(r["uid"], r["start_ts"]): r["end_ts"] for r in rows}
    assert len(found) == len(rows)
    return found


def made_up(seed, n=1500):
    """Made-up events of a user who never pauses, of some who do, and of none."""
    rng = random.Random(seed)
    events = [{"uid": "busy", "ts": rng.randrange(-9000, 9000), "is_click": rng.random() < 0.4} for _ in range(n)]
    for uid in ("a", "b", " a", None):
        ts = -50_000
        for _ in range(150):
            ts += rng.choice([0, 0, 1, 2, 5, 9, 299, 1799, 1800, 1801, 8000])
            events.append({"uid": uid, "ts": ts, "is_click": rng.random() < 0.5})
    return events


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_live_day(spark, tables, request):
    tables = request.getfixturevalue(tables)
    events = bf.live_events(tables)
    assert as_visits(batch.session_measures(spark, tables)) == visits_by_hand(events)
    want = patterns_by_hand(events)
    assert want and as_patterns(batch.click_patterns(spark, tables)) == want


@pytest.mark.parametrize("pause", [1, 1800])
def test_visits_of_busy_and_rare_users(spark, pause):
    events = made_up(pause)
    assert as_visits(visit_measures(spark.createDataFrame(events, EVENT), pause)) == visits_by_hand(events, pause)


@pytest.mark.parametrize(
    ("pattern", "within"),
    [(("click",), 0), (("click", "click"), 0), (("click", "display", "click"), 7), (("display", "click", "click"), 10), (("display", "display"), 700)],
)
def test_patterns(spark, pattern, within):
    events = made_up(within)
    want = patterns_by_hand(events, pattern, within)
    assert want and as_patterns(event_patterns(spark.createDataFrame(events, EVENT), pattern, within)) == want


def test_no_events(spark):
    none = spark.createDataFrame([], EVENT)
    assert visit_measures(none).isEmpty() and event_patterns(none).isEmpty()


@pytest.mark.parametrize("pattern", [(), ("display", "hover")])
def test_unknown_patterns(spark, pattern):
    with pytest.raises(ValueError, match="pattern"):
        event_patterns(spark.createDataFrame([], EVENT), pattern)
