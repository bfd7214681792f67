"""Screened and attributed clicks, and the archive by date, against a plain-Python model."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from clickwatch.config import work_dir
from clickwatch.operators.clicks import attribute_clicks
from clickwatch.plans import batch
from clickwatch.plans import tables as tb
from clickwatch.sources.archive import load_live_events, read_dated_archive, write_dated_archive


@pytest.fixture(params=["odd_dir", "small_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_screened_clicks(spark, tables):
    events = bf.live_events(tables)
    flagged = defaultdict(set)
    for uid, start, name, _ in bf.detect(bf.group_windows(events)):
        flagged[uid, start].add(name)
    want = {}
    for e in events:
        if e["is_click"]:
            names = set().union(*(flagged.get((e["uid"], s), set()) for s in bf.windows_of(e["ts"])))
            want[e["coord"]] = (e["uid"], e["ts"], e["ip"], e["impression_id"], bool(names), sorted(names))
    rows = batch.screen_clicks(spark, tables).collect()
    assert len(rows) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in rows} == want
    assert {r["suspicious"] for r in rows} == {True, False}


def test_attributed_clicks(spark, tables):
    events = bf.live_events(tables)
    shown = defaultdict(list)
    for e in events:
        if not e["is_click"] and e["impression_id"] is not None:
            shown[e["uid"], e["impression_id"]].append((-e["ts"], e["coord"]))
    want = {}
    for e in events:
        if e["is_click"]:
            fits = [d for d in shown[e["uid"], e["impression_id"]] if -d[0] <= e["ts"]]
            ts, coord = min(fits) if fits else (None, (None,) * 3)
            found = (*coord, -ts, e["ts"] + ts) if fits else (None,) * 5
            want[e["coord"]] = (e["uid"], e["impression_id"], e["ts"], *found)
    rows = batch.attribute_clicks(spark, tables).collect()
    assert len(rows) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in rows} == want


def test_display_of_an_earlier_hour_and_ties(spark):
    rows = [
        ("d", 0, 2, "u", "i", 10, False),
        ("d", 0, 1, "u", "i", 10, False),
        ("d", 0, 3, "u", "i", 9000, False),
        ("c", 0, 1, "u", "i", 9, True),  # before every display
        ("c", 0, 2, "u", "i", 10, True),
        ("c", 0, 3, "u", "i", 7300, True),  # two hours later
        ("c", 0, 4, "u", "i", 9000, True),
        ("c", 0, 5, "u", None, 9001, True),
        ("d", 0, 4, "u", None, 9001, False),
    ]
    events = spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, uid string, impression_id string, ts long, is_click boolean"
    )
    got = {r["kafka_offset"]: (r["display_offset"], r["delay_s"]) for r in attribute_clicks(events).collect()}
    assert got == {1: (None, None), 2: (1, 0), 3: (1, 7290), 4: (3, 0), 5: (None, None)}


def test_archive_takes_each_live_event_once(spark, tables):
    columns = ["uid", "event_type", "ts", "ip", "impression_id"]
    old, live = tb.archive_events(spark, tables), tb.live(spark, tables)
    want = Counter(tuple(r) + (None,) for r in old.select(*columns).collect())
    want += Counter(tuple(r) for r in live.select(*columns, "kafka_offset").collect())
    got = batch.extend_event_archive(spark, tables)
    assert Counter(tuple(r) for r in got.select(*columns, "kafka_offset").collect()) == want
    assert got.where(F.col("event_date") != F.timestamp_seconds("ts").cast("date")).count() == 0


def test_repeated_loads_add_nothing(spark, small_dir):
    out = work_dir(spark, "dated")
    live = tb.live(spark, small_dir)
    write_dated_archive(tb.archive_events(spark, small_dir), out)
    for part in (live.where("kafka_partition = 0"), live, live):
        load_live_events(part, out)
    assert read_dated_archive(spark, out).count() == tb.archive_events(spark, small_dir).count() + live.count()
