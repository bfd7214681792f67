"""Displays without a click in time: rows, edges and streams fed in any number of micro-batches."""

import random
from datetime import datetime, timedelta, timezone

import pytest

import bruteforce as bf
from clickwatch.config import work_dir
from clickwatch.operators.clicks import unanswered_displays
from clickwatch.streaming import unanswered

WAIT = timedelta(seconds=1800)
START = datetime(2026, 5, 4, tzinfo=timezone.utc)
EVENT = "topic string, kafka_partition int, kafka_offset bigint, uid string, impression_id string, ts bigint, broker_ts timestamp, is_click boolean"


def _open(events):
    """Coordinates of displays that no click answers, by comparing all pairs of a user."""
    clicks = {}
    for e in events:
        if e["is_click"]:
            clicks.setdefault(e["uid"], []).append(e)
    for e in events:
        near = (c for c in clicks.get(e["uid"], []) if abs(c["broker_ts"] - e["broker_ts"]) <= WAIT)
        if not e["is_click"] and not any(c["ts"] >= e["ts"] for c in near):
            yield e


def _event(offset, uid, ts, arrived, is_click):
    return {"coord": ("displays", 0, offset), "uid": uid, "impression_id": None, "ts": ts, "broker_ts": arrived, "is_click": is_click}


def _made_up(seed, n=400):
    """Made-up events of few users in order of arrival; many lie exactly at the ends of a display's time."""
    rng, at = random.Random(seed), timedelta()
    for offset in range(n):
        at += timedelta(microseconds=rng.choice([0, 1, 999_999, 30_000_000, 300_000_000, 600_000_000]))
        arrived = START + at
        ts = int(arrived.timestamp()) + rng.choice([0, 0, -1, 5, -7200, 10**8, -(10**9)])
        yield _event(offset, f"u{rng.randrange(4)}", ts, arrived, rng.random() < 0.2)


def _frame(spark, events):
    rows = [(*e["coord"], e["uid"], e["impression_id"], e["ts"], e["broker_ts"], e["is_click"]) for e in events]
    return spark.createDataFrame(rows, EVENT)


def _coordinates(df):
    rows = [tuple(r)[:3] for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", range(3))
def test_open_displays(spark, seed):
    events = list(_made_up(seed))
    frame = _frame(spark, events)
    got = _coordinates(unanswered_displays(frame.where("not is_click"), frame.where("is_click")))
    want = {e["coord"] for e in _open(events)}
    assert got == want and 0 < len(want) < sum(not e["is_click"] for e in events)


def test_ends_of_the_span_count(spark):
    tick = timedelta(microseconds=1)
    for gap, answered in [(WAIT, True), (WAIT + tick, False), (-WAIT, True), (-WAIT - tick, False)]:
        frame = _frame(spark, [_event(0, "u", 7, START, False), _event(1, "u", 7, START + gap, True)])
        assert unanswered_displays(frame.where("not is_click"), frame.where("is_click")).isEmpty() == answered


@pytest.mark.parametrize("size", [400, 90])
def test_number_of_micro_batches_changes_nothing(spark, monkeypatch, size):
    """A micro-batch that fails after its report is written is repeated without a trace."""
    events = list(_made_up(9))
    feed, out = work_dir(spark, "feed"), work_dir(spark, "unanswered")
    keep, failed = unanswered._keep_latest, []

    def failing(session, path, batch_id, latest):
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            raise OSError("made-up failure after the report is written")
        keep(session, path, batch_id, latest)

    monkeypatch.setattr(unanswered, "_keep_latest", failing)
    for start in range(0, len(events), size):
        _frame(spark, events[start : start + size]).coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2):
            writer = unanswered.unanswered_writer(spark.readStream.schema(EVENT).parquet(feed), out)
            try:
                writer.option("checkpointLocation", out + "-checkpoint").trigger(availableNow=True).start().awaitTermination()
            except Exception as error:
                assert "made-up failure" in str(error)
    last = events[-1]["broker_ts"]
    want = {e["coord"] for e in _open(events) if e["broker_ts"] + WAIT < last}
    assert want and _coordinates(unanswered.read_unanswered(spark, out)) == want
    assert len(failed) == (size < 100)
