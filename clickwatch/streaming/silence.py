"""Users who fall silent right after a burst of clicks, reported by the stream once the silence has lasted.

Robots often stop as suddenly as they start.  A first stateful step counts the clicks of each user and second, so that
a busy user reaches the second one as at most one row a second.  That one keeps the last moments of each user, and a
timer on event time that runs out if nothing follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor

from clickwatch.streaming.batch_tables import read_batches, write_batch
from clickwatch.streaming.measures import SHIFTED_TIME, time_shift, watermarked

SILENCE_SCHEMA = "uid string, last_ts bigint, clicks bigint"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _LastMoments(StatefulProcessor):
    """Keeps the clicks of the last ``burst_s`` seconds up to a user's latest event."""

    def __init__(self, least: int, burst_s: int, silence_s: int):
        self.least, self.burst_s, self.silence_s = least, burst_s, silence_s

    def init(self, handle: Any) -> None:
        self.handle = handle
        self.moments = handle.getValueState("moments", "seconds array<bigint>, clicks array<bigint>")

    def _timer(self, last: int) -> int:
        return (int(last) + self.silence_s + 1) * 1000

    def _found(self, key: tuple, seconds: np.ndarray, clicks: np.ndarray, ends: np.ndarray) -> Iterator[pd.DataFrame]:
        """The ``ends``, as places in ``seconds``, that have enough clicks right before them."""
        total = np.append(0, np.cumsum(clicks))
        burst = total[ends + 1] - total[np.searchsorted(seconds, seconds[ends] - self.burst_s, "right")]
        some = burst >= self.least
        if some.any():
            yield pd.DataFrame({"uid": key[0], "last_ts": seconds[ends][some], "clicks": burst[some]})

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        new = pd.concat([frame[["ts", "clicks"]] for frame in rows]).sort_values("ts")
        seconds, clicks = new["ts"].to_numpy(np.int64), new["clicks"].to_numpy(np.int64)
        before = self.moments.get()
        if before is not None:
            self.handle.deleteTimer(self._timer(before[0][-1]))
            seconds, clicks = np.append(np.array(before[0], np.int64), seconds), np.append(np.array(before[1], np.int64), clicks)
        last = seconds > seconds[-1] - self.burst_s
        self.moments.update((seconds[last].tolist(), clicks[last].tolist()))
        self.handle.registerTimer(self._timer(seconds[-1]))
        yield from self._found(key, seconds, clicks, np.flatnonzero(np.diff(seconds) > self.silence_s))

    def handleExpiredTimer(self, key: tuple, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        seconds, clicks = (np.array(column, np.int64) for column in self.moments.get())
        self.moments.clear()
        yield from self._found(key, seconds, clicks, np.array([len(seconds) - 1]))

    def close(self) -> None:
        pass


@contextmanager
def timer_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start in here keep their state in RocksDB, which timers need."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def silence_writer(
    events: DataFrame, out: str, least: int = 10, burst_s: int = 60, silence_s: int = 1800, max_delay_s: int = 5
) -> DataStreamWriter:
    """The stream writer that reports users who stop after ``least`` clicks or more in ``burst_s`` seconds.

    ``events`` is a stream of decoded events, each once (``landed_events``).  A user's last event ends the burst; no
    event of any kind may follow for ``silence_s`` seconds.  ``clicks`` counts those of the ``burst_s`` seconds up to and
    with ``last_ts``.  A report comes when the watermark, ``max_delay_s`` behind the latest event, has passed the silence;
    events that arrive after the watermark are left out, as are events without a user.  A user who returns can be reported again.

    Start it within ``timer_state``.  The caller sets checkpoint and trigger; ``out`` belongs to one checkpoint.
    """
    known = watermarked(events.where(F.col("uid").isNotNull()), max_delay_s, 1)
    seconds = known.groupBy(F.window(SHIFTED_TIME, "1 second").alias("second"), "uid").agg(F.count_if("is_click").alias("clicks"))
    seconds = seconds.select("uid", F.window_time("second").alias("time"), F.unix_seconds("second.start").alias("ts"), "clicks")
    found = seconds.groupBy("uid").transformWithStateInPandas(_LastMoments(least, burst_s, silence_s), SILENCE_SCHEMA, "Append", "EventTime")
    found = found.withColumn("last_ts", F.col("last_ts") - time_shift(1))
    return found.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))


def read_silences(spark: SparkSession, out: str) -> DataFrame:
    """The users that ``silence_writer`` has reported so far."""
    return read_batches(spark, out, SILENCE_SCHEMA).drop("batch")
