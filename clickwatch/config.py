"""Detector profiles and session helpers."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Profile:
    """Window geometry and detector thresholds.

    ``size`` and ``slide`` are in seconds.  Windows are ``[s, s + size)`` for
    every ``s`` that is a multiple of ``slide`` since the Unix epoch.
    """

    size: int = 1800
    slide: int = 300
    ctr_above: float = 0.3
    gap_below: float = 1.5
    variance_below: float = 1.0
    delay_below: float = 2.0
    max_delay_s: int = 5
    detectors: tuple[str, ...] = field(default=("ctr", "avg_gap", "click_delay"))


# Thresholds of the original job: 30-minute windows sliding by 5 minutes.
DEFAULT_PROFILE = Profile()

# Six-day windows sliding by one day, for sparse long-term abuse.
WIDE_PROFILE = Profile(
    size=518400,
    slide=86400,
    ctr_above=0.3,
    gap_below=21600.0,
    variance_below=466560000.0,
    delay_below=7200.0,
    detectors=("ctr", "avg_gap", "gap_variance", "click_delay"),
)

ALL_DETECTORS = ("ctr", "avg_gap", "gap_variance", "click_delay")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session with a ``local`` master and no setting gets a fresh
    temporary folder of its own; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs with state need a shared folder")
        base = tempfile.mkdtemp(prefix="clickwatch-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for checkpoints and outputs of one run."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the shared folder for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Unlike a cached result, the files outlive lost executors; later steps read only the columns
    they need.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
