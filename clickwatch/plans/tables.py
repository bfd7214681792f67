"""Table layout: a folder holding one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwatch.operators.events import live_events
from clickwatch.sources.archive import clean_archive_events, read_archive
from clickwatch.sources.event_log import events_from_log
from clickwatch.sources.topics import read_topic_tables
from clickwatch.storage import shuffle_partitions

DISPLAY_TABLE = "display_messages"
CLICK_TABLE = "click_messages"
ARCHIVE_TABLE = "event_archive"
SETTINGS_TABLE = "detector_settings"
EVENT_LOG_TABLE = "events"
#: Topic files for one task, some 350,000 records.
TASK_BYTES = 16 * 2**20


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def topic_paths(tables_dir: str) -> list[str]:
    return [table_path(tables_dir, DISPLAY_TABLE), table_path(tables_dir, CLICK_TABLE)]


def topic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of both topic tables, re-read copies included."""
    return read_topic_tables(spark, topic_paths(tables_dir))


def live(
    spark: SparkSession,
    tables_dir: str,
    fields: tuple[str, ...] | None = None,
    cluster_by: tuple[str, ...] | None = None,
    once: bool = True,
) -> DataFrame:
    """Decoded live events, one per distinct valid record unless ``once`` is false (see ``live_events``)."""
    partitions = shuffle_partitions(spark, topic_paths(tables_dir), TASK_BYTES) if cluster_by else None
    return live_events(topic_rows(spark, tables_dir), fields, cluster_by, partitions, once)


def live_for_measures(spark: SparkSession, tables_dir: str, key: str = "uid") -> DataFrame:
    """Live events narrowed to what window measures read, clustered for their compaction."""
    return live(spark, tables_dir, fields=(key, "ts"), cluster_by=(key, "ts"))


def live_counts(spark: SparkSession, tables_dir: str, key: str = "uid") -> DataFrame:
    """Live events narrowed to what window counts read."""
    return live(spark, tables_dir, fields=(key, "ts"))


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, table_path(tables_dir, ARCHIVE_TABLE))


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_archive_events(archive_rows(spark, tables_dir))


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_from_log(spark.read.parquet(table_path(tables_dir, EVENT_LOG_TABLE)))


def settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, SETTINGS_TABLE))
