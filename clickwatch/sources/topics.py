"""Raw topic records: the displays and clicks topics read as one source.

A record is identified by its coordinates ``(topic, kafka_partition,
kafka_offset)``.  When a range of a partition is read again the same record
arrives more than once, byte for byte; ``distinct_records`` keeps one copy.
Producer retries are *different* records (new offsets) and are kept.

Three ways in, all giving the same columns:

* ``read_topic_tables``: landed topic tables (Parquet), batch.
* ``topic_file_stream``: the same landed files replayed as a stream.
* ``read_kafka``: the live topics through Spark's Kafka source (needs the
  ``spark-sql-kafka`` package on the cluster).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORDINATES = ["topic", "kafka_partition", "kafka_offset"]
RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "value"]
TOPICS = ("displays", "clicks")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_topic_tables(spark: SparkSession, paths: Iterable[str], partitions: int | None = None) -> DataFrame:
    """All rows of the landed topic tables, re-read copies included.

    A Parquet file is split by row groups.  For a few large files with one row group each,
    ``partitions`` asks for a redistribution before the payloads are decoded.
    """
    frames = [spark.read.schema(RECORD_SCHEMA).parquet(p) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    out = out.select(*RECORD_COLUMNS)
    return out.repartition(partitions) if partitions else out


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record coordinate.

    Copies of a record are identical in every column, so keeping distinct
    rows keeps each coordinate once.  Grouping by all columns runs as a hash
    aggregation with map-side combining (a ``first`` of string columns would
    force a sort-based one); the coordinates are near-unique, so no group is
    ever hot.  Decoders call it on narrow decoded rows, after the payload
    bytes are dropped.
    """
    return records.distinct()


def read_ad_topics(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Both topics as one source of raw records, each record once."""
    return distinct_records(read_topic_tables(spark, paths))


def _globs(paths: Iterable[str]) -> list[str]:
    """Group files by folder into brace globs, one per folder.

    The file stream source treats a plain path as a folder; a glob lets it
    pick exactly the named files.
    """
    by_dir: dict[str, list[str]] = defaultdict(list)
    for p in paths:
        head, _, name = p.rstrip("/").rpartition("/")
        by_dir[head].append(name)
    return [f"{d}/{{{','.join(sorted(names))}}}" for d, names in sorted(by_dir.items())]


def topic_file_stream(
    spark: SparkSession,
    paths: Iterable[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed topic files (or folders of them) as one streaming source."""
    from clickwatch.storage import is_dir

    paths = list(paths)
    dir_paths = [p for p in paths if is_dir(spark, p)]
    file_paths = [p for p in paths if p not in dir_paths]
    sources = _globs(file_paths) + dir_paths
    frames = []
    for src in sources:
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        frames.append(reader.parquet(src))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(*RECORD_COLUMNS)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str] = TOPICS,
    stream: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to both topics as one Kafka source and name the columns as records."""
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )
