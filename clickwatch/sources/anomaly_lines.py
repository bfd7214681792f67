"""Anomaly text lines: one folder per detector, one subfolder per hour.

Each anomaly is written as the UTF-8 line ``(<uid>,<value>)`` under
``anomaly=<detector>/bucket=<yyyy-MM-dd--HH>/``, where the bucket is the UTC
hour of the window end.  Window bounds are not part of the line, so a user
flagged in several overlapping windows produces repeated lines.

An anomaly is always one line.  Where a user id holds a line feed, the line starts with a backslash before the
bracket; in its id, a line feed is then a backslash and an ``n``, and a backslash is two.  All other ids are
written as they are, so that every id reads back unchanged.

The value is printed as the JVM prints a double: the shortest decimal that
reads back as the same number, ``.0`` for whole numbers, and E notation
(``1.0E7``, ``2.5E-4``) below 10^-3 or from 10^7 up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.timecols import hour_bucket, seconds_of
from clickwatch.storage import any_folder


def anomaly_lines(anomalies: DataFrame, key: str = "uid") -> DataFrame:
    """``(anomaly, bucket, line)`` rows for anomaly rows."""
    escaped = F.replace(F.replace(F.col(key), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    name = F.when(F.contains(F.col(key), F.lit("\n")), F.concat(F.lit("\\("), escaped)).otherwise(F.concat(F.lit("("), F.col(key)))
    line = F.concat(name, F.lit(","), F.col("value").cast("string"), F.lit(")"))
    return anomalies.select(
        "anomaly",
        hour_bucket(seconds_of(F.col("window_end"))).alias("bucket"),
        line.alias("line"),
    )


def write_anomaly_lines(anomalies: DataFrame, path: str, key: str = "uid", mode: str = "errorifexists") -> None:
    """Write the lines as text, partitioned by detector and hour bucket."""
    lines = anomaly_lines(anomalies, key).hint("rebalance", "anomaly", "bucket")
    lines.write.mode(mode).partitionBy("anomaly", "bucket").text(path)


def read_line_folders(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their detector and bucket taken from the folder names; none if nothing was written."""
    if not any_folder(spark, path, "anomaly="):
        return spark.createDataFrame([], "anomaly string, bucket string, line string")
    raw = spark.read.option("lineSep", "\n").text(path + "/anomaly=*/bucket=*")
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(file_path, r"/anomaly=([^/]+)/", 1).alias("anomaly"),
        F.regexp_extract(file_path, r"/bucket=([^/]+)/", 1).alias("bucket"),
        F.col("value").alias("line"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows: uid is the text between the first '(' and the last ','."""
    line = F.col("line")
    open_at = F.instr(line, "(")
    body = F.substring(line, open_at + 1, F.length(line) - open_at)
    body = F.regexp_replace(body, r"\)$", "")
    comma = F.length(body) - F.locate(",", F.reverse(body)) + 1
    uid = F.substring(body, F.lit(1), comma - 1)
    value = F.substring(body, comma + 1, F.length(body) - comma)
    # Between pairs of backslashes, a single one can only stand for a line feed.
    pieces = F.transform(F.split(uid, r"\\\\"), lambda piece: F.replace(piece, F.lit("\\n"), F.lit("\n")))
    uid = F.when(F.startswith(line, F.lit("\\")), F.array_join(pieces, "\\")).otherwise(uid)
    return lines.select("anomaly", "bucket", uid.alias("uid"), value.cast("double").alias("value"))


def read_anomaly_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read written anomaly folders back as ``(anomaly, bucket, uid, value)``."""
    return parse_lines(read_line_folders(spark, path))
