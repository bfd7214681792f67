"""Output tables that streams write micro-batch by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.storage import exists


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch into its own ``batch=<id>`` partitions.

    Dynamic partition overwrite makes a replayed batch replace exactly what
    its first attempt wrote, so output is exactly once across restarts, and
    a failed attempt leaves only hidden staging files.
    """
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch")
        .format(fmt)
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a table of micro-batches, with their ``batch`` (empty when nothing was written yet)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema + ", batch bigint")
    return spark.read.schema(schema + ", batch bigint").parquet(path)


def latest_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The latest time that earlier micro-batches have seen (see ``keep_latest``)."""
    return read_batches(spark, path, "latest bigint, turn int").where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]


def keep_latest(spark: SparkSession, path: str, batch_id: int, latest: int) -> None:
    """Keep the latest time seen up to a micro-batch; once there is one, every micro-batch has to."""
    # Two files take turns, so the one of the micro-batch before is there if this one has to be repeated.
    columns = {"latest": F.lit(latest).cast("bigint"), "batch": F.lit(batch_id).cast("bigint"), "turn": F.lit(batch_id % 2)}
    row = spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in columns.items()])
    row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("turn").parquet(path)
