"""Path checks through Hadoop's FileSystem API.

Outputs and checkpoints live under ``spark.checkpoint.dir``, which on a
cluster is a shared store (HDFS, an object store) rather than a local disk,
so existence checks go through the same file system Spark writes with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def any_folder(spark: SparkSession, path: str, prefix: str) -> bool:
    """Whether ``path`` holds a folder whose name starts with ``prefix``."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and any(s.getPath().getName().startswith(prefix) for s in fs.listStatus(hpath))


def folder_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of the folders ``<name>=<number>`` in ``path``, ascending."""
    fs, hpath = _fs_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}=") and not n.endswith("__"))


def shuffle_partitions(spark: SparkSession, paths: list[str], file_bytes: int) -> int:
    """How many partitions keep a task's share of what ``paths`` hold at about ``file_bytes`` of files."""
    sizes = [fs.getContentSummary(hpath).getLength() for fs, hpath in (_fs_path(spark, path) for path in paths)]
    return max(spark.sparkContext.defaultParallelism, -(-sum(sizes) // file_bytes))
