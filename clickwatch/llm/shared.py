"""Objects of bounded size that every worker process needs."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast object that may be an instance of this package's classes.

    It is sent with its class and built once in each worker process, where it may keep a cache.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._held = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    @property
    def value(self) -> Any:
        held = self._held.value
        if isinstance(held[0], bytes):
            held[0] = pickle.loads(held[0])
        return held[0]
