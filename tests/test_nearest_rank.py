"""Exact quantiles found in several passes, on values that the test makes up."""

import math
import random

import pytest

from clickwatch.operators.baselines import nearest_rank


@pytest.mark.parametrize("accuracy", [5, 10000])
def test_nearest_rank_is_exact(spark, accuracy):
    rng = random.Random(1)
    values = [rng.choice([0.0, 0.1, -3.5, rng.random()]) for _ in range(3000)]
    table = spark.createDataFrame([(v,) for v in values] + [(None,)], "value double").cache()
    for q in (0.0, 0.01, 0.5, 0.99, 1.0):
        wanted = sorted(values)[max(1, math.ceil(q * len(values))) - 1]
        assert nearest_rank(table, q, accuracy) == (wanted, len(values))


def test_nearest_rank_of_nothing(spark):
    assert nearest_rank(spark.createDataFrame([], "value double"), 0.5) == (None, 0)
