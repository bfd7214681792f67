"""Clustering user windows by their measure vectors (k-means, distributed).

Each (user, window) becomes a vector of scale-free features: log counts,
CTR, average gap and average delay on log scales, with neutral values where
a measure is undefined.  Bots that click in bursts, at exact periods or right
after displays land in small, distinct clusters.  MLlib's k-means runs its
iterations as distributed aggregations; only the k centres live on the
driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["f_clicks", "f_displays", "f_ctr", "f_gap", "f_delay", "f_regular"]


def measure_features(wide: DataFrame) -> DataFrame:
    delay = F.coalesce(F.col("avg_delay"), F.lit(60.0))
    return wide.withColumns(
        {
            "f_clicks": F.log1p(F.col("clicks").cast("double")),
            "f_displays": F.log1p(F.col("displays").cast("double")),
            "f_ctr": F.log1p(F.coalesce(F.col("ctr"), F.lit(0.0))),
            "f_gap": F.log1p(F.greatest(F.coalesce(F.col("avg_gap"), F.lit(1800.0)), F.lit(0.0))),
            "f_delay": F.signum(delay) * F.log1p(F.abs(delay)),
            "f_regular": F.when(F.col("gap_variance") >= 0, F.log1p(F.col("gap_variance"))).otherwise(F.lit(10.0)),
        }
    )


def measure_clusters(wide: DataFrame, key: str = "uid", k: int = 6, seed: int = 7) -> DataFrame:
    feats = measure_features(wide)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(scaled)
    out = model.transform(scaled)
    return out.select(
        key, "window_start", "window_end", F.col("cluster").cast("int").alias("cluster"),
        "clicks", "displays", "ctr", "avg_gap", "gap_variance", "avg_delay",
    )
