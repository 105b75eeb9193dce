"""Models over the lake: clusters of symbols by daily return path and a
classifier of the reported aggressor side of prints.

Both train with Spark ML on DataFrames; only bounded model state (cluster
centres, one row per cluster) reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def return_vectors(daily: DataFrame, dates: list) -> DataFrame:
    """One row per symbol with its daily returns as an array in date order
    (0 where the symbol has no return that day)."""
    per_symbol = daily.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("date_col", F.coalesce("ret", F.lit(0.0))))).alias("_m")
    )
    dates_lit = F.array(*[F.lit(d) for d in dates])
    vec = F.transform(dates_lit, lambda d: F.coalesce(F.col("_m")[d], F.lit(0.0)))
    return per_symbol.select("symbol", vec.alias("features"))


def _assign(centers: np.ndarray):
    @F.pandas_udf(T.IntegerType())
    def nearest(features: pd.Series) -> pd.Series:
        x = np.stack([np.asarray(v, dtype=np.float64) for v in features])
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        return pd.Series(d.argmin(axis=1).astype("int32"))
    return nearest


def _own_distance(centers: np.ndarray):
    @F.pandas_udf(T.DoubleType())
    def dist(features: pd.Series, cluster: pd.Series) -> pd.Series:
        x = np.stack([np.asarray(v, dtype=np.float64) for v in features])
        c = centers[cluster.to_numpy().astype(int)]
        return pd.Series(((x - c) ** 2).sum(axis=1))
    return dist


def _spread(vectors: DataFrame, k: int) -> DataFrame:
    """Clusters of equal vectors, the surplus ones filled with repeats (one row per symbol is ordered)."""
    distinct = vectors.select("features").distinct().count()
    nth = F.row_number().over(Window.partitionBy("features").orderBy("symbol"))
    repeat = F.row_number().over(Window.partitionBy(nth == 1).orderBy("features", "symbol"))
    group = F.dense_rank().over(Window.orderBy("features"))
    surplus = (nth > 1) & (repeat <= k - distinct)
    return vectors.select("symbol", (F.when(surplus, distinct + repeat).otherwise(group) - 1).cast("int").alias("cluster"))


def kmeans_clusters(vectors: DataFrame, k_max: int = 5, seed: int = 11) -> DataFrame:
    """Cluster symbols into ``min(k_max, symbols)`` clusters.

    Spark ML's k-means (k-means|| start) gives the first centres; Lloyd
    rounds then alternate exact assignment and centre recomputation until no
    symbol moves, so every symbol ends nearest to the mean of its own
    cluster. An emptied cluster takes the symbol farthest from its centre.
    With fewer distinct vectors than clusters, equal ones are spread over
    several clusters.
    """
    n = vectors.count()
    k = min(k_max, n)
    if k == 0:
        return vectors.select("symbol", F.lit(0).alias("cluster"))
    if vectors.select("features").distinct().count() < k:
        return _spread(vectors, k)
    dim = len(vectors.first()["features"])
    data = vectors.withColumn("_v", array_to_vector("features")).persist()
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50).fit(data)
    found = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()]).reshape(-1, dim)
    centers = np.concatenate([found, np.repeat(found[:1], k - len(found), axis=0)])
    previous = None
    while True:
        current = data.select("symbol", "features", _assign(centers)("features").alias("cluster")).persist()
        # One row per cluster: the centres are k x days numbers.
        rows = current.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.avg(F.col("features")[i]) for i in range(dim)]).alias("mean"),
        ).collect()
        means = centers.copy()
        for r in rows:
            means[r["cluster"]] = np.asarray(r["mean"], dtype=np.float64)
        empty = [c for c in range(k) if c not in {r["cluster"] for r in rows}]
        if empty:
            far = (
                current.withColumn("_d", _own_distance(means)("features", "cluster"))
                .orderBy(F.col("_d").desc(), F.col("symbol")).limit(len(empty)).collect()
            )
            for c, r in zip(empty, far):
                means[c] = np.asarray(r["features"], dtype=np.float64)
            changed = True
        elif previous is None:
            changed = True
        else:
            moved = current.alias("c").join(previous.alias("p"), "symbol").where(F.col("c.cluster") != F.col("p.cluster"))
            changed = not moved.isEmpty()
        if previous is not None:
            previous.unpersist()
        previous, centers = current, means
        if not changed:
            break
    assigned = previous
    data.unpersist()
    return assigned.select("symbol", F.col("cluster").cast("int"))


AGGRESSOR_FEATURES = [
    "dir_buy", "dir_sell", "tick_up", "tick_down", "has_quote", "quote_pos", "at_bid", "at_ask",
    "cur_pos", "cur_at_bid", "cur_at_ask", "log_size", "odd_lot",
]


def aggressor_features(prints: DataFrame) -> DataFrame:
    """Features of a print for predicting its aggressor side: the Lee-Ready
    direction, the tick test, where the price sits in the lagged quote and
    in the quote current at the print (``cur_bid``, ``cur_ask``), and the
    size, as plain columns (the venue is encoded by the pipeline)."""

    def position(bid: str, ask: str):
        spread = F.col(ask) - F.col(bid)
        mid = (F.col(ask) + F.col(bid)) / F.lit(2.0)
        pos = F.when(spread > 0, (F.col("price") - mid) / spread)
        return F.coalesce(F.greatest(F.lit(-2.0), F.least(F.lit(2.0), pos)), F.lit(0.0))

    def flag(cond):
        return F.coalesce(cond.cast("double"), F.lit(0.0))

    has_quote = F.col("quote_id").isNotNull()
    return prints.select(
        "*",
        (F.col("direction") == 1).cast("double").alias("dir_buy"),
        (F.col("direction") == -1).cast("double").alias("dir_sell"),
        (F.col("tick") == 1).cast("double").alias("tick_up"),
        (F.col("tick") == -1).cast("double").alias("tick_down"),
        has_quote.cast("double").alias("has_quote"),
        position("bid", "ask").alias("quote_pos"),
        flag(F.col("price") <= F.col("bid")).alias("at_bid"),
        flag(F.col("price") >= F.col("ask")).alias("at_ask"),
        position("cur_bid", "cur_ask").alias("cur_pos"),
        flag(F.col("price") <= F.col("cur_bid")).alias("cur_at_bid"),
        flag(F.col("price") >= F.col("cur_ask")).alias("cur_at_ask"),
        F.log1p(F.col("size").cast("double")).alias("log_size"),
        (F.col("size") < 100).cast("double").alias("odd_lot"),
    )


def train_aggressor_model(train: DataFrame):
    """Logistic regression on the print features plus a one-hot venue;
    label 1.0 for a buyer-initiated print."""
    stages = [
        StringIndexer(inputCol="venue", outputCol="_vi", handleInvalid="keep"),
        OneHotEncoder(inputCol="_vi", outputCol="_vo", handleInvalid="keep"),
        VectorAssembler(inputCols=["_vo", *AGGRESSOR_FEATURES], outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="_label", maxIter=50, regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(train)
