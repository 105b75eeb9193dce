"""Clusters and the aggressor-side classifier."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from marketlake.operators import learning
from marketlake.plans import models, trades


def _check_clusters(rows, k):
    x = np.array([r[1] for r in rows])
    labels = np.array([r[2] for r in rows])
    assert set(labels) == set(range(k))
    centers = np.array([x[labels == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9).all()


def test_kmeans_converges_to_nearest_means(spark):
    rnd = random.Random(1)
    # Made-up daily return paths: three loose groups plus noise.
    rows = [(f"S{i:02d}", [rnd.gauss(g, 0.5) for _ in range(12)]) for i, g in enumerate([0, 2, 5] * 8)]
    vectors = spark.createDataFrame(rows, "symbol string, features array<double>")
    out = learning.kmeans_clusters(vectors, 5).join(vectors, "symbol").select("symbol", "features", "cluster")
    _check_clusters([(r[0], r[1], r[2]) for r in out.collect()], 5)


def test_symbol_clusters_on_tables(spark, odd):
    out = models.symbol_return_clusters(spark, odd).toPandas()
    assert out.symbol.is_unique and out.cluster.between(0, 4).all()
    assert out.cluster.nunique() == min(5, len(out))


def test_aggressor_model_beats_lee_ready(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pred = models.aggressor_side_model(spark, folder)
    lr = trades.lee_ready_direction(spark, folder).select("trade_id", "direction")
    truth = spark.read.parquet(f"{folder}/trade_ticks.parquet").select("trade_id", "aggressor").dropDuplicates(["trade_id"])
    j = pred.join(lr, "trade_id").join(truth, "trade_id")
    lr_ok = ((F.col("direction") == 1) & (F.col("aggressor") == "B")) | ((F.col("direction") == -1) & (F.col("aggressor") == "S"))
    r = j.agg(F.avg((F.col("predicted") == F.col("aggressor")).cast("double")).alias("m"),
              F.avg(lr_ok.cast("double")).alias("lr"), F.count(F.lit(1)).alias("n")).first()
    assert r["n"] == pred.count() > 0
    assert r["m"] >= r["lr"]


def test_equal_vectors_fill_all_clusters(spark):
    rows = [(f"S{i:02d}", [0.0]) for i in range(18)] + [("T", [1.0]), ("U", [1.0])]
    out = learning.kmeans_clusters(spark.createDataFrame(rows, "symbol string, features array<double>"), 5).toPandas()
    assert len(out) == 20 and set(out.cluster) == set(range(5))
    of = dict(zip(out.symbol, out.cluster))
    assert not {of["T"], of["U"]} & {of[f"S{i:02d}"] for i in range(18)}
