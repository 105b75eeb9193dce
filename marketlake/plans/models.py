"""Model and recursive-statistic jobs: EWMA volatility, Wilder's RSI,
GARCH(1,1) fits, clusters of symbols and the aggressor-side classifier."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import learning, microstructure as ms, recursive
from marketlake.operators.bar_analytics import daily_returns
from marketlake.operators.bars import clean_prints
from marketlake.plans.bar_series import cleaned_bars
from marketlake.session import work_root
from marketlake.sources.tables import QUOTE_TICKS, TRADE_TICKS, read_table

HOLDOUT_MODULUS = 5


def ewma_volatility(spark: SparkSession, tables_dir: str, lam: float = 0.94) -> DataFrame:
    return recursive.ewma_volatility(cleaned_bars(spark, tables_dir), lam)


def wilder_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recursive.wilder_rsi(cleaned_bars(spark, tables_dir), 14)


def garch_volatility_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recursive.garch_fit(cleaned_bars(spark, tables_dir))


def symbol_return_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five clusters of symbols by their daily close-to-close return paths."""
    bars = cleaned_bars(spark, tables_dir)
    daily = daily_returns(bars)
    # The dates of the history: one value per trading day.
    dates = [r[0] for r in bars.select("date_col").distinct().orderBy("date_col").collect()]
    vectors = learning.return_vectors(daily, dates)
    return learning.kmeans_clusters(vectors, k)


def labelled_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean prints with Lee-Ready direction, tick test, lagged quote, the
    quote current at the print (``cur_*``), venue and reported aggressor."""
    prints = clean_prints(
        read_table(spark, tables_dir, TRADE_TICKS), ["trade_id", "symbol", "ts", "price", "size", "venue", "aggressor"]
    )
    quotes = read_table(spark, tables_dir, QUOTE_TICKS)
    directed = ms.lee_ready_with_quote(prints, quotes)
    return ms.asof_quote(directed, ms.usable_quotes(quotes), lag_micros=0, prefix="cur_")


def aggressor_side_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled prints outside the hold-out (trade_id % 5 != 0) and
    predict 'B' or 'S' for the labelled hold-out prints, whose labels are
    not used."""
    rows = learning.aggressor_features(labelled_prints(spark, tables_dir))
    labelled = rows.where(F.col("aggressor").isin("B", "S")).select(
        "trade_id", "venue", "aggressor", *learning.AGGRESSOR_FEATURES
    )
    # The feature rows feed several passes (indexing, optimiser iterations,
    # scoring): keep them once, spilling to disk, instead of recomputing the
    # direction scan for every pass.
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    holdout = (F.col("trade_id") % HOLDOUT_MODULUS) == 0
    train = labelled.where(~holdout).withColumn("_label", (F.col("aggressor") == "B").cast("double"))
    model = learning.train_aggressor_model(train)
    test = labelled.where(holdout).drop("aggressor")
    predicted = F.when(F.col("prediction") == 1.0, F.lit("B")).otherwise(F.lit("S"))
    scored = model.transform(test).select("trade_id", predicted.alias("predicted"))
    work_root(spark)
    scored = scored.checkpoint(eager=True)
    labelled.unpersist()
    return scored
