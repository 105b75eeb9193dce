"""Sketch-based and sampled reports checked against exact answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketlake.functions.timeutil import utc_date
from marketlake.plans import trades


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _prints(spark, folder):
    return trades.clean_prints(spark, folder, ("venue",)).withColumn("trade_date", utc_date("ts")).toPandas()


def test_size_quantiles_meet_the_rank_bound(spark, folder):
    exact = _prints(spark, folder)
    out = trades.approx_trade_size_quantiles(spark, folder).toPandas()
    for row in out.itertuples():
        sizes = exact[(exact.symbol == row.symbol) & (exact.trade_date == row.trade_date)]["size"].to_numpy()
        assert row.n == len(sizes)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (sizes < v).sum() <= (q + 0.01) * len(sizes)
            assert (sizes <= v).sum() >= (q - 0.01) * len(sizes)


def test_distinct_symbols_within_error(spark, folder):
    exact = _prints(spark, folder)
    exact["hour"] = exact["ts"].dt.floor("h")
    truth = exact.groupby(["venue", "hour"])["symbol"].nunique()
    out = trades.approx_distinct_symbols_by_venue(spark, folder).toPandas()
    err = [abs(r.est_symbols - truth[(r.venue, r.hour_start)]) / truth[(r.venue, r.hour_start)] for r in out.itertuples()]
    assert len(out) == len(truth)
    assert max(err) <= 0.15 and np.mean(np.array(err) <= 0.05) >= 0.95


def test_heavy_hitters_bounds(spark, folder):
    exact = _prints(spark, folder)
    out = trades.heavy_hitter_symbols(spark, folder).toPandas()
    got = {(r.trade_date, r.symbol): r.est_prints for r in out.itertuples()}
    for day, g in exact.groupby("trade_date"):
        n = len(g)
        for symbol, count in g["symbol"].value_counts().items():
            if count >= 0.05 * n:
                assert abs(got[(day, symbol)] - count) <= 0.01 * n
            if count < 0.04 * n:
                assert (day, symbol) not in got


def test_stratified_sample_sizes_and_repeatability(spark, folder):
    exact = _prints(spark, folder)
    a = trades.stratified_trade_sample(spark, folder).toPandas()
    b = trades.stratified_trade_sample(spark, folder).toPandas()
    assert sorted(a.trade_id) == sorted(b.trade_id)
    assert a.trade_id.is_unique
    sizes = a.groupby(["symbol", "trade_date"]).size()
    for (symbol, day), g in exact.groupby(["symbol", "trade_date"]):
        assert sizes[(symbol, day)] == min(len(g), 100)
    merged = a.merge(exact, on="trade_id", suffixes=("", "_x"))
    assert (merged.price == merged.price_x).all() and len(merged) == len(a)
    if (exact.groupby(["symbol", "trade_date"]).size() > 100).any():
        other_seed = trades.stratified_trade_sample(spark, folder, seed=99).toPandas()
        assert sorted(other_seed.trade_id) != sorted(a.trade_id)


def test_daily_features_plan_has_one_shuffle_and_one_sort(spark, tiny):
    from marketlake.operators.cleaning import latest_bar_revision
    from marketlake.plans.lake_jobs import daily_features
    from marketlake.sources.vendor import BAR_COLUMNS

    bars = latest_bar_revision(spark.read.parquet(f"{tiny}/vendor_bars.parquet")).select(*BAR_COLUMNS)
    plan = daily_features(bars)._jdf.queryExecution().executedPlan().toString()
    window_part = plan[: plan.index("Aggregate")]
    assert window_part.count("Exchange hashpartitioning") == 1
    assert window_part.count("Sort [") == 1


def test_correlation_blocks_do_not_change_results(spark, data_root):
    from marketlake.operators.bar_analytics import return_correlations
    from marketlake.plans.bar_series import cleaned_bars

    bars = cleaned_bars(spark, f"{data_root}/sf0.1")
    whole = return_correlations(bars, 30, 256).toPandas().sort_values(["symbol_a", "symbol_b"]).reset_index(drop=True)
    blocked = return_correlations(bars, 30, 3).toPandas().sort_values(["symbol_a", "symbol_b"]).reset_index(drop=True)
    assert len(whole) > 10
    assert (whole["n"] == blocked["n"]).all()
    assert np.allclose(whole["corr"], blocked["corr"], equal_nan=True)


def test_trade_scans_read_only_the_columns_they_use(spark, tiny):
    plan = trades.lee_ready_direction(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    for unused in ("cond", "aggressor", "received_at", "bid_size", "ask_size"):
        assert unused not in plan
    assert "PushedFilters: [IsNotNull(price), IsNotNull(size), GreaterThan(price,0.0)" in plan or \
        "GreaterThan(price,0.0)" in plan


def test_each_symbol_pair_of_a_block_pair_is_summed_in_its_task():
    from marketlake.operators.bar_analytics import _block_moments

    minute = pd.DataFrame({"bi": [0], "bj": [1], "idx_i": [np.array([0, 1])], "r_i": [np.array([0.1, 0.2])],
                           "idx_j": [np.array([1])], "r_j": [np.array([0.3])]})
    out = pd.concat(_block_moments(2)(iter([minute, minute, minute.assign(bj=2)])))
    assert out[["a", "b", "n"]].to_numpy().tolist() == [[0, 3, 2], [1, 3, 2], [0, 5, 1], [1, 5, 1]]
    assert np.allclose(out["sab"], [0.06, 0.12, 0.03, 0.06])
