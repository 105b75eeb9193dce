"""Plan shapes that keep a busy symbol from landing in one task."""

from __future__ import annotations

import re

from marketlake.plans import bar_series, trades


def _window_exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


def test_history_indicators_partition_by_symbol_and_chunk(spark, tiny):
    plan = bar_series.bar_indicators(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    window_inputs = plan.split("Window [")
    assert len(window_inputs) > 1
    exchanges = _window_exchanges(plan)
    # Whole-row exchanges are keyed by (symbol, chunk) or (symbol, ts); only
    # the small per-chunk count table is partitioned by symbol alone.
    assert any("_chunk" in e and "symbol" in e for e in exchanges)
    assert all(("_chunk" in e) or ("ts" in e) or e.startswith("symbol#") for e in exchanges)


def test_direction_scan_partitions_by_symbol_and_chunk(spark, tiny):
    plan = trades.lee_ready_direction(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    exchanges = _window_exchanges(plan)
    assert any(e.startswith("symbol#") and "_chunk" in e for e in exchanges)
