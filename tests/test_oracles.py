"""Every query that has a SQL statement of its result is compared with
DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from marketlake.plans import bar_analytics, bar_series, lake_jobs, requests, research, trades
from tests.conftest import duck
from tests.helpers import assert_same_rows

MODULES = [bar_series, trades, bar_analytics, lake_jobs, requests, research]


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, name), id=fn.__name__)


PAIRS = list(_pairs())


def test_every_query_module_has_oracles():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_on_tiny_tables(spark, tiny, fn, sql):
    assert_same_rows(fn(spark, tiny).toPandas(), duck(tiny).execute(sql).df())


ODD = {"clean_bars", "latest_bar_revision", "bar_quality_report", "revision_audit", "bar_indicators",
       "quarantine_bad_bars", "lee_ready_direction", "tick_test_direction", "prevailing_quote_join",
       "quoted_spread_stats", "trade_quality_report", "quote_quality_report", "bar_gap_report",
       "validate_requests", "ingest_requested_bars", "top_movers_daily", "split_adjusted_bars",
       "quote_imbalance_hourly", "fetch_landing_reconcile", "hourly_run_metrics", "warehouse_partition_stats",
       "first_lake_ingest", "fetch_request_trace", "order_flow_toxicity", "indicator_predictive_power", "warehouse_change_export"}


@pytest.mark.parametrize("fn,sql", [p for p in PAIRS if p.id in ODD])
def test_matches_sql_on_odd_tables(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd).toPandas(), duck(odd).execute(sql).df())
