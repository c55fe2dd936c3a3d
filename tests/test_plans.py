"""Check plans against reference SQL, run them on empty tables, and inspect their physical plans."""

import inspect

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql
from tickloom.plans.catalog import PLANS

SQL_BY_PLAN = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}

# Plans that switch execution strategy for skewed keys or large lookup tables.
SIZE_DEPENDENT_PLANS = [
    "average_validity_periods",
    "backfill_trades_from_files",
    "batch_stalls",
    "comoving_groups",
    "compact_trade_log",
    "dashboard_refresh",
    "feed_connection_health",
    "feed_to_ticker_board",
    "filled_price_grid",
    "ingestion_lag_percentiles",
    "live_chart_averages",
    "live_chart_trades",
    "lookup_trades_by_uuid",
    "max_drawdown",
    "merge_messages_into_trades",
    "notional_bars",
    "order_flow",
    "price_bands",
    "price_jump_alerts_stream",
    "price_volume_series",
    "reassemble_messages",
    "replay_average_history",
    "return_correlations",
    "route_trades_to_lists",
    "running_vwap",
    "screen_bad_ticks",
    "symbol_silences",
    "time_weighted_price",
    "topic_offset_gaps",
    "trade_change_feed",
    "trade_markouts",
    "trade_tape",
    "trades_against_average",
    "trading_bursts_stream",
    "trailing_average_notional",
    "watermark_loss_report",
    "watermarked_average_stream",
]


@pytest.fixture
def explain_what_is_stored(spark, monkeypatch) -> None:
    """Print the physical plan of each checkpoint and Parquet write, where most of the work runs."""

    def with_explain(method, get_df):
        def wrapper(self, *args, **kwargs):
            get_df(self).explain()
            return method(self, *args, **kwargs)

        return wrapper

    df_cls = type(spark.range(0))
    writer_cls = DataFrameWriter
    monkeypatch.setattr(
        df_cls, "checkpoint", with_explain(df_cls.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        writer_cls, "parquet", with_explain(writer_cls.parquet, lambda w: w._df)
    )


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_reference_sql(
    spark, data_dir, name, explain_what_is_stored, capsys
):
    result = PLANS[name](spark, data_dir)
    assert_matches_sql(result, SQL_BY_PLAN[name], data_dir)
    result.explain()
    physical_plans = capsys.readouterr().out
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plans


@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLANS)
def test_plan_matches_reference_sql_with_skew_handling(
    spark, odd_market, tiny_limits, name
):
    assert_matches_sql(PLANS[name](spark, odd_market), SQL_BY_PLAN[name], odd_market)


@pytest.mark.parametrize("name", PLANS)
def test_plan_returns_no_rows_for_empty_tables(spark, empty_market, name):
    assert PLANS[name](spark, empty_market).collect() == []


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, capture, capsys):
    PLANS["candles"](spark, capture).explain("formatted")
    physical_plan = capsys.readouterr().out
    assert "GreaterThan(price,0.0)" in physical_plan
    assert "uuid" not in physical_plan and "trade_conditions" not in physical_plan
