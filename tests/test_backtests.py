"""Tests for backtests, drift detection and live valuation against hand-calculated results."""

import math
from datetime import date

import pytest

from candlelake.operators import backtests, drift
from candlelake.operators.cleansing import clean_bars
from candlelake.plans import backtesting
from candlelake.sources.revisions import RevisionedTable
from candlelake.streaming import trading
from candlelake.streaming.runtime import StreamSettings
from tests.samples import at, bars, day, make_position, tick, values


def test_breakout_return_includes_dividend_and_transaction_costs(
    spark, landing, tmp_path
):
    prices = bars("AAA", [100] * 10 + [120, 110, 90, 95])
    prices[10]["volume"] = 9_000
    dividends_df = spark.sql(
        f"SELECT 'AAA' symbol, DATE '{day(11)}' ex_date, 60D cash_dividend, 0D share_dividend"
    )

    for _ in range(2):
        backtest = backtesting.run_backtest(
            clean_bars(landing.add("daily_prices", prices)), dividends_df, str(tmp_path)
        )
        prices = []

    assert values(
        backtest.trades, "strategy_name", "entry_date", "exit_date", "net_return"
    ) == [("breakout", day(10), day(12), pytest.approx(90 / 60 - 1 - 0.005))]
    backtesting.write_report(backtest, str(tmp_path))
    report_df = RevisionedTable.open(spark, str(tmp_path / "report")).read()
    assert {"sortino_ratio", "calmar_ratio", "broker_fees"} < set(report_df.columns)
    breakout, inactive = report_df.orderBy("strategy_name").collect()
    assert breakout.total_return == pytest.approx(
        0.9975 * 110 / 60 * (90 / 110 - 0.0025) - 1
    )
    assert breakout.max_drawdown == pytest.approx(90 / 110 - 0.0025 - 1)
    assert (breakout.broker_fees, breakout.market_impact, breakout.winning_trades) == (
        0.003,
        0.002,
        1,
    )
    assert (
        inactive.total_return,
        inactive.sharpe_ratio,
        inactive.calmar_ratio,
        inactive.trades,
    ) == (0, None, None, 0)
    assert values(backtest.per_strategy(), "trades", "win_rate", "profit_factor") == [
        (1, 1, None)
    ]


def test_portfolio_performance_includes_initial_drawdown_and_skips_days_without_capital(
    landing,
):
    positions = [
        make_position(1, "AAA", number=n, daily_pnl=pnl)
        for n, pnl in ((0, -1e4), (1, 1e4), (1, 1e4), (1, None))
    ]
    positions += [
        make_position(1, "AAA", number=2, daily_pnl=5.0, capital=0.0),
        make_position(2, "AAA"),
        make_position(3, "AAA", capital=None),
    ]
    member_bars_df = clean_bars(landing.add("daily_prices"))

    result_df = backtests.compute_portfolio_performance(
        landing.add("portfolio_positions", positions), member_bars_df
    )

    assert values(
        result_df,
        "portfolio_id",
        "trading_days",
        "total_return",
        "max_drawdown",
        "sortino_ratio",
    ) == [
        pytest.approx((1, 2, 0.08, -0.1, math.sqrt(126))),
        (2, 1, 0, 0, None),
    ]


def test_drift_compares_only_consecutive_months(spark):
    samples_by_month = {
        1: [1.0, 2.0, 3.0, 4.0],
        2: [1.0000001, 4.0, 4.0, 4.0, None],
        3: [None],
        4: [1.0],
        6: [9.0],
        7: [9.0],
    }
    rows = [
        (date(2024, month, 15), value)
        for month, samples in samples_by_month.items()
        for value in samples
    ]

    report_df = drift.detect_monthly_drift(
        spark.createDataFrame(rows, "trade_date date, x double"), ["x"]
    )

    assert [
        row[1:]
        for row in values(
            report_df, "feature_month", "null_count", "ks_statistic", "drifted"
        )
    ] == [
        (0, None, False),
        (1, 0.5, True),
        (1, None, False),
        (0, None, False),
        (0, None, False),
        (0, 0, False),
    ]


def test_walk_forward_selects_best_crossover_from_training_window(landing):
    """At 108, the close is below its two-bar SMA but not its four-bar SMA, so only the 1/2 crossover sells."""
    closes = [100] * 28 + [110, 108, 135] + [162, 81]
    prices_df = clean_bars(landing.add("daily_prices", bars("AAA", closes))).selectExpr(
        "*", "close_price AS adj_close"
    )

    (result,) = backtests.walk_forward(
        prices_df, periods=(1, 2, 4), training_bars=4
    ).collect()

    train_return = 108 / 110 - 1 + 0.25 - 0.0025
    test_return = 0.2 - 0.5 - 0.0025
    assert tuple(result) == (
        "AAA",
        date(2024, 2, 1),
        1,
        4,
        pytest.approx(train_return),
        2,
        pytest.approx(test_return),
    )


def test_live_limit_breaches_trigger_and_clear_on_price_changes(
    spark, landing, tmp_path
):
    settings = StreamSettings.for_backlog(str(tmp_path / "streams"))
    limit = {
        "limit_id": 1,
        "position_type": "SYMBOL",
        "limit_type": "MAX_LOSS",
        "limit_value": 500,
        "is_active": True,
    }
    tables = {
        "portfolio_positions": [
            make_position(1, "AAA", number=0),
            make_position(1, "BBB", number=0),
        ],
        "position_limits": [limit],
    }
    static_dfs = [
        *(landing.add(name, rows) for name, rows in tables.items()),
        landing.add("listings"),
    ]

    for ticks, expected_pnl, breached_scopes in (
        ([tick(5, 90.0)], -1_000, ["AAA"]),
        ([tick(9, 101.0), tick(1, 1.0)], 100, []),
    ):
        landing.add("market_messages", ticks)
        result_df = trading.start_portfolio_pnl(
            landing.stream(), *static_dfs, at().date(), settings
        ).finish()
        assert values(result_df, "lots", "live_lots", "live_pnl", "breaches") == [
            (2, 1, expected_pnl, len(breached_scopes))
        ]
        assert (
            values(
                RevisionedTable.open(
                    spark, settings.path(trading.LIVE_BREACHES)
                ).read(),
                "scope",
            )
            == breached_scopes
        )
