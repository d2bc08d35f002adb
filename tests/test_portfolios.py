"""Tests that portfolio limits, risk metrics and weights satisfy their defining conditions."""

import numpy as np
import pandas as pd
import pytest

from candlelake.functions import allocation
from candlelake.operators import rebalancing, risk, risk_parity
from candlelake.operators.cleansing import clean_bars
from candlelake.operators.cross_section import compute_daily_returns
from candlelake.plans.ingestion import ingest_risk_events
from candlelake.queries import load_duckdb_sql, portfolios
from candlelake.sources.landing import load
from tests.comparison import assert_matches_sql
from tests.samples import (
    RUN_TIME,
    bars,
    make_listing,
    make_position,
    values,
    closes_from_returns,
)

SYMBOLS = [f"S{i:02}" for i in range(90)]


def limit(
    limit_id: int,
    position_type: str,
    percent: float | None,
    amount: float = 1e9,
    **overrides,
) -> dict:
    return {
        "limit_id": limit_id,
        "position_type": position_type,
        "limit_type": "MAX_EXPOSURE",
        "limit_value": amount,
        "limit_percentage": percent,
        "is_active": True,
        **overrides,
    }


def pivot_daily_returns(prices_df) -> pd.DataFrame:
    return (
        compute_daily_returns(prices_df)
        .toPandas()
        .pivot(index="trade_date", columns="symbol", values="move")
    )


@pytest.fixture
def prices(landing):
    """Prices with more symbols than dates and a common factor, plus a constant symbol and a perfectly hedged pair."""
    rng = np.random.default_rng(10)
    market_factor = rng.normal(0, 0.01, 80)
    rows = [
        bar
        for symbol in SYMBOLS
        for bar in bars(
            symbol,
            closes_from_returns(
                (market_factor + rng.normal(0.001, 0.01, 80)) * rng.uniform(0.3, 3)
            ),
        )
    ]
    rows += (
        bars("FLAT", [10] * 81)
        + bars("UP", [10, 20] * 40)
        + bars("DOWN", [20, 10] * 40)
    )
    return clean_bars(landing.add("daily_prices", rows))


def assert_equal_risk_contributions(
    weights: pd.DataFrame, returns: pd.DataFrame
) -> None:
    w = weights.weight.to_numpy()
    covariance = returns[weights.symbol].cov().to_numpy()
    assert w.min() > 0 and w.sum() == pytest.approx(1)
    np.testing.assert_allclose(
        w * (covariance @ w), w @ covariance @ w / len(w), rtol=1e-8
    )
    np.testing.assert_allclose(
        weights.portfolio_volatility, np.sqrt(252 * w @ covariance @ w), rtol=1e-8
    )


@pytest.mark.parametrize("chunk_symbols", [2, 5_000])
def test_risk_parity_equalises_contributions_or_reports_unsolved_reason(
    landing, prices, chunk_symbols
):
    holdings = {
        1: SYMBOLS,
        2: ["S01", "S01", "UNPRICED"],
        3: ["S01", "S02", "FLAT"],
        4: ["S01", "UP", "DOWN"],
    }
    lots = [
        make_position(portfolio_id, symbol)
        for portfolio_id, symbols in holdings.items()
        for symbol in symbols
    ]
    lots += [make_position(2, "S02", number=399), make_position(5, "S01", number=59)]

    solution = risk_parity.solve_risk_parity(
        landing.add("portfolio_positions", lots), prices, chunk_symbols=chunk_symbols
    )

    weights_pdf = solution.weights.toPandas()
    assert dict(solution.unsolved.collect()) == {
        3: "constant_symbol",
        4: "riskless_mix",
        5: "too_few_dates",
    }
    assert weights_pdf.groupby("portfolio_id").size().to_dict() == {
        1: len(SYMBOLS),
        2: 1,
    }
    for _, weights in weights_pdf.groupby("portfolio_id"):
        assert_equal_risk_contributions(weights, pivot_daily_returns(prices))


@pytest.mark.parametrize("chunk_symbols", [2, 5_000])
def test_risk_parity_raises_when_max_steps_exceeded(
    landing, prices, monkeypatch, chunk_symbols
):
    monkeypatch.setattr(risk_parity, "MAX_STEPS", 2)
    positions_df = landing.add(
        "portfolio_positions", [make_position(1, symbol) for symbol in SYMBOLS[:5]]
    )
    with pytest.raises(Exception, match="portfolio 1 is undecided"):
        risk_parity.solve_risk_parity(positions_df, prices, chunk_symbols=chunk_symbols)


def test_risk_parity_on_sample_portfolios(spark, data_dir):
    returns = pivot_daily_returns(clean_bars(load(spark, data_dir, "daily_prices")))
    weights_pdf = portfolios.risk_parity_weights(spark, data_dir).toPandas()

    for portfolio_id, lots in (
        load(spark, data_dir, "portfolio_positions").toPandas().groupby("portfolio_id")
    ):
        as_of = lots.position_date.max()
        holding_returns = returns.loc[:as_of].filter(
            set(lots.symbol[lots.position_date == as_of])
        )
        lookback_returns = holding_returns.dropna(axis=1, how="all").dropna().tail(252)
        weights = weights_pdf[weights_pdf.portfolio_id == portfolio_id]
        if (
            lookback_returns.empty
            or len(lookback_returns) < 60
            or (lookback_returns.nunique() == 1).any()
        ):
            assert weights.empty
        else:
            assert set(weights.symbol) == set(lookback_returns.columns)
            assert_equal_risk_contributions(weights, lookback_returns)


def test_mean_variance_is_at_least_as_good_as_grid_search(landing, prices):
    holdings = {"S01": 300, "S02": -200, "S03": 250}
    positions_df = landing.add(
        "portfolio_positions",
        [make_position(1, symbol, qty, 80) for symbol, qty in holdings.items()],
    )
    listings_df = landing.add(
        "listings",
        [make_listing("S01", sector="Metals"), make_listing("S03", sector="Metals")],
    )
    limits_df = landing.add(
        "position_limits", [limit(1, "SYMBOL", 35), limit(2, "SECTOR", 60)]
    )

    plan = (
        rebalancing.compute_mean_variance_weights(
            positions_df, prices, listings_df, limits_df
        )
        .orderBy("symbol")
        .toPandas()
    )

    returns = pivot_daily_returns(prices)[list(holdings)]
    expected_returns = returns.mean().to_numpy() * 252
    covariance = returns.cov().to_numpy() * 252
    initial_weights = np.array(list(holdings.values())) / 1_000
    grid = np.stack(np.meshgrid(*[np.linspace(0, 0.35, 141)] * 3), axis=-1).reshape(
        -1, 3
    ) * np.sign(initial_weights)
    is_feasible = (
        (
            ((grid @ covariance) * grid).sum(axis=1)
            <= initial_weights @ covariance @ initial_weights
        )
        & (np.abs(grid - initial_weights).sum(axis=1) <= 0.25)
        & (grid[:, 0] + grid[:, 2] <= 0.6)
    )
    weights = plan.weight.to_numpy()
    assert weights @ expected_returns == pytest.approx(plan.expected_return[0])
    assert (
        weights @ expected_returns
        >= (grid[is_feasible] @ expected_returns).max() - 1e-6
        > initial_weights @ expected_returns
    )
    assert (
        weights @ covariance @ weights <= initial_weights @ covariance @ initial_weights
    )


def test_mean_variance_respects_all_limits_and_counts_all_turnover(landing, prices):
    lots = [
        make_position(
            1,
            symbol,
            (-1) ** (i % 5 == 4) * (3 + i // 8),
            80,
            strategy_name="xyz"[i % 3],
        )
        for i, symbol in enumerate(SYMBOLS)
    ]
    lots += [
        make_position(1, "S50", 60, 80),
        make_position(1, "UNPRICED", 10, 80),
        make_position(2, "FLAT", 10, 80, capital=None),
    ]
    lots += [
        make_position(3, "S01", 10, 20),
        make_position(4, "S01", None, capital=None),
        make_position(5, "BANNED"),
    ]
    listings_df = landing.add(
        "listings",
        [make_listing(symbol, sector=f"sector {symbol[1]}") for symbol in SYMBOLS[:70]],
    )
    limits = [
        limit(1, "SYMBOL", 5),
        limit(2, "SYMBOL", None, 4_000, symbol="S50"),
        limit(3, "SECTOR", 20),
        limit(4, "PORTFOLIO", 90),
        limit(5, "PORTFOLIO", 1, is_active=False),
        limit(6, "SYMBOL", 0, symbol="BANNED"),
        limit(7, "PORTFOLIO", 20, strategy_name="x"),
        limit(8, "SYMBOL", 1, strategy_name="y"),
        limit(9, "SECTOR", 6, strategy_name="z"),
    ]

    plans = (
        rebalancing.compute_mean_variance_weights(
            landing.add("portfolio_positions", lots),
            prices,
            listings_df,
            landing.add("position_limits", limits),
        )
        .orderBy("portfolio_id")
        .toPandas()
    )

    plan = plans[plans.portfolio_id == 1]
    unoptimised = plans[plans.portfolio_id > 1]
    symbol_exposure = plan.groupby("symbol").exposure.sum()
    get_strategy_lots = plan.groupby("strategy_name").get_group
    assert (
        len(plans) == len(lots)
        and (np.sign(plan.weight) == np.sign(plan.current_weight)).all()
    )
    assert symbol_exposure.max() <= 0.05 and symbol_exposure["S50"] <= 0.04
    assert (
        plan.groupby("sector").exposure.sum().max() <= 0.2
        and plan.exposure.sum() <= 0.9
    )
    assert (
        get_strategy_lots("x").exposure.sum()
        <= 0.2
        < get_strategy_lots("x").current_exposure.sum()
    )
    assert (
        get_strategy_lots("y").exposure.max() == pytest.approx(0.01, abs=1e-5)
        and get_strategy_lots("y").exposure.max() <= 0.01
    )
    assert get_strategy_lots("z").groupby("sector").exposure.sum().max() <= 0.06
    assert (
        0
        < plan.forced_turnover.iat[0]
        < (plan.weight - plan.current_weight).abs().sum()
        <= 0.25
    )
    assert (plan.volatility <= plan.trimmed_volatility).all()
    assert (plan.expected_return > plan.trimmed_return).all()
    assert (
        list(unoptimised.weight)
        == list(unoptimised.trimmed_weight)
        == pytest.approx([0.05, 0.01, 0, 0])
    )
    assert list(unoptimised.over_turnover_limit) == [True, False, False, False]


def make_large_allocation(num_lots: int) -> allocation.AllocationProblem:
    rng = np.random.default_rng(12)
    returns = (
        rng.normal(0, 0.01, 70) + rng.normal(0.001, 0.01, (num_lots, 70))
    ) * rng.uniform(0.3, 3, (num_lots, 1))
    weights = rng.dirichlet(np.full(num_lots, 3)) * 0.8
    centred = returns - returns.mean(axis=1, keepdims=True)
    groups = np.vstack(
        [np.arange(num_lots) % 4 == np.arange(4)[:, None], np.ones(num_lots)]
    )
    return allocation.AllocationProblem(
        returns.mean(axis=1) * 252,
        centred / np.linalg.norm(weights @ centred),
        weights,
        np.full(num_lots, 0.02),
        np.arange(num_lots) * 31 // 32,
        np.full(num_lots * 31 // 32, 0.025),
        groups,
        groups @ weights + 0.01,
        0.25,
    )


def solve_dense_reference(problem: allocation.AllocationProblem) -> np.ndarray:
    """Solve with the standard log-barrier method on the full covariance matrix, using buys and sells as variables."""
    initial_weights = problem.held
    identity = np.eye(len(problem.held))
    trade_matrix = np.hstack([identity, -identity])
    exposure_matrix = np.vstack(
        [
            identity,
            -identity,
            problem.symbols == np.unique(problem.symbols)[:, None],
            problem.groups,
        ]
    )
    exposure_slack = (
        np.r_[
            problem.caps, 0 * initial_weights, problem.symbol_caps, problem.group_caps
        ]
        - exposure_matrix @ initial_weights
    )
    constraints = np.vstack(
        [exposure_matrix @ trade_matrix, np.ones(2 * len(initial_weights))]
    )
    bounds = np.r_[exposure_slack, problem.max_turnover]
    covariance = problem.loadings @ problem.loadings.T
    trades = np.r_[initial_weights * 0.02, initial_weights * 0.12]
    for barrier_param in np.geomspace(1e3, 1e9, 13):
        decrement = 1.0
        while decrement > 0.1:
            x = initial_weights + trade_matrix @ trades
            variance_slack = 1 - x @ covariance @ x
            normals = np.vstack(
                [
                    constraints / (bounds - constraints @ trades)[:, None],
                    2 * x @ covariance @ trade_matrix / variance_slack,
                ]
            )
            gradient = (
                normals.sum(axis=0)
                - 1 / trades
                - barrier_param * problem.expected @ trade_matrix
            )
            hessian = (
                normals.T @ normals
                + np.diag(trades**-2)
                + np.kron([[2, -2], [-2, 2]], covariance / variance_slack)
            )
            step = np.linalg.solve(hessian, gradient)
            decrement = np.sqrt(step @ gradient)
            step_size = 1 / max(1, 1.2 * np.r_[step / trades, -normals @ step].max())
            while (
                1
                - (x_next := x - step_size * trade_matrix @ step) @ covariance @ x_next
                < variance_slack / 2
            ):
                step_size /= 2
            trades -= step_size * step
    return initial_weights + trade_matrix @ trades


def test_portfolio_with_over_300_symbols_matches_dense_reference():
    problem = make_large_allocation(320)
    weights = problem.best(problem.held)
    reference_weights = solve_dense_reference(problem)
    assert weights @ problem.expected == pytest.approx(
        reference_weights @ problem.expected, abs=3e-6
    )
    assert weights @ problem.expected > problem.held @ problem.expected + 0.05
    assert (
        np.abs(weights - reference_weights).max() < 1e-3
        and np.linalg.norm(weights @ problem.loadings) <= 1
    )


def test_optimiser_raises_when_max_steps_exceeded(monkeypatch):
    monkeypatch.setattr(allocation, "MAX_STEPS", 3)
    with pytest.raises(ArithmeticError):
        make_large_allocation(320).best(make_large_allocation(320).held)


def test_mean_variance_improves_sample_portfolios_without_limit_breaches(
    spark, data_dir
):
    result_df = portfolios.mean_variance_portfolios(spark, data_dir).cache()
    plans = result_df.toPandas()
    actual_turnover = (
        (plans.weight - plans.current_weight)
        .abs()
        .groupby(plans.portfolio_id)
        .transform("sum")
    )
    assert (
        plans.drop(columns="strategy_name").notna().all().all()
        and (actual_turnover <= plans.turnover + 1e-12).all()
    )
    assert ((plans.turnover > 0.25) == plans.over_turnover_limit).all()
    assert (plans.weight == plans.trimmed_weight)[plans.over_turnover_limit].all()
    assert (plans.expected_return >= plans.trimmed_return).all()
    assert (plans.volatility <= plans.trimmed_volatility).all()

    positions_df = load(spark, data_dir, "portfolio_positions")
    limits_df = load(spark, data_dir, "position_limits")
    capital_df = (
        risk.get_latest_lots(positions_df)
        .groupBy("portfolio_id")
        .agg({"capital": "max"})
        .toDF("portfolio_id", "capital")
    )
    rebalanced_df = result_df.join(capital_df, "portfolio_id").selectExpr(
        "portfolio_id",
        "as_of AS position_date",
        "symbol",
        "strategy_name",
        "capital",
        "0D AS daily_pnl",
        "1 AS quantity",
        "exposure * capital * (1 - 1e-12) AS market_price",
    )
    assert risk.limit_breaches(
        rebalanced_df, limits_df, load(spark, data_dir, "listings")
    ).isEmpty()


def test_limits_match_by_wildcard_and_allow_exposure_equal_to_limit(landing):
    lots = [
        make_position(1, "AAA", 1),
        make_position(1, "BBB", -1),
        make_position(1, "BBB", 1, strategy_name="x"),
        make_position(1, "CCC", None),
    ]
    limits = [
        limit(1, "SYMBOL", 0.1),
        limit(2, "SECTOR", None, 99, strategy_name="x"),
        limit(3, "PORTFOLIO", 50, 150, symbol="BBB"),
        limit(4, "PORTFOLIO", 0.01, is_active=None),
    ]
    tables = {"portfolio_positions": lots, "position_limits": limits, "listings": []}

    breaches_df = risk.limit_breaches(
        *(landing.add(name, rows) for name, rows in tables.items())
    )

    assert values(breaches_df, "limit_id", "scope", "breach_magnitude") == [
        (1, "BBB", 100),
        (2, "Other", 1),
        (3, "PORTFOLIO", 50),
    ]


def test_limit_breaches_are_ingested_as_valid_risk_events(spark, data_dir, tmp_path):
    events_df = portfolios.limit_risk_events(spark, data_dir)
    report = ingest_risk_events(
        events_df, str(tmp_path / "table"), str(tmp_path / "rejects"), RUN_TIME
    )
    assert (
        report.rejected == 0
        and report.accepted == events_df.select("event_id").distinct().count() > 0
    )


def test_tail_risk_handles_portfolios_without_returns_or_scenarios(landing, prices):
    lots = [
        make_position(1, "S01"),
        make_position(1, "S01"),
        make_position(1, "S02", -70),
        make_position(1, "S03", None),
        make_position(1, "S04", number=1),
        make_position(2, "UNPRICED"),
        make_position(3, "S01", number=-1),
        make_position(4, "S01", number=0),
        make_position(5, "S01", number=20),
    ]
    tail_risk_df = risk.compute_tail_risk(
        landing.add("portfolio_positions", lots), prices
    )
    assert_matches_sql(
        tail_risk_df, load_duckdb_sql("portfolio_tail_risk"), landing.folder
    )
