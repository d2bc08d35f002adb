"""Risk analysis jobs that persist their supporting tables to an output folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlelake.operators import factors, risk, stress
from candlelake.operators.cross_section import compute_daily_returns
from candlelake.operators.silver import get_index_members
from candlelake.sources.revisions import overwrite_and_reload
from candlelake.workspace import materialize


def run_factor_model(
    bars: DataFrame, listings: DataFrame, shares: DataFrame | None, folder: str
) -> DataFrame:
    """Write the `exposures` and `factor_returns` tables, and return the exposures with their specific returns."""
    exposures = overwrite_and_reload(
        factors.fit_factor_model(bars, listings, shares), f"{folder}/exposures"
    )
    overwrite_and_reload(factors.factor_returns(exposures), f"{folder}/factor_returns")
    return exposures


def run_stress_test(
    positions: DataFrame,
    bars: DataFrame,
    listings: DataFrame,
    limits: DataFrame,
    folder: str,
    horizons: Sequence[int] = stress.HORIZONS,
) -> DataFrame:
    """Write per-symbol shocks to `scenarios` and breaches to `broken_limits`, and return results per portfolio."""
    returns = materialize(compute_daily_returns(bars))
    scenarios = materialize(
        stress.find_worst_periods(returns, get_index_members(listings), horizons)
    )
    shocks = overwrite_and_reload(
        stress.compute_symbol_shocks(returns, scenarios), f"{folder}/scenarios"
    )
    shocked_lots = stress.apply_shocks(
        risk.get_latest_lots(positions), scenarios, shocks
    )
    breaches = overwrite_and_reload(
        stress.find_loss_limit_breaches(shocked_lots, limits, listings),
        f"{folder}/broken_limits",
    )
    return stress.summarise_stress_results(shocked_lots, breaches)
