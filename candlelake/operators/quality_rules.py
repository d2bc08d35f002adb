"""Data quality rules for the bronze, silver and gold layers, for use with `quality.evaluate_rules`.

The INFO rules check derived values and consistency with other data. By default they count violations but
always pass; with `strict` they fail like any other rule.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlelake import market
from candlelake.functions import times
from candlelake.operators.quality import Rule
from candlelake.schemas import PRICES

MAX_AGE_MINUTES = 30
MAX_NULL_PERCENT = 5

_PRICE_COLUMNS = (*PRICES, "bid_price", "ask_price")
_VOLUME_COLUMNS = ("volume", "bid_volume", "ask_volume")
_INVALID_SYMBOL_CONDITION = (
    f"symbol IS NULL OR NOT symbol RLIKE r'{market.SYMBOL_PATTERN}'"
)
_SYMBOL_FORMAT_RULE = Rule(
    "symbol_format", "format", "ERROR", _INVALID_SYMBOL_CONDITION, ("symbol",)
)
# Floating-point tolerance for comparing derived doubles with an exact bound.
_EPSILON = "1e-6"


def bronze_rules(strict: bool = False) -> list[Rule]:
    """Return the rules for raw ticks.

    Two rules depend on optional columns and pass without them: freshness is measured against `checked_at`,
    and price limits read `breaks_price_band`, added by `surveillance.with_price_band`.
    """
    timestamp_columns = ("ingestion_timestamp", "data_timestamp", "timestamp")
    is_stale = f"coalesce({', '.join(timestamp_columns)}) + INTERVAL {MAX_AGE_MINUTES} MINUTES < checked_at"
    return [
        _SYMBOL_FORMAT_RULE,
        *_bar_rules(),
        *_presence_rules(
            required=("source", "symbol", "close_price", "data_timestamp"),
            expected=("open_price", "high_price", "low_price", "volume"),
        ),
        Rule(
            "data_freshness",
            "timeliness",
            "WARNING",
            is_stale,
            (*timestamp_columns, "checked_at"),
        ),
        Rule(
            "trading_hours",
            "business",
            "WARNING",
            _outside_sessions_sql("data_timestamp"),
            timestamp_columns,
        ),
        _advisory_rule(
            "price_limits", "breaks_price_band IS TRUE", ("breaks_price_band",), strict
        ),
    ]


def silver_rules(strict: bool = False) -> list[Rule]:
    """Return the rules for cleaned prices. Cross-vendor consistency uses `source_consensus`, if present."""
    unknown_exchange = f"exchange != '' AND exchange NOT IN {market.EXCHANGES}"
    vwap_out_of_range = (
        f"vwap < low_price - {_EPSILON} OR vwap > high_price + {_EPSILON}"
    )
    return [
        _SYMBOL_FORMAT_RULE,
        *_bar_rules(),
        *_presence_rules(
            required=("symbol", "timestamp", "close_price", "volume"),
            expected=("open_price", "high_price", "low_price", "vwap"),
        ),
        Rule(
            "exchange_validation",
            "business",
            "WARNING",
            unknown_exchange,
            ("exchange",),
        ),
        _advisory_rule("calculated_fields", vwap_out_of_range, ("vwap",), strict),
        _advisory_rule(
            "data_consistency", "source_consensus < 1", ("source_consensus",), strict
        ),
    ]


def gold_rules(strict: bool = False) -> list[Rule]:
    """Return the rules for analytics rows."""
    oscillators = ("rsi_14", "stoch_k", "stoch_d", "money_flow_index")
    returns = tuple(f"returns_{n}d" for n in (1, 5, 21, 63, 252))
    volatilities = tuple(f"volatility_{n}d" for n in (10, 30, 60))
    invalid_risk = (
        _any_column_sql(volatilities, "< 0")
        + " OR max_drawdown_60d NOT BETWEEN -1 AND 0"
    )
    related_indicators = (
        "bb_lower",
        "bb_middle",
        "bb_upper",
        "macd",
        "macd_signal",
        "macd_histogram",
    )
    is_inconsistent = f"bb_lower > bb_middle OR bb_middle > bb_upper OR abs(macd - macd_signal - macd_histogram) > {_EPSILON}"
    return [
        _SYMBOL_FORMAT_RULE,
        *_presence_rules(
            required=("symbol", "date", "close", "volume"),
            expected=("returns_1d", "sma_20", "rsi_14", "volatility_30d"),
        ),
        _advisory_rule(
            "technical_indicators",
            _any_column_sql(oscillators, "NOT BETWEEN 0 AND 100"),
            oscillators,
            strict,
        ),
        _advisory_rule(
            "return_calculations", _any_column_sql(returns, "<= -1"), returns, strict
        ),
        _advisory_rule(
            "risk_metrics", invalid_risk, (*volatilities, "max_drawdown_60d"), strict
        ),
        _advisory_rule(
            "analytics_consistency", is_inconsistent, related_indicators, strict
        ),
    ]


def invalid_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct symbols that violate the format rule."""
    return df.select("symbol").distinct().filter(_INVALID_SYMBOL_CONDITION)


def _bar_rules() -> list[Rule]:
    has_all_prices = " AND ".join(f"{name} IS NOT NULL" for name in PRICES)
    invalid_ohlc = "least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price"
    return [
        *(
            Rule(f"{name}_positive", "range", "ERROR", f"{name} < 0", (name,))
            for name in _PRICE_COLUMNS
        ),
        # Prices are quoted in whole Vietnamese dong (VND).
        *(
            Rule(
                f"{name}_precision",
                "format",
                "WARNING",
                f"{name} != rint({name})",
                (name,),
                quiet=True,
            )
            for name in _PRICE_COLUMNS
        ),
        *(
            Rule(f"{name}_non_negative", "range", "ERROR", f"{name} < 0", (name,))
            for name in _VOLUME_COLUMNS
        ),
        Rule(
            "ohlc_consistency",
            "consistency",
            "ERROR",
            f"{has_all_prices} AND ({invalid_ohlc})",
            PRICES,
        ),
    ]


def _presence_rules(required: Sequence[str], expected: Sequence[str]) -> list[Rule]:
    def build_null_rule(name: str, suffix: str, level: str, **options) -> Rule:
        return Rule(
            f"{name}_{suffix}",
            "completeness",
            level,
            f"{name} IS NULL",
            (name,),
            **options,
        )

    return [
        *(build_null_rule(name, "required", "ERROR") for name in required),
        *(
            build_null_rule(
                name,
                "completeness",
                "WARNING",
                tolerance_percent=MAX_NULL_PERCENT,
                quiet=True,
            )
            for name in expected
        ),
    ]


def _advisory_rule(
    name: str, violation_sql: str, columns: tuple[str, ...], strict: bool
) -> Rule:
    return Rule(
        name,
        "consistency",
        "INFO",
        violation_sql,
        columns,
        tolerance_percent=0 if strict else 100,
    )


def _any_column_sql(columns: Sequence[str], predicate: str) -> str:
    return " OR ".join(f"{name} {predicate}" for name in columns)


def _outside_sessions_sql(column: str) -> str:
    sessions = (market.MORNING_SESSION, market.AFTERNOON_SESSION)
    return f"NOT ({' OR '.join(times.in_session_sql(column, session) for session in sessions)})"
