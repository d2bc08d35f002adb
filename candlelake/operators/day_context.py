"""Day-level context that a symbol's silver rows depend on in addition to their source points.

The context holds the previous close, the adjustment factors for later dividends, and the day's trade activity. It is
computed once per symbol and day and stored with the daily bars. Rows are stale if and only if the context they were
written with differs from the expected one, and they can be restated without rereading their source points.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, lit, make_date, struct

from candlelake import schemas
from candlelake.operators import resampling, silver
from candlelake.operators.dividends import with_dividend_factors
from candlelake.operators.silver import CompanyReferenceData
from candlelake.workspace import broadcast_if_small

SYMBOL_DAY_KEYS = ["symbol", "year", "month", "day"]


def aggregate_daily_bars(silver_df: DataFrame) -> DataFrame:
    """Aggregate silver rows into daily bars with a null `context`. The input must cover complete days per symbol."""
    null_context = lit(None).cast(schemas.DAY_CONTEXT)
    return (
        resampling.daily_bars(silver_df)
        .withColumn("context", null_context)
        .select(*schemas.DAILY_BARS.names)
    )


def with_expected_context(
    daily_bars: DataFrame, reference_data: CompanyReferenceData, name: str = "context"
) -> DataFrame:
    """Add the context that a backfill would produce. `daily_bars` must contain each symbol's full history.

    If `reference_data` has no dividends or no shares, the corresponding fields keep their existing `context` values.
    """
    field_exprs = {field: f"context.{field}" for field in schemas.DAY_CONTEXT.names}
    field_exprs |= {
        "first_timestamp": "first_timestamp",
        "previous_close": "previous_close",
    }
    enriched = daily_bars.withColumn("trade_date", make_date("year", "month", "day"))
    if reference_data.enrich:
        field_exprs |= {
            "trades_count": "int(tick_count)",
            "avg_trade_size": "volume / tick_count",
        }
    if reference_data.shares is not None:
        enriched = enriched.join(
            reference_data.shares.select("symbol", "shares"), "symbol", "left"
        )
        field_exprs["turnover_ratio"] = "volume / shares"
    if reference_data.dividends is not None:
        enriched = with_dividend_factors(enriched, reference_data.dividends)
        field_exprs |= {
            "price_factor": "price_factor",
            "volume_factor": "volume_factor",
        }
    previous_close = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    context = struct(*(expr(sql).alias(field) for field, sql in field_exprs.items()))
    other_columns = (column for column in daily_bars.columns if column != name)
    return enriched.withColumn("previous_close", previous_close).select(
        *other_columns, context.alias(name)
    )


def restated_column_exprs() -> dict[str, str]:
    """Return SQL restating each silver column from `context`. It reads only unadjusted values, so it is idempotent."""
    opening_change_exprs = silver.price_change_exprs("context.previous_close")
    adjusted_to_raw = {
        f"adj_{name.removesuffix('_price')}": name for name in schemas.PRICES
    }
    overrides = {
        **{
            name: f"if(timestamp = context.first_timestamp, {sql}, {name})"
            for name, sql in opening_change_exprs.items()
        },
        **{
            name: f"{price} * coalesce(context.price_factor, 1)"
            for name, price in adjusted_to_raw.items()
        },
        # The inner round prevents floating-point error from rounding an exact .5 down.
        "adj_volume": "if(context.volume_factor != 1, bigint(round(round(volume * context.volume_factor, 6))), volume)",
        **{
            name: f"context.{name}"
            for name in ("trades_count", "avg_trade_size", "turnover_ratio")
        },
    }
    return {name: overrides.get(name, name) for name in schemas.SILVER.names}


def restated(silver_df: DataFrame) -> DataFrame:
    """Restate silver rows using their `context` column."""
    return silver_df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in restated_column_exprs().items())
    )


def enrich(silver_df: DataFrame, reference_data: CompanyReferenceData) -> DataFrame:
    """Populate adjusted prices and trade activity. `silver_df` must contain each symbol's full history.

    The input is scanned twice, so pass it directly from storage or from `silver.points_to_silver`.
    """
    contexts = with_expected_context(
        aggregate_daily_bars(silver_df), reference_data
    ).select(*SYMBOL_DAY_KEYS, "context")
    return restated(silver_df.join(broadcast_if_small(contexts), SYMBOL_DAY_KEYS))
