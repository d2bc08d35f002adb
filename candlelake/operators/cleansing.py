"""Filter, deduplicate, repair and score raw data points and bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from candlelake import schemas
from candlelake.functions import prices
from candlelake.operators.ordering import latest_per_key


def filter_usable_points(points: DataFrame) -> DataFrame:
    """Keep points that are flagged valid and have a symbol, a timestamp and a positive close."""
    return points.filter(
        "is_valid AND symbol IS NOT NULL AND data_timestamp IS NOT NULL AND close_price > 0"
    )


def get_recency_columns(points: DataFrame) -> list[str]:
    """Return the columns that order landed or bronze records by recency."""
    return [
        "ingestion_timestamp",
        "sequence_id" if "sequence_id" in points.columns else "point_id",
    ]


def clean_points(points: DataFrame) -> DataFrame:
    """Deduplicate landed or bronze points to the latest usable row per symbol and timestamp, then repair and score."""
    # Put the timestamp first so most sort comparisons resolve on the leading key.
    latest = latest_per_key(
        filter_usable_points(points),
        ["data_timestamp", "symbol"],
        get_recency_columns(points),
    )
    return with_row_scores(repair_prices(latest), col("source"))


def clean_bars(daily_prices: DataFrame) -> DataFrame:
    """Keep daily bars with a positive close, cast their prices to double, then repair and score them."""
    double_casts = {
        name: expr(f"double({name})") for name in (*schemas.PRICES, "value")
    }
    bars = daily_prices.filter("close_price > 0").withColumns(double_casts)
    return with_row_scores(repair_prices(bars), col("data_source"))


def repair_prices(df: DataFrame) -> DataFrame:
    """Fill missing or non-positive prices from the close and widen the high-low range to include the close.

    An open outside the range is left unchanged and lowers the accuracy score. Null or negative volumes become 0.
    """
    repairs = {
        "open_price": "if(open_price > 0, open_price, close_price)",
        "high_price": "greatest(high_price, close_price)",
        "low_price": "if(low_price > 0, least(low_price, close_price), close_price)",
        "volume": "greatest(volume, 0)",
    }
    return df.withColumns({name: expr(sql) for name, sql in repairs.items()})


def with_row_scores(df: DataFrame, source: Column) -> DataFrame:
    """Score each row from 0 to 1 for completeness, accuracy and `source` reliability."""
    optional_columns = ("open_price", "high_price", "low_price", "volume")
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in optional_columns)
    return df.withColumns(
        {
            "data_completeness_score": expr(
                f"({non_null_count}) / {len(optional_columns)}"
            ),
            "data_accuracy_score": when(~prices.is_ohlc_range_invalid(), 1.0).otherwise(
                0.5
            ),
            "source_reliability_score": prices.source_reliability(source),
        }
    )


def row_quality_score() -> Column:
    """Combine a row's individual scores into an overall quality score."""
    return prices.overall_quality_score(*map(col, schemas.ROW_SCORES))
