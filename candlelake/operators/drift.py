"""Model features from daily bars, and month-over-month feature drift detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    spark_partition_id,
    trunc,
    try_divide,
)

from candlelake.functions import indicators, performance
from candlelake.functions.rolling import with_steps
from candlelake.workspace import broadcast_if_small, materialize

FEATURES = ("returns_1d", "volatility_30d", "rsi_14", "bb_position", "volume_ratio")
MAX_KS_STATISTIC = 0.1

_FEATURE_MONTH_KEYS = ["feature_name", "feature_month"]


def build_feature_table(bars: DataFrame) -> DataFrame:
    """Compute the `FEATURES` for every bar from its symbol's full history."""
    formulas = (
        performance.volatility(periods=[30]),
        indicators.rsi(),
        indicators.bollinger_bands(),
        indicators.relative_volume(),
    )
    return with_steps(bars, *formulas).select("symbol", "trade_date", *FEATURES)


def detect_monthly_drift(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute summary statistics per feature and month, and flag those that `drifted` from the previous month.

    `ks_statistic` is the exact two-sample Kolmogorov-Smirnov statistic on values rounded to six decimal places.
    """
    values = features.select(
        trunc("trade_date", "month").alias("feature_month"), *feature_names
    )
    values = values.unpivot(
        "feature_month", list(feature_names), "feature_name", "value"
    )
    summary = values.groupBy(*_FEATURE_MONTH_KEYS).agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    summary_with_ks = summary.join(
        _compute_ks_statistics(values.dropna(subset="value")),
        _FEATURE_MONTH_KEYS,
        "left",
    )
    return summary_with_ks.withColumn(
        "drifted", expr(f"(ks_statistic > {MAX_KS_STATISTIC} + 1e-9) IS TRUE")
    )


def _compute_ks_statistics(values: DataFrame) -> DataFrame:
    """Compute KS statistics using range partitions and count offsets, since a month is too large for a single task."""
    sample_lags = {"now": 0, "before": 1}
    samples = values.selectExpr("*", "explode(array(0, 1)) AS age").withColumns(
        {
            "feature_month": add_months("feature_month", "age"),
            "value": F.round("value", 6),
        }
    )
    counts = samples.groupBy(*_FEATURE_MONTH_KEYS, "value").agg(
        *(
            count_if(col("age") == lag).alias(sample)
            for sample, lag in sample_lags.items()
        )
    )
    partitioned = materialize(
        counts.repartitionByRange(*_FEATURE_MONTH_KEYS, "value").withColumn(
            "range", spark_partition_id()
        )
    )

    month_window = Window.partitionBy(*_FEATURE_MONTH_KEYS)
    partition_totals = partitioned.groupBy(*_FEATURE_MONTH_KEYS, "range").agg(
        *(F.sum(sample).alias(sample) for sample in sample_lags)
    )
    offsets = partition_totals.select(
        *_FEATURE_MONTH_KEYS,
        "range",
        *(
            (F.sum(sample).over(month_window.orderBy("range")) - col(sample)).alias(
                f"lower_{sample}"
            )
            for sample in sample_lags
        ),
        *(
            F.sum(sample).over(month_window).alias(f"all_{sample}")
            for sample in sample_lags
        ),
    )
    cumulative_window = (
        Window.partitionBy(*_FEATURE_MONTH_KEYS, "range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    current_cdf, previous_cdf = (
        try_divide(
            col(f"lower_{sample}") + F.sum(sample).over(cumulative_window),
            f"all_{sample}",
        )
        for sample in sample_lags
    )
    cdf_diffs = partitioned.join(
        broadcast_if_small(offsets), [*_FEATURE_MONTH_KEYS, "range"]
    ).select(*_FEATURE_MONTH_KEYS, F.abs(current_cdf - previous_cdf).alias("gap"))
    return cdf_diffs.groupBy(*_FEATURE_MONTH_KEYS).agg(
        F.max("gap").alias("ks_statistic")
    )
