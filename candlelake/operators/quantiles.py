"""Exact quantiles for groups too large to fit in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from candlelake.workspace import broadcast_if_small, materialize


def compute_exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group with the extra aggregates in `also` and the named, linearly interpolated quantiles.

    Spark's `percentile` holds all of a group's values in one task. Instead, an approximate quantile sketch first
    bounds each quantile, with a relative rank error on the order of 1 / `accuracy`. Only the distinct values
    within the bounds are sorted; those on either side are reduced to a count and the value nearest the bound.
    """
    margin = 2 / accuracy
    bound_quantiles = [
        min(max(q + sign * margin, 0.0), 1.0)
        for q in quantiles.values()
        for sign in (-1, 1)
    ]
    # Wrap the keys in a struct to make the joins null-safe.
    keyed = df.withColumn("_group", struct(*by))
    groups = materialize(
        keyed.groupBy("_group").agg(
            percentile_approx(column, bound_quantiles, accuracy).alias("_fences"), *also
        )
    )

    values = keyed.filter(col(column).isNotNull()).select(
        "_group", col(column).alias("value")
    )
    with_bounds = values.join(
        broadcast_if_small(groups.select("_group", "_fences")), "_group"
    ).select(
        "*", posexplode(lit([float(q) for q in quantiles.values()])).alias("slot", "q")
    )
    side_sql = "CASE WHEN value < _fences[2 * slot] THEN -1 WHEN value > _fences[2 * slot + 1] THEN 1 ELSE 0 END"
    histogram = (
        with_bounds.withColumn("side", expr(side_sql))
        .groupBy(
            "_group",
            "slot",
            "q",
            "side",
            expr("if(side = 0, value, null) AS inner_value"),
        )
        .agg(
            count("*").alias("size"),
            expr("if(side < 0, max(value), min(value)) AS value"),
        )
    )

    quantile_window = Window.partitionBy("_group", "slot")
    ranked = histogram.withColumns(
        {
            "reach": F.sum("size").over(quantile_window.orderBy("value")),
            "target": col("q") * (F.sum("size").over(quantile_window) - 1),
        }
    )
    interpolated = ranked.groupBy("_group").agg(
        *(
            expr(_interpolation_sql(quantile_idx)).alias(name)
            for quantile_idx, name in enumerate(quantiles)
        )
    )
    return (
        groups.join(interpolated, "_group", "left")
        .select("_group.*", "*")
        .drop("_group", "_fences")
    )


def _interpolation_sql(quantile_idx: int) -> str:
    lower, upper = (
        f"min(if(slot = {quantile_idx} AND reach > {round_fn}(target), value, null))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max(if(slot = {quantile_idx}, target % 1, null))"
