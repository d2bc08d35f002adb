"""Point-in-time sums across symbols that tick asynchronously.

Each row produces a delta that adds its value to the group sum and subtracts its symbol's previous value. The sum at
any time is the running total of these deltas. It is computed per time bucket, with bucket totals carried forward,
so a large group or high-volume symbol is never processed by a single task, and no self-join with peers is needed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, struct, when, zeroifnull

from candlelake.functions import times
from candlelake.operators.tick_series import TickSeries
from candlelake.workspace import broadcast_if_small, write_and_reload

_SUM_COLUMNS = ("total", "symbols")


def sum_latest_values(
    df: DataFrame,
    series: TickSeries,
    group_col: str,
    value: Column,
    bucket_size: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """For each symbol and time, return the sum (`total`) and count (`symbols`) of the latest values in its group.

    Assumes at most one row per symbol and time. A symbol contributes to the group of its latest row at or before
    that time, unless that row's value is null or not finite. The total is null if no symbols contribute.
    """
    state = struct(
        struct(col(group_col).alias("name")).alias("peers"),
        when(F.abs(value) < float("inf"), value.cast("double")).alias("value"),
    )
    transitions_df = series.with_previous(
        df.select("symbol", series.time, state.alias("now")), "before", col("now")
    )
    deltas_df = write_and_reload(
        _compute_group_deltas(transitions_df, series.time), "changes"
    )
    deltas_df = deltas_df.withColumn(
        "slice", times.floor_time(series.time, bucket_size)
    )

    # The time range bounds the number of buckets per group, so their totals fit in one task.
    prior_buckets = (
        Window.partitionBy("peers")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals_df = deltas_df.groupBy("peers", "slice").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    prior_totals = struct(
        *(
            zeroifnull(F.sum(name).over(prior_buckets)).alias(name)
            for name in _SUM_COLUMNS
        )
    ).alias("carried")
    running_window = Window.partitionBy("peers", "slice").orderBy(series.time)
    return (
        deltas_df.withColumns(
            {name: F.sum(name).over(running_window) for name in _SUM_COLUMNS}
        )
        .filter("is_own")
        .join(
            broadcast_if_small(bucket_totals_df.select("peers", "slice", prior_totals)),
            ["peers", "slice"],
        )
        .withColumns({name: col(name) + col("carried")[name] for name in _SUM_COLUMNS})
        .select(
            "symbol",
            series.time,
            expr("if(symbols > 0, total, null) AS total"),
            "symbols",
        )
    )


def _compute_group_deltas(transitions_df: DataFrame, time_col: str) -> DataFrame:
    """Compute each row's sum and count deltas for its group, and for the previous group if the symbol just moved."""
    own_group_flags = expr(
        "if(before.peers != now.peers, array(true, false), array(true))"
    )
    exploded_df = transitions_df.withColumn(
        "is_own", explode(own_group_flags)
    ).withColumns(
        {
            "peers": expr("if(is_own, now.peers, before.peers)"),
            "put_in": expr("if(is_own, now.value, null)"),
            "taken_out": expr(
                "if(NOT is_own OR before.peers = now.peers, before.value, null)"
            ),
        }
    )
    return exploded_df.selectExpr(
        "symbol",
        time_col,
        "peers",
        "is_own",
        "zeroifnull(put_in) - zeroifnull(taken_out) AS total",
        "int(put_in IS NOT NULL) - int(taken_out IS NOT NULL) AS symbols",
    )
