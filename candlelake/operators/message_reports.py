"""Reports on the stored message log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    row_number,
)

from candlelake.functions.times import floor_time, to_micros
from candlelake.operators.messages import ARRIVAL_ORDER
from candlelake.workspace import broadcast_if_small, materialize


def late_ticks(
    ticks_df: DataFrame,
    allowed_lateness: timedelta = timedelta(minutes=2),
    trigger_interval: timedelta = timedelta(seconds=10),
    bar_length: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return ticks that arrived after a streaming query would have finalized their bar.

    Ticks are grouped into micro-batches by arrival time. A batch's watermark is the maximum event time of all
    earlier batches minus `allowed_lateness`.
    """
    output_cols = ["kafka_partition", "kafka_offset", "symbol", "event_time", "volume"]
    parsed_df = materialize(ticks_df.select(*output_cols, "kafka_timestamp"))
    batched_df = parsed_df.withColumn(
        "batch", floor_time("kafka_timestamp", trigger_interval)
    )

    # There is one watermark per trigger interval, regardless of message volume. The window is partitioned by day,
    # so only the daily maxima are shuffled to a single task.
    def get_prior_max(window: WindowSpec) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    batch_max_df = batched_df.groupBy("batch", expr("date(batch) AS day")).agg(
        F.max("event_time").alias("newest")
    )
    daily_max_df = batch_max_df.groupBy("day").agg(F.max("newest").alias("newest"))
    prior_max_df = daily_max_df.select(
        "day", get_prior_max(Window.orderBy("day")).alias("carried")
    )
    max_event_time = greatest(
        "carried", get_prior_max(Window.partitionBy("day").orderBy("batch"))
    )
    watermarks_df = batch_max_df.join(prior_max_df, "day").select(
        "batch", (max_event_time - lit(allowed_lateness)).alias("watermark")
    )
    bar_end = floor_time("event_time", bar_length) + lit(bar_length)
    late_df = batched_df.join(broadcast_if_small(watermarks_df), "batch").filter(
        bar_end <= col("watermark")
    )
    delay = (to_micros("kafka_timestamp") - to_micros("event_time")) / 1e6
    return late_df.select(*output_cols, "watermark", delay.alias("delay_seconds"))


def get_latest_messages(df: DataFrame, limit: int, *columns: str) -> DataFrame:
    """Return `columns` for the last `limit` messages to arrive, numbered oldest first in `place`, starting at 1."""
    latest_df = (
        df.select(*ARRIVAL_ORDER, *columns)
        .orderBy(*map(desc, ARRIVAL_ORDER))
        .limit(limit)
    )
    return latest_df.select(
        row_number().over(Window.orderBy(*ARRIVAL_ORDER)).alias("place"), *columns
    )


def compute_success_rates(routed_df: DataFrame) -> DataFrame:
    """Compute processed and failed counts and the success rate per `route`, plus an overall row labelled `all`."""
    counts_df = routed_df.groupBy("route").agg(
        count_if("is_sound").alias("processed"), count("*").alias("total")
    )
    overall_df = counts_df.selectExpr(
        "'all'", "coalesce(sum(processed), 0)", "coalesce(sum(total), 0)"
    )
    return counts_df.union(overall_df).selectExpr(
        "route",
        "processed",
        "total - processed AS failed",
        "total",
        "coalesce(try_divide(processed, total), 0) AS success_rate",
    )
