"""Lossless live bars: each bar is emitted once, when the watermark reaches its end, and late ticks are retained.

Spark's windowed aggregation silently drops late rows, so open bars are held in keyed state with event-time timeouts
instead. State is keyed by slot, a salted hash bucket: each slot holds partial bars for many symbols, and each symbol's
ticks are spread across several slots. All slots share one watermark and close a window in the same batch, where the
sink merges the partial bars. This avoids skew from hot symbols and calls Python once per slot rather than once per bar.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    struct,
    timestamp_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from candlelake import market, schemas
from candlelake.functions import times
from candlelake.operators import messages as topics
from candlelake.streaming import aggregates, sinks
from candlelake.streaming.runtime import StreamJob, StreamSettings
from candlelake.streaming.tables import StreamTable
from candlelake.streaming.totals import RunningTotals
from candlelake.workspace import materialize, partitions

CLOCK_TOPIC = "market-clock"
SLOTS_PER_SYMBOL = 16

# A tick's market-order sort key. It avoids nulls, which would make pandas cast the integers to lossy doubles.
_ORDER_FIELDS = ("time", "is_numbered", "number", "partition", "offset")
_FIRST, _LAST = (
    [f"{prefix}_{name}" for name in _ORDER_FIELDS] for prefix in ("first", "last")
)
_BAR_KEY = ["length", "symbol", "end"]
_MERGE_AGGREGATIONS = {
    **dict.fromkeys(["open_price", *_FIRST], "first"),
    "high_price": "max",
    "low_price": "min",
    **dict.fromkeys(["volume", "tick_count"], "sum"),
}


@dataclass(frozen=True)
class LiveBars:
    """Handle to the `job` that writes bars for all timeframes and to `late_ticks` (one row per tick and timeframe)."""

    job: StreamJob
    late_ticks: StreamTable
    counted: RunningTotals

    def totals(self) -> Counter:
        """Return exact lifetime counts: `messages` read and `rejected`, and `late` and `published` ticks per timeframe."""
        return self.counted.read()

    def account(self) -> DataFrame:
        """Return each closed window that received ticks, with its bar (if any), `late_ticks` and `late_volume`."""
        join_keys = ["timeframe", "symbol", "window_start"]
        late_totals = (
            self.late_ticks.read()
            .groupBy(*join_keys)
            .agg(F.count("*").alias("late_ticks"), F.sum("volume").alias("late_volume"))
        )
        bars = self.job.table.read().select(
            *join_keys, *schemas.BAR_VALUES, "tick_count"
        )
        return bars.join(late_totals, join_keys, "full").fillna(
            0, ["tick_count", "late_ticks", "late_volume"]
        )


def build_clock_message(spark: SparkSession, event_time: Column) -> DataFrame:
    """Build a heartbeat that advances the watermark like a tick at `event_time`, to flush bars after market close."""
    overrides = {"topic": lit(CLOCK_TOPIC), "kafka_timestamp": event_time}
    fields = schemas.LANDING_SCHEMAS["market_messages"]
    columns = (
        overrides.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in fields
    )
    return spark.range(1, numPartitions=1).select(*columns)


def start_live_bars(
    messages: DataFrame,
    settings: StreamSettings,
    lengths: Sequence[str] = ("1 minute", "5 minutes"),
) -> LiveBars:
    """Start or resume bars for `lengths`. A tick is late if its window ends at or before its batch's watermark."""
    if not settings.lateness:
        raise ValueError("live bars need a lateness limit")
    spark = messages.sparkSession
    durations = spark.sql(
        "SELECT " + ", ".join(f"INTERVAL {length}" for length in lengths)
    ).first()
    timeframes = {
        duration // timedelta(microseconds=1): length
        for duration, length in zip(durations, lengths)
    }
    slot_events = _to_slot_events(messages, settings)
    schema = StructType(
        [field for field in slot_events.schema if field.name not in ("slot", "instant")]
    ).toNullable()
    schema = schema.add("length", "long").add("end", "long")
    events = slot_events.groupBy("slot").applyInPandasWithState(
        _SlotProcessor(tuple(timeframes), to_arrow_schema(schema)).update,
        schema,
        "open_parts binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    events = _to_partial_bars(events, timeframes)

    def merge_partial_bars(df: DataFrame) -> DataFrame:
        keys = ["timeframe", "symbol", "window_start", "date"]
        return aggregates.MergeableAggregate(
            df, keys, aggregates.bar_merge_exprs(), aggregates.bar_metric_exprs()
        ).combine(df)

    def select_late_tick_columns(df: DataFrame) -> DataFrame:
        value_columns = "source", "close_price", "volume", "value"
        return df.select(
            "timeframe",
            "symbol",
            "window_start",
            "first_tick.*",
            *value_columns,
            "date",
        )

    bars_table = sinks.get_stream_table(
        merge_partial_bars(events), "silver/live_bars", settings, "date"
    )
    late_ticks_table = sinks.get_stream_table(
        select_late_tick_columns(events), "silver/late_ticks", settings, "date"
    )
    totals = RunningTotals(spark, settings.path("totals/live_ticks"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be evaluated once and in full, even if its output has already been written.
        materialized_df = materialize(batch_df)
        count_rows = (
            materialized_df.groupBy("kind", "timeframe").sum("tick_count").collect()
        )
        for kind, table, transform in (
            ("published", bars_table, merge_partial_bars),
            ("late", late_ticks_table, select_late_tick_columns),
        ):
            if (
                any(row.kind == kind for row in count_rows)
                and batch_id > table.last_batch()
            ):
                table.append(
                    transform(materialized_df.where(col("kind") == kind)), batch_id
                )
        totals.add(
            batch_id,
            {" ".join(filter(None, labels)): count for *labels, count in count_rows},
        )

    return LiveBars(
        sinks.for_each_batch(
            events, [bars_table, late_ticks_table], settings, write_batch
        ),
        late_ticks_table,
        totals,
    )


def _to_slot_events(messages: DataFrame, settings: StreamSettings) -> DataFrame:
    """Assign each message a `kind` and `slot`, and convert each tick to a single-tick bar."""
    kind_expr = (
        f"CASE WHEN topic = '{CLOCK_TOPIC}' THEN 'clock' "
        f"WHEN {topics.VALID_TICK_CONDITION} AND event_time IS NOT NULL THEN 'tick' ELSE 'rejected' END"
    )
    parsed_df = topics.parse_messages(
        messages, [market.TICK_TOPIC, CLOCK_TOPIC], topics.PRICE_DATA_SCHEMA
    )
    event_time = expr(
        "CASE kind WHEN 'tick' THEN event_time WHEN 'clock' THEN kafka_timestamp END"
    )
    instant = coalesce(times.to_instant(event_time), timestamp_micros(lit(0)))
    timestamped_df = parsed_df.withColumn("kind", expr(kind_expr)).withColumn(
        "instant", instant
    )
    watermarked_df = timestamped_df.withWatermark("instant", settings.lateness)
    sort_key = (
        times.to_micros("event_time"),
        isnotnull("sequence_id").cast("long"),
        *topics.MARKET_ORDER[1:],
    )
    salt = pmod(xxhash64("kafka_partition", "kafka_offset"), lit(SLOTS_PER_SYMBOL))
    num_slots = 2 * (settings.state_partitions or partitions(messages.sparkSession))
    return watermarked_df.select(
        pmod(xxhash64("symbol", salt), lit(num_slots)).alias("slot"),
        # Spark drops rows that are behind the watermark. Nulling the column keeps them, and timeouts still fire.
        lit(None)
        .cast("timestamp")
        .alias("instant", metadata=watermarked_df.schema["instant"].metadata),
        "kind",
        "symbol",
        "source",
        *(col("data.close_price").alias(name) for name in schemas.PRICES),
        zeroifnull("data.volume").alias("volume"),
        "data.value",
        lit(1).cast("long").alias("tick_count"),
        *(
            zeroifnull(value).alias(name)
            for name, value in zip(_FIRST + _LAST, sort_key * 2)
        ),
    )


def _to_partial_bars(events: DataFrame, timeframes: dict[int, str]) -> DataFrame:
    """Convert the slot processor's output to the columns that `bar_merge_exprs` expects."""

    def build_sort_key(prefix: str) -> Column:
        sequence_id = when(col(f"{prefix}_is_numbered") == 1, col(f"{prefix}_number"))
        values = (
            times.from_micros(col(f"{prefix}_time")),
            sequence_id,
            col(f"{prefix}_partition"),
            col(f"{prefix}_offset"),
        )
        return struct(
            *(value.alias(name) for name, value in zip(topics.MARKET_ORDER, values))
        ).alias(f"{prefix}_tick")

    timeframe_map = map_from_arrays(
        lit(list(timeframes)).cast("array<long>"), lit(list(timeframes.values()))
    )
    start = times.from_micros(col("end") - col("length"))
    window_columns = (
        timeframe_map[col("length")].alias("timeframe"),
        start.alias("window_start"),
        start.cast("date").alias("date"),
    )
    value_columns = "symbol", *schemas.BAR_VALUES, "tick_count", "source"
    return events.select(
        "kind",
        *window_columns,
        *value_columns,
        build_sort_key("first"),
        build_sort_key("last"),
    )


@dataclass(frozen=True)
class _SlotProcessor:
    """Updates one slot's state for one micro-batch. Timestamps and `lengths` are in microseconds."""

    lengths: tuple[int, ...]
    schema: pa.Schema

    def update(
        self, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark = 1_000 * state.getCurrentWatermarkMs() or -(2**63)
        buffer = (
            [pa.ipc.read_record_batch(state.get[0], self.schema).to_pandas()]
            if state.exists
            else []
        )
        for batch in () if state.hasTimedOut else batches:
            ticks, message_count = (
                batch[batch["kind"] == "tick"],
                (batch["kind"] != "clock").sum(),
            )
            counts = {
                "kind": ["messages", "rejected"],
                "tick_count": [message_count, message_count - len(ticks)],
            }
            count_rows = batch.iloc[[0, 0]].assign(**counts, length=0, end=0)
            partial_bars = pd.concat(
                ticks.assign(length=n, end=(ticks["first_time"] // n + 1) * n)
                for n in self.lengths
            )
            partial_bars, is_late = (
                partial_bars[self.schema.names],
                partial_bars["end"] <= watermark,
            )
            yield pd.concat(
                [
                    count_rows[self.schema.names],
                    partial_bars[is_late].assign(kind="late"),
                ]
            )
            if not is_late.all():
                buffer.append(partial_bars[~is_late])
            # Merge only after the buffered rows have doubled, to keep the amortized cost proportional to the tick count.
            if len(buffer) > 2 and sum(map(len, buffer)) > 2 * len(buffer[0]):
                buffer = [self._merged(pd.concat(buffer))]

        state.remove()
        if buffer:
            partial_bars = self._merged(pd.concat(buffer))
            is_open = partial_bars["end"] > watermark
            if is_open.any():
                open_bars = pa.RecordBatch.from_pandas(
                    partial_bars[is_open], self.schema, preserve_index=False
                )
                state.update((open_bars.serialize().to_pybytes(),))
                # Subtract 1 ms: a timeout fires once the watermark exceeds it, but a window closes at watermark == end.
                state.setTimeoutTimestamp(
                    max(int(partial_bars["end"][is_open].min()) // 1_000 - 1, 1)
                )
            if not is_open.all():
                yield partial_bars[~is_open].assign(kind="published")

    def _merged(self, partial_bars: pd.DataFrame) -> pd.DataFrame:
        by_first, by_last = (
            partial_bars.sort_values(sort_columns).groupby(_BAR_KEY)
            for sort_columns in (_FIRST, _LAST)
        )
        last_values = by_last[["kind", "close_price", *_LAST]].last()
        nullable_aggs = by_first["source"].first(skipna=False), by_first["value"].sum(
            min_count=1
        )
        return pd.concat(
            [by_first.agg(_MERGE_AGGREGATIONS), last_values, *nullable_aggs], axis=1
        ).reset_index()[self.schema.names]
