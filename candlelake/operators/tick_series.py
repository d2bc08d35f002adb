"""Exact order-dependent operators for intraday series that may be heavily skewed by symbol.

A window partitioned by symbol would sort a skewed symbol in a single task. Skewed symbols (`busy_symbols`) are
therefore split into time slices that are processed in parallel. State from preceding slices (a last value,
total or average) is computed on one summary row per slice and joined back. Other symbols are not split.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from candlelake.functions import rolling, times
from candlelake.operators.ordering import latest_per_key
from candlelake.workspace import broadcast_if_small, partitions

_SLICE_KEYS = ["symbol", "_slice"]
_SPLITS_PER_BURST = 1_000


@dataclass(frozen=True)
class TickSeries:
    """A series partitioned by `symbol` and ordered by the `time` column, which must not be null.

    The other attributes only control partitioning and never affect results. `bursts` holds the start times,
    in microseconds, of oversized slices that are split further.
    """

    time: str
    busy_symbols: tuple[str, ...] = ()
    slice_length: timedelta = timedelta(minutes=1)
    bursts: tuple[int, ...] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, time_col: str, min_busy_rows: int = 50_000
    ) -> "TickSeries":
        """Detect skewed symbols and slices: those larger than a quarter of an average shuffle partition.

        Only the symbol and time columns are read, so pass the data as stored. The number of skewed symbols or
        slices cannot exceed four times the number of shuffle partitions.
        """
        max_skewed_keys = 4 * partitions(df.sparkSession)
        counts_df = (
            df.filter(col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(count("*").alias("size"))
        )
        top_counts = (
            counts_df.filter(col("size") > min_busy_rows)
            .orderBy(desc("size"))
            .take(max_skewed_keys)
        )
        threshold = (
            max(min_busy_rows, df.count() / max_skewed_keys) if top_counts else 0
        )
        series = cls(
            time_col,
            tuple(sorted(row.symbol for row in top_counts if row.size > threshold)),
        )
        if not series.busy_symbols:
            return series
        oversized_df = series._summaries(
            series._sliced(df), size=count(time_col)
        ).filter(col("size") > threshold)
        return replace(
            series,
            bursts=tuple(sorted({row["_slice"] for row in oversized_df.collect()})),
        )

    def with_previous(
        self, df: DataFrame, name: str, value: Column, tiebreak: Sequence[str] = ()
    ) -> DataFrame:
        """Add column `name` with the last non-null `value` from the symbol's preceding rows."""
        order_by = [self.time, *tiebreak]
        previous_value = last(value, True).over(
            self._window(order_by).rowsBetween(Window.unboundedPreceding, -1)
        )
        if not self.busy_symbols:
            return df.withColumn(name, previous_value)
        sliced_df = self._sliced(df)
        summary_df = self._summaries(
            sliced_df, last=max_by(value, when(value.isNotNull(), struct(*order_by)))
        )
        carry_df = summary_df.select(
            *_SLICE_KEYS,
            last("last", True).over(_preceding_slices_window()).alias("_carried"),
        )
        filled_df = sliced_df.join(carry_df, _SLICE_KEYS, "left").withColumn(
            name, coalesce(previous_value, "_carried")
        )
        return filled_df.select(*df.columns, name)

    def latest_with_previous(
        self, df: DataFrame, recency_cols: Sequence[str], name: str, value: Column
    ) -> DataFrame:
        """Deduplicate by symbol and time, then add the previous row's `value` as column `name`.

        Keeps the latest row by `recency_cols`. `value` must not be null. Both steps share one shuffle and sort.
        """
        if self.bursts:
            # Time slicing cannot split a burst of rows with the same timestamp, so deduplicate before the window.
            df = latest_per_key(df, [self.time, "symbol"], recency_cols)
        sliced_df = self._sliced(df)
        dedup_window = self._window([self.time, *map(desc, recency_cols)])
        is_duplicate = lag(self.time).over(dedup_window).eqNullSafe(col(self.time))
        latest_df = sliced_df.withColumn("_is_repeat", is_duplicate).filter(
            "NOT _is_repeat"
        )
        lagged_df = latest_df.withColumn(
            name, lag(value).over(self._window([self.time]))
        )
        if self.busy_symbols:
            summary_df = self._summaries(
                sliced_df, last=max_by(value, struct(self.time, *recency_cols))
            )
            carry_df = summary_df.select(
                *_SLICE_KEYS,
                last("last").over(_preceding_slices_window()).alias("_carried"),
            )
            lagged_df = lagged_df.join(
                broadcast_if_small(carry_df), _SLICE_KEYS, "left"
            ).withColumn(name, coalesce(name, "_carried"))
        return lagged_df.select(*df.columns, name)

    def with_running_totals(
        self, df: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add a per-symbol cumulative sum, including the current row, for each named expression in `values`."""
        cumulative_window = self._window([self.time]).rowsBetween(
            Window.unboundedPreceding, 0
        )
        totals = {
            name: F.sum(value).over(cumulative_window) for name, value in values.items()
        }
        if not self.busy_symbols:
            return df.withColumns(totals)
        sliced_df = self._sliced(df)
        summary_df = self._summaries(
            sliced_df, **{name: F.sum(value) for name, value in values.items()}
        )
        offsets = (
            F.sum(name).over(_preceding_slices_window()).alias(f"_earlier_{name}")
            for name in values
        )
        joined_df = sliced_df.join(
            summary_df.select(*_SLICE_KEYS, *offsets), _SLICE_KEYS, "left"
        )
        totals = {
            name: total + zeroifnull(f"_earlier_{name}")
            for name, total in totals.items()
        }
        return joined_df.withColumns(totals).select(*df.columns, *values)

    def with_exponential_means(
        self, df: DataFrame, column: str, spans: Sequence[int]
    ) -> DataFrame:
        """Add `ema_N` for each span: the exponential moving average of `column` from the symbol's first row.

        Each slice computes local EMAs seeded with its own first value. The seed error decays at a known rate,
        so one correction per slice recovers the EMAs of the full series.
        """
        row_index = row_number().over(self._window([self.time])) - 1
        ema_exprs = {
            f"ema_{n}": expr(rolling.exponential_mean(self._keys, column, "_row", n))
            for n in spans
        }
        ema_df = self._sliced(df).withColumn("_row", row_index).withColumns(ema_exprs)
        if self.busy_symbols:
            decay_factors = {
                n: F.pow(lit(rolling.decay_rate(n)), col("_row") + 1) for n in spans
            }
            ema_df = ema_df.join(
                self._start_errors(ema_df, column, spans), _SLICE_KEYS, "left"
            ).withColumns(
                {
                    f"ema_{n}": col(f"ema_{n}")
                    + decay_factors[n] * zeroifnull(f"_error_{n}")
                    for n in spans
                }
            )
        return ema_df.select(*df.columns, *ema_exprs)

    def _start_errors(
        self, ema_df: DataFrame, column: str, spans: Sequence[int]
    ) -> DataFrame:
        """Compute each slice's seed error: the full-series EMA just before the slice minus its seed value."""
        final_emas = {f"end_{n}": max_by(f"ema_{n}", "_row") for n in spans}
        summary_df = self._summaries(
            ema_df, size=count("*"), seed=min_by(column, "_row"), **final_emas
        )
        series = rolling.SeriesSpec(order="_slice")

        def build_error_steps(span: int) -> rolling.Steps:
            decay = rolling.decay_rate(span)
            contribution_sql = (
                f"end_{span} - if(reach = size, 0, seed * pow({decay!r}D, size))"
            )
            return [
                {"reach": f"sum(size) {series.so_far}"},
                {
                    f"true_end_{span}": rolling.decayed_sum(
                        series.keys, contribution_sql, "reach", decay
                    )
                },
                {f"error_{span}": series.lag(f"true_end_{span}") + " - seed"},
            ]

        errors_df = rolling.with_steps(summary_df, *map(build_error_steps, spans))
        return errors_df.selectExpr(
            *_SLICE_KEYS, *(f"error_{n} AS _error_{n}" for n in spans)
        )

    @property
    def _keys(self) -> tuple[str, ...]:
        return tuple(_SLICE_KEYS) if self.busy_symbols else ("symbol",)

    def _window(self, order_by: Sequence[Column | str]) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(*order_by)

    def _is_busy(self) -> Column:
        return col("symbol").isin(*self.busy_symbols)

    def _sliced(self, df: DataFrame) -> DataFrame:
        slice_start = times.to_micros(times.floor_time(self.time, self.slice_length))
        if self.bursts:
            subslice_start = times.to_micros(
                times.floor_time(self.time, self.slice_length / _SPLITS_PER_BURST)
            )
            slice_start = when(
                slice_start.isin(*self.bursts), subslice_start
            ).otherwise(slice_start)
        return df.withColumn(
            "_slice", coalesce(when(self._is_busy(), slice_start), lit(0))
        )

    def _summaries(self, sliced_df: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate each slice of a skewed symbol into one row."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return sliced_df.filter(self._is_busy()).groupBy(*_SLICE_KEYS).agg(*agg_exprs)


def _preceding_slices_window() -> WindowSpec:
    """Return a window over a symbol's preceding slices.

    The time range bounds the number of slices, so a symbol's summary rows fit in one task.
    """
    return (
        Window.partitionBy("symbol")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def apply_formulas_in_blocks(
    df: DataFrame,
    index_col: str,
    lookback: int,
    formulas: Callable[[rolling.SeriesSpec], list[rolling.Steps]],
    block_size: int = 20_000,
    nearer: Sequence[
        tuple[int, Callable[[rolling.SeriesSpec], list[rolling.Steps]]]
    ] = (),
) -> DataFrame:
    """Evaluate window formulas that need at most `lookback` preceding rows, in blocks of `block_size` rows.

    `index_col` must number each symbol's rows consecutively. Each block includes copies of the preceding
    `lookback` rows. Rows with an index below 1 are only used for lookback and are not returned. `nearer` lists
    additional (lookback, formulas) stages by decreasing lookback; each first drops the overlap it does not need.
    """
    first_block = f"(greatest({index_col}, 1) - 1) div {block_size}"
    last_block = f"({index_col} + {lookback} - 1) div {block_size}"
    block_ids = expr(f"explode(sequence({first_block}, {last_block}))")
    exploded_df = df.filter(f"{index_col} > {-lookback}").withColumn(
        "_block", block_ids
    )
    series = rolling.SeriesSpec(("symbol", "_block"), index_col)
    result_df = rolling.with_steps(exploded_df, *formulas(series))
    for stage_lookback, stage_formulas in nearer:
        trimmed_df = result_df.filter(
            f"{index_col} > _block * {block_size} - {stage_lookback}"
        )
        result_df = rolling.with_steps(trimmed_df, *stage_formulas(series))
    return result_df.filter(f"{index_col} > _block * {block_size}").drop("_block")
