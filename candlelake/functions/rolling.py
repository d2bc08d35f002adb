"""SQL expression builders for window functions over price series.

A formula that depends on another window's result is expressed as `Steps`: a list of projections, each of
which may reference columns from earlier ones. `with_steps` evaluates the n-th steps of several formulas
together, so sixty indicators need only as many passes over the sorted rows as the one with the most steps.
"""

import math
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, Window, WindowSpec

Step = dict[str, str]
Steps = list[Step]

# Values are summed in three components: multiples of these two units, which sum exactly, and the remainder.
_UNITS = (2.0**20, 2.0**-16)
# A weight below exp(-46), about 1e-20, is negligible at double precision.
_NEGLIGIBLE_LOG_WEIGHT = -46


def merge_steps(*formulas: Steps) -> Steps:
    """Merge `formulas` step by step, deduplicating columns that share a name within a step."""
    levels = zip_longest(*formulas, fillvalue={})
    return [
        {name: sql for step in steps for name, sql in step.items()} for steps in levels
    ]


def with_steps(df: DataFrame, *formulas: Steps) -> DataFrame:
    """Add the columns defined by `formulas`, then drop their underscore-prefixed intermediate columns."""
    steps = merge_steps(*formulas)
    for step in steps:
        passthrough_cols = (f"`{name}`" for name in df.columns if name not in step)
        df = df.selectExpr(
            *passthrough_cols, *(f"{sql} AS {name}" for name, sql in step.items())
        )
    return df.drop(*(name for step in steps for name in step if name.startswith("_")))


@dataclass(frozen=True)
class SeriesSpec:
    """A time series partitioned by `keys` and ordered by one column. Each series is sorted by a single task.

    The default suits daily bars, where the calendar bounds the row count per symbol. Ticks have no such
    bound, so `operators.tick_series` splits each symbol into shorter series.
    """

    keys: tuple[str, ...] = ("symbol",)
    order: str = "trade_date"

    def over(self, frame: str = "") -> str:
        """Return the OVER clause with an optional window frame."""
        return (
            f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.order} {frame})"
        )

    def last(self, window_size: int) -> str:
        """Return a window of `window_size` rows ending at the current row; partial at the start of the series."""
        return self.over(f"ROWS {window_size - 1} PRECEDING")

    def before(self, window_size: int) -> str:
        """Return a window of up to `window_size` preceding rows, excluding the current row."""
        return self.over(f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING")

    @property
    def so_far(self) -> str:
        """The cumulative window from the first row to the current row."""
        return self.over("ROWS UNBOUNDED PRECEDING")

    def window_so_far(self) -> WindowSpec:
        """Return `so_far` as a `WindowSpec`, for the few aggregates that are not exposed in SQL."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def lag(self, expr: str, offset: int = 1) -> str:
        """Build SQL for `expr` lagged by `offset` rows."""
        return f"lag({expr}, {offset}) {self.over()}" if offset else expr


DAILY = SeriesSpec()


class WindowSums:
    """Rolling sums with a per-row cost that is independent of the window size.

    Spark re-aggregates a sliding frame for every row. This class instead subtracts two running totals, split
    into components by magnitude so that rounding errors and outliers do not affect much later rows. All
    `terms` must be null on the same rows; the term "n" counts the non-null rows.
    """

    def __init__(self, series: SeriesSpec, label: str, **terms: str):
        self._series = series
        self._label = label
        self._terms = terms

    def name(self, term: str, window_size: int) -> str:
        """Return the name of the column that `steps` defines for the sum of `term` over `window_size` rows."""
        return f"_{self._label}_{term}_{window_size}"

    def steps(self, *window_sizes: int) -> Steps:
        """Build the steps that compute the rolling sum of every term for each window size."""
        cumulative_window = self._series.so_far
        prefix = f"_{self._label}"
        running_totals = {
            "n": {
                f"{prefix}_count": f"count({next(iter(self._terms.values()))}) {cumulative_window}"
            }
        }
        for term, expr in self._terms.items():
            coarse, fine = (
                f"rint(({expr}) * {1 / unit!r}D) * {unit!r}D" for unit in _UNITS
            )
            components = {
                "large": coarse,
                "medium": f"{fine} - {coarse}",
                "small": f"({expr}) - {fine}",
            }
            running_totals[term] = {
                f"{prefix}_{term}_{magnitude}": f"sum({sql}) {cumulative_window}"
                for magnitude, sql in components.items()
            }
        rolling_sums = {
            self.name(term, window_size): " + ".join(
                f"({component} - coalesce({self._series.lag(component, window_size)}, 0))"
                for component in components
            )
            for term, components in running_totals.items()
            for window_size in window_sizes
        }
        return [
            {
                name: sql
                for components in running_totals.values()
                for name, sql in components.items()
            },
            rolling_sums,
        ]

    def mean(self, term: str, window_size: int) -> str:
        """Build SQL for the rolling mean of `term`; null if the window has no non-null values."""
        return (
            f"try_divide({self.name(term, window_size)}, {self.name('n', window_size)})"
        )

    def comoment(self, a: str, b: str, window_size: int) -> str:
        """Build SQL for the sum of products of the mean-centred terms `a` and `b`. Requires the term `a + b`."""
        return f"({self.name(a + b, window_size)} - {self.name(a, window_size)} * {self.mean(b, window_size)})"

    def scatter(self, term: str, window_size: int) -> str:
        """Build SQL for the sum of squared deviations of `term`; exactly 0 if values differ only by rounding error."""
        sum_of_squares = self.comoment(term, term, window_size)
        return f"if({sum_of_squares} > 1e-14 * {self.name(term + term, window_size)} + 1e-18, {sum_of_squares}, 0)"


def decay_rate(span: int) -> float:
    """Return the decay factor (1 - alpha) of an exponential moving average over `span` periods."""
    if span < 2:
        raise ValueError(
            f"an exponential average needs a span of at least 2, not {span}"
        )
    return (span - 1) / (span + 1)


def decayed_sum(keys: tuple[str, ...], expr: str, position: str, decay: float) -> str:
    """Build SQL for the running sum of `expr`, each row weighted by `decay` raised to its distance in `position`.

    This evaluates the EMA recurrence with plain window sums. Weights are rescaled in blocks that are short enough
    to avoid overflow, yet long enough that rows before the previous block are negligible at double precision.
    """
    block_size = 4 ** math.ceil(math.log(_NEGLIGIBLE_LOG_WEIGHT / math.log(decay), 4))
    partition_keys = ", ".join(keys)
    block_id = f"{position} div {block_size}"
    weight = f"pow({decay!r}D, {position} % {block_size})"
    scaled_sum = f"sum(({expr}) / {weight})"
    current_block = f"OVER (PARTITION BY {partition_keys}, {block_id} ORDER BY {position} ROWS UNBOUNDED PRECEDING)"
    previous_block = f"OVER (PARTITION BY {partition_keys} ORDER BY {block_id} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return f"{weight} * ({scaled_sum} {current_block} + {decay**block_size!r}D * coalesce({scaled_sum} {previous_block}, 0))"


def exponential_mean(keys: tuple[str, ...], expr: str, position: str, span: int) -> str:
    """Build SQL for the EMA of `expr`, seeded with its first value. `position` must be a zero-based row index."""
    decay = decay_rate(span)
    return decayed_sum(
        keys, f"({expr}) * if({position} = 0, 1, {1 - decay!r}D)", position, decay
    )
