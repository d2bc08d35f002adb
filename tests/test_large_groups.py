"""Tests that operators that split skewed groups across tasks match the unsplit computation."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from candlelake.functions import indicators, performance
from candlelake.functions.rolling import SeriesSpec, with_steps
from candlelake.operators.components import find_connected_components
from candlelake.operators.ordering import with_global_row_number
from candlelake.operators.quantiles import compute_exact_quantiles
from candlelake.operators.tick_series import TickSeries, apply_formulas_in_blocks
from candlelake.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.samples import at, make_market_point, values

SERIES_CONFIGS = [
    TickSeries("data_timestamp"),
    TickSeries("data_timestamp", ("HOT", "ONE"), timedelta(seconds=20)),
    TickSeries("data_timestamp", ("HOT", "ABSENT"), timedelta(hours=3)),
]


@pytest.fixture
def ticks(landing):
    """Ticks for a high-frequency symbol with bursts and gaps, a low-frequency symbol, and a single-tick symbol."""
    rng = np.random.default_rng(0)
    rows = [
        make_market_point(
            symbol,
            at(second),
            float(rng.integers(90, 110)),
            value=rng.choice([None, 1.5, 7.0]),
        )
        for symbol, count in (("HOT", 3_000), ("LOW", 40), ("ONE", 1))
        for second in np.cumsum(
            rng.choice([1, 2, 3, 600], count, p=[0.33, 0.33, 0.33, 0.01])
        ).tolist()
    ]
    return landing.add("market_points", rows).select(
        "symbol", "data_timestamp", "close_price", "value"
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.orderBy("symbol", "data_timestamp").toPandas()


def test_detects_skew_only_for_symbols_with_large_row_share(ticks):
    assert TickSeries.measure(
        ticks, "data_timestamp", min_busy_rows=10
    ).busy_symbols == ("HOT",)
    assert TickSeries.measure(ticks, "data_timestamp").busy_symbols == ()


def test_splits_one_minute_burst_into_finer_slices(landing):
    seconds = [-100, *(n / 10 for n in range(600)), 100]
    df = landing.add(
        "market_points",
        [
            make_market_point("HOT", at(second), float(n + 1))
            for n, second in enumerate(seconds)
        ],
    )

    series = TickSeries.measure(df, "data_timestamp", min_busy_rows=10)

    assert (
        len(series.bursts) == 1
        and series._sliced(df).select("_slice").distinct().count() == 602
    )
    assert values(
        series.with_previous(df, "previous", col("close_price")), "previous"
    ) == [None, *range(1, 602)]


@pytest.mark.parametrize("series", SERIES_CONFIGS)
def test_previous_value_skips_nulls_across_slices(ticks, series):
    actual = to_sorted_pandas(series.with_previous(ticks, "previous", col("value")))
    expected = actual.groupby("symbol")["value"].transform(
        lambda group: group.ffill().shift()
    )
    np.testing.assert_array_equal(actual.previous, expected)


@pytest.mark.parametrize("series", SERIES_CONFIGS)
def test_running_totals_continue_across_slices(ticks, series):
    actual = to_sorted_pandas(
        series.with_running_totals(
            ticks, {"number": lit(1), "total": col("close_price")}
        )
    )
    np.testing.assert_array_equal(
        actual.number, actual.groupby("symbol").cumcount() + 1
    )
    np.testing.assert_array_equal(
        actual.total, actual.groupby("symbol").close_price.cumsum()
    )


@pytest.mark.parametrize("series", SERIES_CONFIGS)
def test_ema_continues_across_slices(ticks, series):
    actual = to_sorted_pandas(
        series.with_exponential_means(ticks, "close_price", spans=(3, 26, 500))
    )
    for span in (3, 26, 500):
        expected = (
            actual.groupby("symbol").close_price.ewm(span=span, adjust=False).mean()
        )
        np.testing.assert_allclose(actual[f"ema_{span}"], expected, rtol=1e-12)


@pytest.mark.parametrize("block_rows", [7, 500])
def test_overlapping_blocks_match_single_window(ticks, block_rows):
    def build_formulas(series):
        return [indicators.simple_macd(series), performance.returns(series, [40])]

    numbered_df = SERIES_CONFIGS[0].with_running_totals(ticks, {"number": lit(1)})
    numbered_df = numbered_df.withColumn("position", col("number") - 45)

    actual_df = apply_formulas_in_blocks(
        numbered_df, "position", 40, build_formulas, block_rows
    )

    expected_df = with_steps(
        numbered_df, *build_formulas(SeriesSpec(order="position"))
    ).where("position > 0")
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_global_row_numbers_are_ordered_and_contiguous(spark):
    df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, hash(id)) AS key", "id"
    )

    actual = with_global_row_number(df, ["key"], "number").orderBy("number").toPandas()

    assert list(actual.number) == list(range(1, 300_001))
    assert actual.key.is_monotonic_increasing and actual.id.is_unique


def test_row_numbers_and_write_counts_are_correct_after_task_retries(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    numbered_df = with_global_row_number(
        inject_task_failure(spark.range(0, 50_000, numPartitions=2)), ["id"], "number"
    )
    table = Table(spark, str(tmp_path / "numbered"), numbered_df.schema)

    assert table.append(inject_task_failure(numbered_df)) == 50_000
    assert values(table.read(), "id", "number") == [(n, n + 1) for n in range(50_000)]


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(5)
    groups = {
        f"size {size}": rng.normal(size=size) for size in (1, 2, 3, 20, 21, 101, 20_000)
    }
    groups |= {None: rng.integers(0, 3, 999).astype(float), "flat": np.full(50, 2.5)}
    rows = [(name, float(value)) for name, sample in groups.items() for value in sample]
    rows += [("flat", None), ("empty", None)]
    levels = {"least": 0, "tail": 0.01, "low": 0.05, "median": 0.5, "most": 1}

    actual_df = compute_exact_quantiles(
        spark.createDataFrame(rows, "name string, x double"),
        ["name"],
        "x",
        levels,
        accuracy=accuracy,
    )

    expected = [
        (name, *np.quantile(sample, list(levels.values())))
        for name, sample in groups.items()
    ]
    assert_same_rows(actual_df.collect(), [*expected, ("empty", *[None] * len(levels))])


def test_connected_components_resolve_long_chains(spark):
    chain = np.random.default_rng(6).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        (501, 500),
        (500, 502),
        (502, 501),
        (501, 500),
        (900, 900),
    ]

    roots_df = find_connected_components(spark.createDataFrame(edges, "a long, b long"))

    assert values(roots_df, "node", "root") == [
        *((node, 0) for node in range(1, 200)),
        (501, 500),
        (502, 500),
    ]


@pytest.mark.parametrize("series", [*SERIES_CONFIGS, None])
def test_latest_with_previous_deduplicates_and_lags_across_slices(landing, series):
    rng = np.random.default_rng(1)
    ingestion_times = [at(), at(1), None]
    records = [
        make_market_point(
            symbol,
            at(second),
            float(rng.integers(1, 999)),
            ingestion_timestamp=rng.choice(ingestion_times),
        )
        for symbol, count in (("HOT", 400), ("LOW", 20), ("ONE", 1))
        for second in rng.integers(0, 100, count).tolist()
    ]
    df = landing.add("market_points", records + records[:50])
    recency_cols = ["ingestion_timestamp", "point_id"]
    series = series or TickSeries.measure(df, "data_timestamp", min_busy_rows=10)

    actual = to_sorted_pandas(
        series.latest_with_previous(df, recency_cols, "previous", col("close_price"))
    )

    key_cols = ["symbol", "data_timestamp"]
    expected = (
        pd.DataFrame(records)
        .sort_values(key_cols + recency_cols, na_position="first")
        .drop_duplicates(key_cols, keep="last")
    )
    np.testing.assert_array_equal(actual.point_id, expected.point_id)
    np.testing.assert_array_equal(
        actual.previous, expected.groupby("symbol").close_price.shift()
    )
