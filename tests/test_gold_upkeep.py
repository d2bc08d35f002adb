"""Tests that incremental daily gold refreshes match a backfill and rewrite only affected days as silver changes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from candlelake import layouts, schemas
from candlelake.operators import gold, gold_staleness
from candlelake.operators.differences import diff_snapshots
from candlelake.plans import gold_upkeep
from candlelake.plans.errors import VerificationError
from candlelake.plans.restatement import get_daily_bars_table
from tests.comparison import assert_same_rows
from tests.samples import at, power_cut, values

SECTORS = {"IDX": "Banks", "AAA": "Steel", "BBB": "Steel", "CCC": "Food"}
DAYS = 24


def bar(symbol: str, day_index: int, close: float | None = None, **fields) -> dict:
    midnight = at(days=day_index).replace(hour=0)
    close = close or 100.0 + (day_index * ord(symbol[0])) % 17
    return {
        "symbol": symbol,
        "timestamp": midnight,
        "sector": SECTORS[symbol],
        "is_vn30": symbol == "IDX",
        **dict.fromkeys((*schemas.PRICES, "vwap"), close),
        **dict.fromkeys(schemas.ROW_SCORES, 1.0),
        "volume": 100,
        "year": midnight.year,
        "month": midnight.month,
        "day": midnight.day,
        **fields,
    }


def make_daily_bars() -> dict[tuple[str, int], dict]:
    return {
        (symbol, day_index): bar(symbol, day_index)
        for symbol in SECTORS
        for day_index in range(DAYS)
    }


class GoldLakeHarness:
    """Test harness with editable daily bars and the gold table derived from them."""

    def __init__(self, spark, root):
        self.spark = spark
        self.bars = make_daily_bars()
        self.shares = None
        self.silver = layouts.SILVER.at(spark, f"{root}/silver")
        self.gold = layouts.GOLD.at(spark, f"{root}/gold")

    def store(self):
        table = get_daily_bars_table(self.silver)
        table.replace_all(
            table.gathered(
                self.spark.createDataFrame(list(self.bars.values()), schemas.DAILY_BARS)
            )
        )

    def catch_up(self):
        result = gold_upkeep.catch_up(self.silver, self.gold.path, self.shares)
        day_indices = [(day - at().date()).days for day in result.days_rewritten]
        return day_indices, result.rows_added, result.rows_restated, result.rows_removed

    def backfill(self):
        return gold.build_daily_gold(
            get_daily_bars_table(self.silver).read(), shares=self.shares
        )

    def assert_equals_backfill(self):
        assert_same_rows(self.gold.read().collect(), self.backfill().collect())


@pytest.fixture
def lake(spark, tmp_path):
    harness = GoldLakeHarness(spark, tmp_path)
    harness.store()
    return harness


@pytest.mark.parametrize(
    ("changed", "reached"),
    [
        (bar("CCC", 22, 90.0), {"CCC": [22, 23]}),
        (bar("AAA", 22, 90.0), {"AAA": [22, 23], "BBB": [22, 23]}),
        (bar("AAA", 23, sector="Food"), {"AAA": [23], "BBB": [23], "CCC": [23]}),
        (bar("IDX", 23, 90.0), dict.fromkeys(SECTORS, [23])),
        (bar("IDX", 3, context={"price_factor": 0.5}), {}),
    ],
)
def test_bar_change_invalidates_sector_and_index_member_change_invalidates_all_symbols(
    spark, changed, reached
):
    updated_bars = make_daily_bars() | {
        (changed["symbol"], changed["day"] - at().day): changed
    }
    old_df, new_df = (
        gold_staleness.select_gold_inputs(
            spark.createDataFrame(list(bars.values()), schemas.DAILY_BARS), None
        ).checkpoint()
        for bars in (make_daily_bars(), updated_bars)
    )

    stale_df = gold_staleness.stale_bars(
        new_df, diff_snapshots(old_df, new_df, gold_staleness.ROW_KEY).checkpoint()
    )

    assert values(stale_df, "symbol", "day") == sorted(
        (symbol, at().day + n) for symbol in reached for n in reached[symbol]
    )


def test_late_bars_deleted_bars_and_share_counts_rewrite_only_affected_days(
    spark, lake, tmp_path
):
    assert lake.catch_up() == (list(range(DAYS)), 4 * DAYS, 0, 0)
    initial_files = set(lake.gold.read().inputFiles())

    lake.bars["AAA", 22] = bar("AAA", 22, 90.0)
    del lake.bars["CCC", 23]
    lake.store()
    # Three rows are restated: AAA on both days, and BBB on day 22 as its sector relative strength changes.
    assert lake.catch_up() == ([22, 23], 0, 3, 1)
    assert len(initial_files & set(lake.gold.read().inputFiles())) == DAYS - 2

    lake.shares = spark.sql("SELECT 'CCC' AS symbol, 7L AS shares")
    assert lake.catch_up() == (list(range(DAYS - 1)), 0, DAYS - 1, 0)
    lake.assert_equals_backfill()
    files = sorted(tmp_path.rglob("*"))
    assert lake.catch_up() == ([], 0, 0, 0) and sorted(tmp_path.rglob("*")) == files


def test_recovers_from_crash_before_inputs_are_recorded_even_if_change_is_reverted(
    lake, monkeypatch
):
    lake.catch_up()
    lake.bars |= {("IDX", 22): bar("IDX", 22, 90.0), ("AAA", DAYS): bar("AAA", DAYS)}
    lake.store()
    with power_cut(monkeypatch, after_commit=True):
        lake.catch_up()

    lake.bars = make_daily_bars()
    lake.store()

    assert lake.catch_up() == ([22, 23, DAYS], 0, 8, 1)
    lake.assert_equals_backfill()


@pytest.mark.parametrize(
    ("column", "shifted", "reason"),
    [
        ("year", "year - 1", "no longer has the bars"),
        ("timestamp", "timestamp + INTERVAL 9 HOURS", "intraday rows"),
    ],
)
def test_refuses_to_overwrite_gold_that_cannot_be_rebuilt_from_bars(
    lake, column, shifted, reason
):
    lake.gold.append(
        lake.backfill().filter(col("day") == at().day).withColumn(column, expr(shifted))
    )

    with pytest.raises(VerificationError, match=reason):
        lake.catch_up()

    assert lake.gold.newest() == 0


def test_refresh_on_empty_lake_creates_no_gold_table(spark, tmp_path):
    assert gold_upkeep.refresh_gold(spark, str(tmp_path)).revision == -1
    assert not Path(tmp_path, "gold").exists()
