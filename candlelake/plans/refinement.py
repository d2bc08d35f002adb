"""Bronze-to-silver and silver-to-gold jobs. Each overwrites only the affected day partitions and is safe to rerun."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_date

from candlelake import layouts
from candlelake.functions.times import date_range_filter
from candlelake.operators import cleansing, day_context, gold, reports, silver
from candlelake.operators.silver import CompanyReferenceData
from candlelake.plans.errors import NoDataError
from candlelake.plans.gold_upkeep import refresh_covariations
from candlelake.plans.ingestion import ingest_points
from candlelake.plans.restatement import get_daily_bars_table, update_silver
from candlelake.sources.revisions import RevisionedTable

logger = logging.getLogger(__name__)

GOLD_LOOKBACK = timedelta(days=365)


@dataclass(frozen=True)
class LayerRunResult:
    """A job's output table and row counts. Only silver runs have a quality score."""

    table: RevisionedTable
    rows_read: int
    rows_written: int
    quality_score: float | None = None


def get_valid_points(bronze: DataFrame, day: date) -> DataFrame:
    """Return the points for `day` that the source flagged as valid. Stored tables are pruned to that partition."""
    return bronze.filter(date_range_filter("data_timestamp", day, day)).filter(
        "is_valid"
    )


def backfill_silver(
    bronze: DataFrame,
    reference_data: CompanyReferenceData,
    silver_path: str,
    run_time: datetime,
) -> LayerRunResult:
    """Rebuild silver for the full date range spanned by the valid points in `bronze`.

    Other stored days are restated if the rebuilt days or the reference data affect them.
    """
    valid_points = bronze.filter("is_valid")
    date_column = col("data_timestamp").cast("date")
    rows_read, start_date, end_date = valid_points.agg(
        count(date_column), F.min(date_column), F.max(date_column)
    ).first()
    table = layouts.SILVER.at(bronze.sparkSession, silver_path)
    if not rows_read:
        return _log_run(LayerRunResult(table, 0, 0, 0.0))
    if table.exists():
        update_silver(
            table,
            valid_points,
            reference_data,
            run_time,
            _list_partitions_between(table, start_date, end_date),
        )
    else:
        rows = silver.points_to_silver(valid_points, reference_data.listings, run_time)
        bars_table = get_daily_bars_table(table)
        table.replace_all(
            table.gathered(
                day_context.enrich(rows, reference_data)
                if reference_data.enrich
                else rows
            )
        )
        daily_bars = day_context.with_expected_context(
            day_context.aggregate_daily_bars(table.read()), reference_data
        )
        bars_table.replace_all(bars_table.gathered(daily_bars), table.newest())
    return _summarize_silver_run(table, rows_read, start_date, end_date)


def rebuild_silver_day(
    bronze: DataFrame,
    reference_data: CompanyReferenceData,
    silver_path: str,
    day: date,
    run_time: datetime,
) -> LayerRunResult:
    """Rebuild one day of silver, producing the same rows as a backfill. Days may be run in any order.

    Other days are restated if this day's closes or the reference data affect them. Bronze is read only for this day
    and for days not yet in silver, so it may have expired for the rest.
    """
    valid_points = get_valid_points(bronze, day)
    rows_read = valid_points.count()
    if not rows_read:
        raise NoDataError(f"bronze has no valid points on {day}")
    table = layouts.SILVER.at(bronze.sparkSession, silver_path)
    processed_dates = [day, *list_day_partitions(table)]
    unprocessed_points = bronze.filter(
        ~make_date("year", "month", "day").isin(processed_dates)
    )
    if reference_data.dividends is None:
        unprocessed_points = unprocessed_points.filter(
            date_range_filter("data_timestamp", None, max(processed_dates))
        )
    update_silver(
        table,
        valid_points,
        reference_data,
        run_time,
        _list_partitions_between(table, day, day),
        silver.get_daily_closes(unprocessed_points),
    )
    return _summarize_silver_run(table, rows_read, day, day)


def build_gold(
    silver_rows: DataFrame,
    gold_path: str,
    day: date,
    since: date | None = None,
    shares: DataFrame | None = None,
    intraday: bool = False,
    covariations: DataFrame | None = None,
) -> LayerRunResult:
    """Rebuild gold for `day`, or from `since` through `day`, using a one-year lookback over silver.

    Unless `intraday` is set, silver must have one row per symbol and day, as in `get_daily_bars_table`. For intraday
    runs, pass `covariations` from `refresh_covariations` to avoid shuffling a full year of points to compute them.
    """
    start_date = since or day
    history = silver_rows.filter(
        date_range_filter("timestamp", start_date - GOLD_LOOKBACK, day)
    )
    if history.filter(date_range_filter("timestamp", start_date, day)).isEmpty():
        raise NoDataError(f"silver has no rows from {start_date} to {day}")
    if intraday:
        if covariations is not None:
            covariations = covariations.filter(
                make_date(*layouts.DAILY_PARTITION_COLUMNS).between(
                    start_date - GOLD_LOOKBACK, day
                )
            )
        gold_rows = gold.build_intraday_gold(
            history, start_date, shares, covariations=covariations
        )
        rows_read = history.count()
    else:
        observation = Observation()
        gold_rows = gold.build_daily_gold(history, start_date, shares, observation)
        rows_read = observation.get["rows"]
    table = layouts.GOLD.at(silver_rows.sparkSession, gold_path)
    return _log_run(
        LayerRunResult(
            table, rows_read, _overwrite_date_range(table, gold_rows, start_date, day)
        )
    )


def run_medallion_pipeline(
    points: DataFrame,
    reference_data: CompanyReferenceData,
    root: str,
    run_time: datetime,
    intraday: bool = False,
) -> dict[str, LayerRunResult]:
    """Process landed points through the `bronze`, `silver` and `gold` tables under `root`.

    Gold gets one row per symbol and day for all days or, if `intraday`, one row per point for the latest day. Each
    layer reads the persisted upstream layer and is idempotent, so an interrupted run can simply be rerun.
    """
    bronze_table = layouts.BRONZE.at(points.sparkSession, f"{root}/bronze")
    ingest_points(points, bronze_table.path)
    bronze_result = _log_run(
        LayerRunResult(bronze_table, points.count(), bronze_table.read().count())
    )
    silver_result = backfill_silver(
        bronze_table.read(), reference_data, f"{root}/silver", run_time
    )
    end_date = get_latest_stored_date(silver_result.table)
    source_table = (
        silver_result.table if intraday else get_daily_bars_table(silver_result.table)
    )
    start_date = end_date if intraday else min(list_day_partitions(source_table))
    covariations = refresh_covariations(source_table) if intraday else None
    gold_result = build_gold(
        source_table.read(),
        f"{root}/gold",
        end_date,
        start_date,
        reference_data.shares,
        intraday,
        covariations,
    )
    return {"bronze": bronze_result, "silver": silver_result, "gold": gold_result}


def list_day_partitions(table: RevisionedTable) -> dict[date, str]:
    """Map each stored date of a day-partitioned table to its partition name."""
    partition_values = {
        name: [part.partition("=")[2] for part in name.split("/")]
        for name in table.folders()
    }
    return {
        date(*map(int, parts)): name
        for name, parts in partition_values.items()
        if parts[0].isdigit()
    }


def get_latest_stored_date(table: RevisionedTable, condition: str = "true") -> date:
    """Return the latest date with a row matching `condition`, without scanning older partitions."""
    folders = table.folders()
    for day, partition in sorted(list_day_partitions(table).items(), reverse=True):
        if not table.read_folders(folders[partition]).filter(condition).isEmpty():
            return day
    raise NoDataError(f"{table.path} is empty")


def get_latest_trade_date(daily_prices: DataFrame) -> date:
    """Return the trade date of the latest valid bar."""
    latest_date = cleansing.clean_bars(daily_prices).agg(F.max("trade_date")).first()[0]
    if latest_date is None:
        raise NoDataError("there are no daily prices")
    return latest_date


def _summarize_silver_run(
    table: RevisionedTable, rows_read: int, start_date: date, end_date: date
) -> LayerRunResult:
    report = reports.silver_quality(
        table.read_partitions(_list_partitions_between(table, start_date, end_date))
    ).first()
    return _log_run(
        LayerRunResult(table, rows_read, report.total_records, report.quality_score)
    )


def _list_partitions_between(
    table: RevisionedTable, start_date: date, end_date: date
) -> list[str]:
    if start_date == end_date:
        return list(
            table.folders(
                partitions=[
                    f"year={start_date.year}/month={start_date.month}/day={start_date.day}"
                ]
            )
        )
    return [
        name
        for day, name in list_day_partitions(table).items()
        if start_date <= day <= end_date
    ]


def _overwrite_date_range(
    table: RevisionedTable, df: DataFrame, start_date: date, end_date: date
) -> int:
    """Overwrite the date range with `df` and return the number of rows written. Other partitions are untouched."""
    overwrite_partitions = _list_partitions_between(table, start_date, end_date)
    return table.replace_partitions(
        df if start_date == end_date else table.gathered(df), overwrite_partitions
    )


def _log_run(result: LayerRunResult) -> LayerRunResult:
    logger.info(
        "%s: %d rows read, %d written, quality %s",
        result.table.path,
        result.rows_read,
        result.rows_written,
        result.quality_score,
    )
    return result
