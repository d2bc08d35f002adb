"""Incrementally update silver to match a full backfill as late points, dividends and share counts arrive.

Each run rebuilds only the symbol-days with new points. All other effects are detected from the daily bars:
a day is stale if its expected context differs from the stored one (`operators.day_context`). Its rows are restated
from silver itself, so their bronze data may have expired. Only day partitions with changed rows are overwritten,
all in a single revision.
"""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, make_date, when

from candlelake import layouts, schemas
from candlelake.functions import times
from candlelake.operators import cleansing, day_context, silver
from candlelake.operators.bronze import UNKNOWN, to_bronze
from candlelake.operators.day_context import SYMBOL_DAY_KEYS
from candlelake.operators.silver import CompanyReferenceData
from candlelake.plans.errors import VerificationError
from candlelake.sources.revisions import ACTION_COLUMN, RevisionedTable
from candlelake.sources.vendor_companies import dividends, parse_share_counts
from candlelake.workspace import broadcast_if_small, write_and_reload

logger = logging.getLogger(__name__)

_ROW_KEY = ["symbol", "timestamp"]
_COMPARE_COLUMNS = [name for name in schemas.SILVER.names if name != "last_updated"]


@dataclass(frozen=True)
class RestatementResult:
    """Summary of a run's changes to silver. `revision` is the latest revision after the run, or -1 if there is none."""

    revision: int
    days_rewritten: list[date]
    rows_added: int
    rows_restated: int
    rows_removed: int


def apply_delivery(
    points: DataFrame,
    payloads: DataFrame,
    listings: DataFrame,
    root: str,
    run_time: datetime,
    market_type: str = UNKNOWN,
) -> RestatementResult:
    """Append landed points and vendor responses to `bronze` and `responses` under `root`, then restate `silver`.

    Rows whose IDs already exist are skipped, so applying a delivery is idempotent. An interrupted run is
    completed by the next one, whether it applies the same delivery or a different one.
    """
    spark = points.sparkSession
    dated_payloads = payloads.withColumns(times.date_parts("received_at"))
    bronze_table = layouts.BRONZE.at(spark, f"{root}/bronze")
    responses_table = get_responses_table(spark, root)
    new_points = _unknown(
        bronze_table,
        points.withColumns(times.date_parts("data_timestamp")),
        "point_id",
        "sequence_id",
    )
    if not new_points.isEmpty():
        # The raw JSON is as large as the rest of the row, so it is added only after the shuffle.
        bronze_table.append(
            to_bronze(bronze_table.gathered(new_points), market_type=market_type)
        )
    new_responses = _unknown(
        responses_table, dated_payloads, "payload_id", "payload_id"
    )
    if not new_responses.isEmpty():
        responses_table.append(responses_table.gathered(new_responses))
    reference_data = CompanyReferenceData(
        listings,
        dividends(responses_table.read()),
        parse_share_counts(responses_table.read()),
    )
    return catch_up(bronze_table, reference_data, f"{root}/silver", run_time)


def catch_up(
    bronze_table: RevisionedTable,
    reference_data: CompanyReferenceData,
    silver_path: str,
    run_time: datetime,
) -> RestatementResult:
    """Update silver from the reference data and any unprocessed bronze revisions."""
    table = layouts.SILVER.at(bronze_table.spark, silver_path)
    bronze_revision = bronze_table.newest()
    pending_folders = bronze_table.folders(after=table.last_batch())
    # Only partitions that also contain older points need filtering to the symbols with new points.
    partially_processed = {
        name
        for name, folders in bronze_table.folders(partitions=pending_folders).items()
        if folders != pending_folders[name]
    }
    points = bronze_table.read_folders(
        chain(
            *(
                folders
                for name, folders in pending_folders.items()
                if name not in partially_processed
            )
        )
    )
    if partially_processed:
        new_points = cleansing.filter_usable_points(
            bronze_table.read_folders(
                chain(*(pending_folders[name] for name in partially_processed))
            )
        )
        affected_keys = broadcast_if_small(
            new_points.select(*SYMBOL_DAY_KEYS).distinct()
        )
        points = points.unionByName(
            bronze_table.read_partitions(partially_processed).join(
                affected_keys, SYMBOL_DAY_KEYS, "left_semi"
            )
        )
    return update_silver(
        table, points, reference_data, run_time, bronze_revision=bronze_revision
    )


def update_silver(
    table: RevisionedTable,
    points: DataFrame,
    reference_data: CompanyReferenceData,
    run_time: datetime,
    overwrite_partitions: Collection[str] = (),
    unprocessed_closes: DataFrame | None = None,
    bronze_revision: int = -1,
) -> RestatementResult:
    """Rebuild the symbol-days in `points`, each of which must be complete, and restate any other stale rows.

    Args:
        overwrite_partitions: Partitions fully covered by `points`. Rows may be deleted only from these; a missing
            row anywhere else means that bronze has expired, and fails the job.
        unprocessed_closes: Output of `get_daily_closes` for days that count as history but are not in silver.
    """
    bars_table = get_daily_bars_table(table)
    is_overwritten = table.partition_name().isin(*overwrite_partitions)
    # The bars record which silver revision they reflect. A failure between the two commits leaves partitions out of sync.
    unsynced_partitions = table.folders(after=bars_table.last_batch())
    existing_bars = bars_table.read().filter(
        ~bars_table.partition_name().isin(*unsynced_partitions)
    )
    if unsynced_partitions:
        existing_bars = existing_bars.union(
            day_context.aggregate_daily_bars(table.read_partitions(unsynced_partitions))
        )
    rebuilt_rows = silver.points_to_silver(points, reference_data.listings, run_time)
    daily_bars = write_and_reload(
        _build_updated_daily_bars(
            existing_bars.filter(~is_overwritten),
            rebuilt_rows,
            unprocessed_closes,
            reference_data,
        ),
        "symbol-days",
    )
    stale_days = daily_bars.filter("is_stale").select(
        *SYMBOL_DAY_KEYS, "is_rebuilt", "context"
    )
    candidate_partitions = {
        *table.partitions_of(stale_days),
        *overwrite_partitions,
        *unsynced_partitions,
    }
    if not candidate_partitions:
        return RestatementResult(table.newest(), [], 0, 0, 0)

    existing_partitions = table.folders(partitions=candidate_partitions)
    in_existing_partition = table.partition_name().isin(*existing_partitions)
    existing_rows = table.read_folders(chain(*existing_partitions.values())).join(
        broadcast_if_small(stale_days.filter(in_existing_partition)),
        SYMBOL_DAY_KEYS,
        "left",
    )
    existing_rows = existing_rows.withColumn(
        "is_rebuilt", coalesce("is_rebuilt", when(is_overwritten, True))
    )
    new_rows = rebuilt_rows.join(
        broadcast_if_small(stale_days.filter("is_rebuilt")), SYMBOL_DAY_KEYS
    )
    # Most rows in a run belong to a new partition, so they are inserts and need no comparison.
    classified_rows = day_context.restated(
        new_rows.filter(~in_existing_partition)
    ).withColumn(ACTION_COLUMN, lit("inserted"))
    if existing_partitions:
        compared_rows = _classify_row_changes(
            existing_rows.filter("is_rebuilt IS NOT NULL"),
            new_rows.filter(in_existing_partition),
            run_time,
        )
        classified_rows = classified_rows.unionByName(
            write_and_reload(compared_rows, "restated")
        )
    action_counts, changed_partitions = _summarize_changes(
        table, classified_rows, overwrite_partitions
    )

    if changed_partitions:
        rows = classified_rows.filter(col(ACTION_COLUMN) != "deleted").unionByName(
            existing_rows.filter("is_rebuilt IS NULL"), True
        )
        rows = rows.filter(table.partition_name().isin(*changed_partitions))
        table.replace_partitions(
            table.gathered(rows), changed_partitions, bronze_revision
        )
    bars_table.replace_partitions(
        bars_table.gathered(
            daily_bars.filter(bars_table.partition_name().isin(*candidate_partitions))
        ),
        candidate_partitions,
        table.newest(),
    )
    totals = (
        action_counts["inserted"],
        action_counts["updated"],
        action_counts["deleted"],
    )
    result = RestatementResult(
        table.newest(), sorted(changed_partitions.values()), *totals
    )
    logger.info("%s: %s", table.path, result)
    return result


def get_daily_bars_table(silver_table: RevisionedTable) -> RevisionedTable:
    """Return the daily bars table (one row per symbol and day) that the silver jobs keep in sync with silver.

    Later runs read previous closes and gold's one-year lookback from this table rather than from the points.
    """
    return RevisionedTable(
        silver_table.spark,
        f"{silver_table.path}/daily_bars",
        schemas.DAILY_BARS,
        layouts.DAILY_PARTITION_COLUMNS,
    )


def get_responses_table(spark: SparkSession, root: str) -> RevisionedTable:
    """Return the table of vendor responses delivered to the lake under `root`."""
    return RevisionedTable(
        spark, f"{root}/responses", schemas.RESPONSES, layouts.MONTHLY_PARTITION_COLUMNS
    )


def _unknown(
    table: RevisionedTable, df: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Return the rows whose `source_key` is not yet in the table. Only the IDs are shuffled to find duplicates."""
    if not table.exists():
        return df
    existing_ids = table.read_alongside(df).select(col(target_key).alias(source_key))
    duplicate_ids = (
        df.select(source_key).join(existing_ids, source_key, "left_semi").distinct()
    )
    return df.join(broadcast_if_small(duplicate_ids), source_key, "left_anti")


def _build_updated_daily_bars(
    existing_bars: DataFrame,
    rebuilt_rows: DataFrame,
    closes: DataFrame | None,
    reference_data: CompanyReferenceData,
) -> DataFrame:
    """Return the daily bars expected after the run, with `is_rebuilt` and `is_stale` flags."""
    rebuilt_bars = day_context.aggregate_daily_bars(rebuilt_rows).withColumn(
        "is_rebuilt", lit(True)
    )
    daily_bars = (
        existing_bars.join(rebuilt_bars, SYMBOL_DAY_KEYS, "left_anti")
        .withColumn("is_rebuilt", lit(False))
        .unionByName(rebuilt_bars)
    )
    if closes is not None:
        daily_bars = daily_bars.unionByName(closes, allowMissingColumns=True)
    bars_with_context = day_context.with_expected_context(
        daily_bars, reference_data, "wanted"
    ).filter("is_rebuilt IS NOT NULL")
    return bars_with_context.withColumns(
        {"is_stale": expr("NOT context <=> wanted"), "context": col("wanted")}
    ).drop("wanted")


def _summarize_changes(
    table: RevisionedTable,
    classified_rows: DataFrame,
    overwrite_partitions: Collection[str],
) -> tuple[Counter, dict[str, date]]:
    """Return row counts per action and a mapping of changed partitions to their dates."""
    action_counts, changed_partitions = Counter(), {}
    grouped_counts = classified_rows.groupBy(
        table.partition_name(), make_date("year", "month", "day"), ACTION_COLUMN
    ).count()
    for partition, partition_date, action, count in grouped_counts.filter(
        col(ACTION_COLUMN) != "kept"
    ).collect():
        if action == "deleted" and partition not in overwrite_partitions:
            raise VerificationError(
                f"bronze no longer has all points behind the silver rows of {partition_date}"
            )
        action_counts[action] += count
        changed_partitions[partition] = partition_date
    return action_counts, changed_partitions


def _classify_row_changes(
    existing_rows: DataFrame, rebuilt_rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply the new context to stale symbol-days and label each row as inserted, updated, deleted or kept.

    Only rows from rebuilt days are joined to their stored versions. The rest are restated without a join.
    """

    def build_row_struct(column_exprs: dict[str, str], alias: str) -> Column:
        return expr(
            f"struct({', '.join(f'{column_exprs.get(name, name)} AS {name}' for name in _COMPARE_COLUMNS)})"
        ).alias(alias)

    before = build_row_struct({}, "before")
    after = build_row_struct(day_context.restated_column_exprs(), "after")
    rebuilt_pairs = existing_rows.filter("is_rebuilt").select(
        *_ROW_KEY, "last_updated", before
    )
    rebuilt_pairs = rebuilt_pairs.join(
        rebuilt_rows.select(*_ROW_KEY, after), _ROW_KEY, "full"
    ).drop(*_ROW_KEY)
    action_expr = (
        "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted' "
        "WHEN before = after THEN 'kept' ELSE 'updated' END"
    )
    row_pairs = rebuilt_pairs.union(
        existing_rows.filter("NOT is_rebuilt").select("last_updated", before, after)
    )
    classified_rows = row_pairs.selectExpr(
        "coalesce(after, before) AS row",
        "last_updated",
        f"{action_expr} AS {ACTION_COLUMN}",
    )
    last_updated = when(col(ACTION_COLUMN) == "kept", col("last_updated")).otherwise(
        times.timestamp_ntz_literal(run_time)
    )
    return classified_rows.select(
        "row.*", last_updated.alias("last_updated"), ACTION_COLUMN
    )
