"""Incrementally refresh the tables derived from silver: daily gold and daily market covariations.

A snapshot of gold's inputs (bars and valuations) is stored alongside it in the `basis` table. Each run diffs that
snapshot against the current inputs, recomputes the affected rows (`operators.gold_staleness`), and overwrites only
the day partitions with changed rows, in a single revision.
"""

import logging
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_date

from candlelake import layouts, schemas
from candlelake.operators import covariation, gold_staleness
from candlelake.operators.differences import diff_snapshots
from candlelake.operators.gold_staleness import ROW_KEY
from candlelake.plans.errors import VerificationError
from candlelake.plans.restatement import (
    RestatementResult,
    get_daily_bars_table,
    get_responses_table,
)
from candlelake.sources.revisions import ACTION_COLUMN, RevisionedTable
from candlelake.sources.vendor_companies import parse_share_counts
from candlelake.workspace import broadcast_if_small, write_and_reload

logger = logging.getLogger(__name__)


def refresh_gold(spark: SparkSession, root: str) -> RestatementResult:
    """Refresh `gold` under `root` from the data written there by `restatement.apply_delivery`."""
    shares = parse_share_counts(get_responses_table(spark, root).read())
    return catch_up(layouts.SILVER.at(spark, f"{root}/silver"), f"{root}/gold", shares)


def catch_up(
    silver_table: RevisionedTable, gold_path: str, shares: DataFrame | None = None
) -> RestatementResult:
    """Update daily gold to match a full backfill from silver's daily bars, rewriting only changed partitions.

    Nothing is written if gold is up to date, and an interrupted run is completed by the next one. Fails without
    modifying the table if it contains days that are missing from silver, or intraday rows.
    """
    table = layouts.GOLD.at(silver_table.spark, gold_path)
    bars_table = get_daily_bars_table(silver_table)
    snapshot_table = RevisionedTable(
        table.spark,
        f"{gold_path}/basis",
        schemas.GOLD_BASIS,
        layouts.DAILY_PARTITION_COLUMNS,
    )
    if orphaned_partitions := table.folders().keys() - bars_table.folders().keys():
        raise VerificationError(
            f"silver no longer has the bars behind the gold rows in {min(orphaned_partitions)}"
        )

    # The snapshot records which gold revision it reflects. Partitions written after that have unknown inputs.
    unsynced_partitions = table.folders(after=snapshot_table.last_batch())
    previous_inputs = snapshot_table.read().filter(
        ~snapshot_table.partition_name().isin(*unsynced_partitions)
    )
    history = bars_table.read()
    shares = None if shares is None else broadcast_if_small(shares)
    current_inputs = gold_staleness.select_gold_inputs(history, shares)
    input_changes = write_and_reload(
        diff_snapshots(previous_inputs, current_inputs, ROW_KEY), "changed-bars"
    )
    outdated_partitions = {
        *snapshot_table.partitions_of(input_changes),
        *unsynced_partitions,
    }
    if not outdated_partitions:
        return RestatementResult(table.newest(), [], 0, 0, 0)

    stale_keys = write_and_reload(
        gold_staleness.stale_bars(current_inputs, input_changes).select(
            *ROW_KEY, *layouts.DAILY_PARTITION_COLUMNS
        ),
        "stale-bars",
    )
    start_date = stale_keys.agg(
        F.min(make_date(*layouts.DAILY_PARTITION_COLUMNS))
    ).first()[0]
    candidate_partitions = {*table.partitions_of(stale_keys), *outdated_partitions}
    unaffected_keys = (
        current_inputs.filter(table.partition_name().isin(*candidate_partitions))
        .select(*ROW_KEY)
        .join(stale_keys, ROW_KEY, "left_anti")
    )
    existing_rows = table.read_partitions(candidate_partitions)
    unaffected_keys = broadcast_if_small(unaffected_keys)
    new_rows = (
        gold_staleness.recompute_stale_rows(history, stale_keys, start_date, shares)
        if start_date
        else table.read_folders([])
    )
    classified_rows = write_and_reload(
        gold_staleness.classify_changes(
            existing_rows.join(unaffected_keys, ROW_KEY, "left_anti"), new_rows
        ),
        "restated",
    )
    action_counts, changed_partitions = _summarise_changes(table, classified_rows)

    if changed_partitions:
        rows = classified_rows.filter(col(ACTION_COLUMN) != "deleted").unionByName(
            existing_rows.join(unaffected_keys, ROW_KEY, "left_semi"), True
        )
        table.replace_partitions(
            table.gathered(
                rows.filter(table.partition_name().isin(*changed_partitions))
            ),
            changed_partitions,
        )
    snapshot_rows = current_inputs.filter(
        snapshot_table.partition_name().isin(*outdated_partitions)
    )
    snapshot_table.replace_partitions(
        snapshot_table.gathered(snapshot_rows), outdated_partitions, table.newest()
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


def refresh_covariations(silver_table: RevisionedTable) -> DataFrame:
    """Refresh and return the table of market covariations per symbol and day, stored alongside silver.

    Days are independent, so only the silver partitions written since the last call are read.
    """
    path = f"{silver_table.path}/covariations"
    silver_revision = silver_table.newest()
    table = RevisionedTable(
        silver_table.spark, path, schemas.COVARIATIONS, layouts.DAILY_PARTITION_COLUMNS
    )
    if pending_partitions := silver_table.folders(after=table.last_batch()):
        daily_covariations = covariation.compute_covariations(
            silver_table.read_partitions(pending_partitions)
        )
        table.replace_partitions(
            table.gathered(daily_covariations), pending_partitions, silver_revision
        )
    return table.read()


def _summarise_changes(
    table: RevisionedTable, classified_rows: DataFrame
) -> tuple[Counter, dict[str, date]]:
    """Return row counts per action and a mapping of changed partitions to their dates."""
    action_counts = Counter()
    changed_partitions = {}
    date_column = make_date(*layouts.DAILY_PARTITION_COLUMNS)
    grouped = classified_rows.groupBy(
        table.partition_name(),
        date_column,
        col("timestamp") == date_column.cast("timestamp_ntz"),
        ACTION_COLUMN,
    )
    for partition, partition_date, is_daily, action, count in (
        grouped.count().filter(col(ACTION_COLUMN) != "kept").collect()
    ):
        if not is_daily:
            raise VerificationError(
                f"{table.path} has intraday rows on {partition_date}, which daily ones would replace"
            )
        action_counts[action] += count
        changed_partitions[partition] = partition_date
    return action_counts, changed_partitions
