"""Row-level merge, delete, update and restore operations. Each rewrites only the affected partitions.

If a table has an `updated_at` column, it is set to the operation's time on every inserted or updated row.
Passing `run_time` commits a version with that timestamp, even if no rows change.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from candlelake.functions.times import now, timestamp_ntz_literal
from candlelake.operators.history import DELETE, ChangeLog
from candlelake.operators.ordering import latest_per_key
from candlelake.plans.errors import VerificationError
from candlelake.sources.buckets import BucketedTable
from candlelake.sources.revisions import ACTION_COLUMN, RevisionedTable
from candlelake.sources.tables import Table
from candlelake.workspace import materialize

logger = logging.getLogger(__name__)

UPDATED_AT = "updated_at"


@dataclass(frozen=True)
class EditReport:
    """Counts of the rows changed by an edit, and the table's row count afterwards."""

    table_rows: int
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def merge(
    table: RevisionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    run_time: datetime | None = None,
) -> EditReport:
    """Upsert `source_df` into the table on `keys`, which must determine the partition.

    Source rows are deduplicated by key, keeping the highest by `order_by`. Rows with a null in any key column
    never match and are all inserted. Values are cast to the table's types; an invalid cast fails the job.
    """
    timestamped_df = source_df.withColumns(_updated_at_assignment(table, run_time))
    replace(table, commit_time=run_time).replace_partitions(
        build_merged_partitions(table, timestamped_df, keys, order_by)
    )
    return _build_edit_report(table)


def build_merged_partitions(
    table: RevisionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Build the partitions that `merge` writes. Existing rows are not shuffled if the table is bucketed by `keys`."""
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    deduped_df = latest_per_key(
        source_df.filter(~has_null_key), keys, order_by
    ).unionByName(source_df.filter(has_null_key))
    incoming_df = deduped_df.select(
        *(col(field.name).cast(field.dataType) for field in table.schema)
    )
    existing_df = table.read_alongside(source_df)
    is_bucketed_by_keys = isinstance(table, BucketedTable) and set(
        table.bucket_by
    ) == set(keys)

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.filter(~has_null_key).select(
            *keys, struct(*table.schema.names).alias(alias)
        )

    action_sql = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    joined_df = (
        pack_rows(existing_df, "old")
        .join(
            (
                table.gathered(pack_rows(incoming_df, "new"))
                if is_bucketed_by_keys
                else pack_rows(incoming_df, "new")
            ),
            list(keys),
            "full",
        )
        .selectExpr(
            "coalesce(new, old) AS survivor", f"{action_sql} AS {ACTION_COLUMN}"
        )
        .select("survivor.*", ACTION_COLUMN)
    )
    # Rows with null keys bypass the join: they never match and would all be shuffled to one task.
    null_key_df = (
        existing_df.selectExpr("*", f"'kept' AS {ACTION_COLUMN}")
        .union(incoming_df.selectExpr("*", "'inserted'"))
        .filter(has_null_key)
    )
    merged_df = joined_df.unionByName(null_key_df)
    return merged_df if is_bucketed_by_keys else table.gathered(merged_df)


def delete_where(
    table: RevisionedTable, condition: str, run_time: datetime | None = None
) -> EditReport:
    """Delete rows matching a SQL condition. Rows where it evaluates to null are kept."""
    df = table.read()
    should_delete = expr(f"({condition}) IS TRUE")
    delete_counts = dict(
        df.filter(should_delete).groupBy(table.partition_name()).count().collect()
    )
    if delete_counts or run_time:
        remaining_df = df.filter(
            table.partition_name().isin(*delete_counts) & ~should_delete
        )
        replace(table, commit_time=run_time).replace_partitions(
            remaining_df, delete_counts
        )
    return _build_edit_report(
        table, changed=bool(delete_counts), deleted=sum(delete_counts.values())
    )


def update_where(
    table: RevisionedTable,
    condition: str,
    assignments: Mapping[str, str],
    run_time: datetime | None = None,
) -> EditReport:
    """Update rows matching a SQL condition. All SQL `assignments` are evaluated against the pre-update values."""
    df = table.read()
    should_update = expr(f"({condition}) IS TRUE")
    new_values = _updated_at_assignment(table, run_time) | {
        name: expr(sql) for name, sql in assignments.items()
    }
    update_exprs = {
        name: when(should_update, value.cast(table.schema[name].dataType)).otherwise(
            col(name)
        )
        for name, value in new_values.items()
    }
    partitions = table.partitions_of(df.filter(should_update))
    if partitions or run_time:
        update_exprs[ACTION_COLUMN] = when(should_update, "updated").otherwise("kept")
        updated_df = df.withColumns(update_exprs)
        if set(assignments) & set(table.partition_by):
            # Updating a partition column can move rows, so rewrite the destination partitions too.
            partitions += table.partitions_of(
                updated_df.filter(col(ACTION_COLUMN) == "updated")
            )
        affected_df = updated_df.filter(table.partition_name().isin(partitions))
        replace(table, commit_time=run_time).replace_partitions(affected_df, partitions)
    return _build_edit_report(table, changed=bool(partitions))


def restore(
    history_table: Table, target: int | datetime, run_time: datetime
) -> DataFrame:
    """Restore an earlier version, given by number or timestamp, by appending a new version to the change log.

    Existing versions are unchanged. Returns the new version's inserts, updates and deletes.
    """
    change_log = ChangeLog(history_table.read())
    latest_version = change_log.version_at()
    version = change_log.version_at(target) if isinstance(target, datetime) else target
    if not 0 <= version <= latest_version:
        raise ValueError(
            f"cannot restore version {version}: the latest is {latest_version}"
        )
    changes_df = materialize(
        change_log.difference(latest_version, version).selectExpr(
            f"{latest_version + 1}L AS commit_version", "*"
        )
    )
    operation = when(col("change_type") == "delete", DELETE).otherwise("RESTORE")
    history_table.append(
        changes_df.withColumns(
            {"operation": operation, "committed_at": timestamp_ntz_literal(run_time)}
        )
    )

    diff = ChangeLog(history_table.read()).compare(version, latest_version + 1).first()
    if diff.added or diff.removed or diff.changed:
        raise VerificationError(
            f"the restored table differs from version {version}: {diff}"
        )
    logger.info(
        "restored version %d of %s with %d rows",
        version,
        history_table.path,
        diff.second_count,
    )
    return changes_df


def _updated_at_assignment(
    table: RevisionedTable, run_time: datetime | None
) -> dict[str, Column]:
    return (
        {UPDATED_AT: timestamp_ntz_literal(run_time) if run_time else now()}
        if UPDATED_AT in table.schema.names
        else {}
    )


def _build_edit_report(
    table: RevisionedTable, changed: bool = True, deleted: int = 0
) -> EditReport:
    action_counts = dict(table.read_with_actions().groupBy("action").count().collect())
    change_counts = {
        action: action_counts.get(action, 0)
        for action in ("inserted", "updated")
        if changed
    }
    report = EditReport(sum(action_counts.values()), deleted=deleted, **change_counts)
    logger.info("%s: %s", table.path, report)
    return report
