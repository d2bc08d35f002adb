"""Diffs, change feeds and rollback for versioned tables. A version is specified by number or timestamp."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from candlelake.operators.differences import find_changed_buckets, diff_snapshots
from candlelake.plans.errors import VerificationError
from candlelake.sources.revisions import RevisionedTable, Version

logger = logging.getLogger(__name__)


def diff_versions(
    table: RevisionedTable,
    old_version: Version | None,
    new_version: Version,
    keys: Sequence[str],
) -> DataFrame:
    """Return the row-level changes between two versions, without reading unchanged partitions.

    If `old_version` is None, compare against an empty table. See `diff_snapshots` for the output format.
    """
    old_folders = {} if old_version is None else table.folders(old_version)
    new_folders = table.folders(new_version)
    changed_partitions = _find_changed_partitions(old_folders, new_folders)
    folders_to_read = (
        [
            folder
            for partition in changed_partitions
            for folder in folders.get(partition, [])
        ]
        for folders in (old_folders, new_folders)
    )
    return diff_snapshots(*map(table.read_folders, folders_to_read), keys)


def read_change_feed(
    table: RevisionedTable,
    start_version: Version,
    end_version: Version,
    keys: Sequence[str],
) -> DataFrame:
    """Return the row-level changes of each commit in the inclusive version range, tagged with `commit_version`."""
    version_numbers = [revision.number for revision in table.revisions(end_version)]
    start_number = table.revisions(start_version)[-1].number
    if start_number > version_numbers[-1]:
        raise ValueError(f"version {start_version} comes after {end_version}")
    commit_diffs = (
        diff_versions(table, previous, number, keys).selectExpr(
            f"{number}L AS commit_version", "*"
        )
        for previous, number in zip([None, *version_numbers], version_numbers)
        if number >= start_number
    )
    return reduce(DataFrame.union, commit_diffs)


def roll_back(
    table: RevisionedTable, target_version: Version, run_time: datetime | None = None
) -> int:
    """Restore an earlier version's data and schema as a new commit, verify it, and return the new version number.

    Only partitions that changed since the target version are rewritten. All earlier versions remain readable.
    """
    target_number = table.revisions(target_version)[-1].number
    table = replace(
        table,
        schema=RevisionedTable.open(table.spark, table.path, target_number).schema,
        commit_time=run_time,
    )
    changed_partitions = _find_changed_partitions(
        table.folders(target_number), table.folders()
    )
    table.replace_partitions(
        table.gathered(table.read_partitions(changed_partitions, target_number)),
        changed_partitions,
    )

    partitions_to_verify = _find_changed_partitions(
        table.folders(target_number), table.folders()
    )
    snapshots = table.read_partitions(
        partitions_to_verify, target_number
    ), table.read_partitions(partitions_to_verify)
    if not find_changed_buckets(*snapshots, keys=[], buckets=1).isEmpty():
        raise VerificationError(
            f"{table.path} differs from version {target_number} after it was rolled back"
        )
    logger.info(
        "rolled %s back to version %d by rewriting %d partitions",
        table.path,
        target_number,
        len(changed_partitions),
    )
    return table.newest()


def _find_changed_partitions(
    old_folders: dict[str, list[str]], new_folders: dict[str, list[str]]
) -> list[str]:
    return [
        partition
        for partition in old_folders | new_folders
        if old_folders.get(partition) != new_folders.get(partition)
    ]
