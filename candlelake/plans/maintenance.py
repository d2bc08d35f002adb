"""Table maintenance: compaction, Z-ordering and retention."""

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, pmod, xxhash64

from candlelake import workspace
from candlelake.functions.times import date_parts
from candlelake.layouts import TableLayout
from candlelake.operators.inventory import DatedTable
from candlelake.operators.zorder import estimate_files_scanned, with_zorder_position
from candlelake.sources.revisions import RevisionedTable
from candlelake.workspace import broadcast_if_small, write_and_reload

logger = logging.getLogger(__name__)

# Sample sizes for estimating file boundaries: the minimum rows per partition, and the rows per output file.
LEAST_SAMPLE_ROWS = 8_192
SAMPLE_ROWS_PER_FILE = 128


@dataclass(frozen=True)
class ClusteringReport:
    """File counts and estimated files scanned per partition for each single-column filter, before and after a rewrite."""

    files_before: int
    files_after: int
    met_before: dict[str, float | None]
    met_after: dict[str, float | None]


def compact(table: RevisionedTable, layout: TableLayout) -> int:
    """Compact fragmented partitions into files near the layout's target size, sorted by its clustering columns.

    A partition that fits in one file is written by one task. Larger ones are range-partitioned, so a skewed
    symbol spans several files and each file covers a distinct range of the clustering columns.
    Returns the number of partitions rewritten; those whose file count would not decrease are skipped.
    The new files are committed as one revision, so an interrupted run leaves the old files active.
    """
    target_file_bytes = layout.file_mb * 2**20
    partition_stats = (
        table.files()
        .groupBy(table.partition_name())
        .agg(count("*"), F.sum("file_size"))
        .collect()
    )
    file_counts = {
        name: (current, math.ceil(size / target_file_bytes))
        for name, current, size in partition_stats
    }
    small_partitions = [
        name for name, (current, target) in file_counts.items() if target == 1 < current
    ]
    # A range may span two partitions, which adds one extra file to each.
    large_partitions = {
        name: target
        for name, (current, target) in file_counts.items()
        if 1 < target < current - 1
    }
    if not small_partitions and not large_partitions:
        return 0

    rows = table.read()
    sort_columns = [*table.partition_by, *layout.cluster_by]
    compacted_rows = rows.filter(table.partition_name().isin(small_partitions))
    compacted_rows = compacted_rows.repartition(
        max(len(small_partitions), 1), *table.partition_by
    )
    if large_partitions:
        large_partition_rows = rows.filter(
            table.partition_name().isin(*large_partitions)
        )
        compacted_rows = compacted_rows.unionByName(
            large_partition_rows.repartitionByRange(
                sum(large_partitions.values()), *sort_columns
            )
        )
    table.replace_partitions(compacted_rows.sortWithinPartitions(*sort_columns))
    logger.info(
        "compacted %d partitions of %s",
        len(small_partitions) + len(large_partitions),
        table.path,
    )
    return len(small_partitions) + len(large_partitions)


def zorder(
    table: RevisionedTable,
    columns: Sequence[str],
    max_files: int,
    min_file_rows: int = 40,
    partitions: Collection[str] | None = None,
) -> ClusteringReport:
    """Z-order the given partitions (all by default) by `columns` to enable data skipping on any of those columns.

    Each partition gets `max_files` files with similar row counts, or fewer if they would fall below `min_file_rows`.
    Data is unchanged. The new files are committed as one revision, so an interrupted run leaves the old files active.
    """

    def read_with_file_metadata() -> DataFrame:
        row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        metadata_columns = {
            "_group": table.partition_name(),
            "data_file": col("_metadata.file_path"),
            "_lot": row_hash,
        }
        return table.read_partitions(partitions).withColumns(metadata_columns)

    rows = read_with_file_metadata()
    partition_stats = (
        rows.groupBy("_group").agg(count("*"), count_distinct("data_file")).collect()
    )
    if not partition_stats:
        return ClusteringReport(0, 0, dict.fromkeys(columns), dict.fromkeys(columns))
    partition_names, row_counts, old_file_counts = zip(*partition_stats)
    file_counts = [
        min(max_files, max(row_count // min_file_rows, 1)) for row_count in row_counts
    ]
    sample_rates = [
        max(LEAST_SAMPLE_ROWS, SAMPLE_ROWS_PER_FILE * file_count) / row_count
        for file_count, row_count in zip(file_counts, row_counts)
    ]
    partition_plans = list(
        zip(partition_names, file_counts, accumulate(file_counts), sample_rates)
    )
    partition_plans = broadcast_if_small(
        table.spark.createDataFrame(
            partition_plans, "_group string, _files int, _end int, _rate double"
        )
    )
    sampled_rows = rows.join(partition_plans, "_group").filter(
        pmod(xxhash64("_lot"), lit(2**40)) < col("_rate") * 2**40
    )
    sample = write_and_reload(
        sampled_rows.select("_group", "_files", "_lot", *columns), "sample"
    )
    files_scanned_before = estimate_files_scanned(rows, sample, columns)

    # A task writes one file per table partition it holds rows for, so assign a partition's files to different tasks.
    num_tasks = min(
        sum(file_counts), max(*file_counts, workspace.partitions(table.spark))
    )
    positioned_rows = with_zorder_position(
        rows, sample, columns, max(file_counts)
    ).join(partition_plans, "_group")
    repartitioned_rows = positioned_rows.withColumn(
        "_task", expr(f"(_end - _file) % {num_tasks}")
    ).repartitionById(num_tasks, "_task")
    table.replace_partitions(
        repartitioned_rows.sortWithinPartitions(*table.partition_by, "_place.z")
    )
    report = ClusteringReport(
        sum(old_file_counts),
        sum(file_counts),
        files_scanned_before,
        estimate_files_scanned(read_with_file_metadata(), sample, columns),
    )
    logger.info("rewrote %s in Z-order: %s", table.path, report)
    return report


def apply_retention(
    source: DatedTable, today: date, live_path: str, archive_path: str
) -> dict[str, int]:
    """Write hot rows to a new live table and cold rows to a new archive, and return the row count per tier.

    Expired rows are excluded. The source is left for its owner to retire once readers have switched over.
    """
    rows = source.rows.withColumns(date_parts(source.date))
    tables = {
        tier: RevisionedTable(
            rows.sparkSession, path, rows.schema, source.layout.partition_by
        )
        for tier, path in (("hot", live_path), ("cold", archive_path))
    }
    for table in tables.values():
        if table.exists():
            raise FileExistsError(
                f"{table.path} exists, and may hold rows that have expired since"
            )
    row_counts = {
        tier: table.append(table.gathered(rows.filter(source.tier(today) == tier)))
        for tier, table in tables.items()
    }
    logger.info("retention of %s on %s: %s", source.name, today, row_counts)
    return row_counts
