"""Table version and schema metadata derived solely from stored files."""

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from candlelake import market
from candlelake.functions.times import timestamp_ntz_literal
from candlelake.sources.revisions import RevisionedTable


def describe_versions(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return one row per table version with its commit time, size, partitioning, schema and schema changes.

    Raises `FileNotFoundError` if a path does not contain a table.
    """
    version_dfs = []
    for name, path in paths.items():
        latest_table = RevisionedTable.open(spark, path)
        revisions = latest_table.revisions()
        # File timestamps are subject to clock skew, so use a running maximum to keep them monotonic.
        commit_times = accumulate(map(latest_table.committed_at, revisions), max)
        for previous, revision, commit_time in zip(
            [revisions[0], *revisions], revisions, commit_times
        ):
            table = RevisionedTable.open(spark, path, revision.number)
            added, removed = diff_schema_versions(
                spark, path, previous.number, revision.number
            )
            df = table.read(revision.number)
            metadata = {
                "table_name": lit(name),
                "table_version": lit(revision.number).cast("long"),
                "committed_at": timestamp_ntz_literal(
                    commit_time.astimezone(ZoneInfo(market.TIME_ZONE)).replace(
                        tzinfo=None
                    )
                ),
                "is_latest": lit(revision == revisions[-1]),
                "row_count": count("*"),
                "file_count": lit(len(df.inputFiles())).cast("long"),
                "field_count": lit(len(table.schema)).cast("long"),
                "fields": lit(",".join(field.simpleString() for field in table.schema)),
                "partition_columns": lit(",".join(table.partition_by)),
                "added_fields": lit(",".join(added)),
                "removed_fields": lit(",".join(removed)),
                "schema_changed": lit(bool(added or removed)),
            }
            version_dfs.append(
                df.agg(*(expr.alias(column) for column, expr in metadata.items()))
            )
    return reduce(DataFrame.union, version_dfs)


def diff_schema_versions(
    spark: SparkSession, path: str, from_version: int, to_version: int
) -> tuple[list[str], list[str]]:
    """Return the (added, removed) field names between two versions. A field whose type changed appears in both."""
    old_fields, new_fields = (
        {
            (field.name, field.dataType)
            for field in RevisionedTable.open(spark, path, version).schema
        }
        for version in (from_version, to_version)
    )
    return sorted(name for name, _ in new_fields - old_fields), sorted(
        name for name, _ in old_fields - new_fields
    )
