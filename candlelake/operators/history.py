"""Time travel over a change log: a table with one row for every upsert or delete of a key."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, max_by, struct, when

from candlelake.functions.times import timestamp_ntz_literal
from candlelake.operators.ordering import latest_per_key

_COMMIT_COLUMNS = ("commit_version", "committed_at", "operation")
DELETE = "DELETE"


@dataclass(frozen=True)
class ChangeLog:
    """A change log with `commit_version`, `committed_at`, `operation`, the `keys` and any value columns.

    A DELETE row removes its key; any other row upserts all its values. Each key appears at most once per version.
    """

    commits: DataFrame
    keys: tuple[str, ...] = ("symbol", "trade_date")

    @property
    def values(self) -> list[str]:
        """The column names, excluding keys and commit metadata."""
        return [
            name
            for name in self.commits.columns
            if name not in (*_COMMIT_COLUMNS, *self.keys)
        ]

    def at_version(self, version: int) -> DataFrame:
        """Return the snapshot as of `version`, with the version that last wrote each row."""
        return self._snapshot(col("commit_version") <= version)

    def at_time(self, as_of: datetime) -> DataFrame:
        """Return the snapshot as of the given time, truncated to the second."""
        return self._snapshot(_is_committed_as_of(as_of))

    def version_at(self, as_of: datetime | None = None) -> int:
        """Return the latest version as of the given time, or the latest overall if omitted."""
        commits_df = (
            self.commits.filter(_is_committed_as_of(as_of)) if as_of else self.commits
        )
        version = commits_df.agg(F.max("commit_version")).first()[0]
        if version is None:
            raise ValueError(f"nothing had been committed by {as_of or 'now'}")
        return version

    def changes(self, start_version: int, end_version: int) -> DataFrame:
        """Return row-level changes in an inclusive version range. Updates emit a pre-image and a post-image."""
        transitions_df = self._steps(col("commit_version") <= end_version)
        images_df = transitions_df.filter(
            col("commit_version") >= start_version
        ).selectExpr(
            "*",
            "stack(2, if(after IS NULL, 'delete', 'update_preimage'), before, "
            "if(before IS NULL, 'insert', 'update_postimage'), after) AS (change_type, image)",
        )
        return images_df.filter("image IS NOT NULL").select(
            "commit_version", "committed_at", "change_type", *self.keys, "image.*"
        )

    def versions(self, limit: int = 50) -> DataFrame:
        """Return the latest versions with their commit time, operation, row metrics and resulting table row count."""
        metrics_df = (
            self._steps(lit(True))
            .groupBy("commit_version")
            .agg(
                F.max("committed_at").alias("committed_at"),
                F.max("operation").alias("operation"),
                expr("count_if(before IS NULL AND after IS NOT NULL) AS rows_inserted"),
                expr(
                    "count_if(before IS NOT NULL AND after IS NOT NULL) AS rows_updated"
                ),
                expr("count_if(before IS NOT NULL AND after IS NULL) AS rows_deleted"),
            )
        )
        # The unpartitioned window is safe because its input has only one row per version.
        row_count = F.sum(expr("rows_inserted - rows_deleted")).over(
            Window.orderBy("commit_version")
        )
        return (
            metrics_df.withColumn("table_rows", row_count)
            .orderBy(desc("commit_version"))
            .limit(limit)
        )

    def compare(self, first_version: int, second_version: int) -> DataFrame:
        """Return one row with both versions' row counts and the number of keys added, removed and changed.

        Schemas are not compared, as all versions of a log share one. For tables that record a schema per
        version, see `plans.catalogue.diff_schema_versions`.
        """
        return self._two_versions(first_version, second_version).selectExpr(
            f"{first_version}L AS first_version",
            f"{second_version}L AS second_version",
            "count(old) AS first_count",
            "count(new) AS second_count",
            "count(new) - count(old) AS difference",
            "count_if(old IS NULL AND new IS NOT NULL) AS added",
            "count_if(old IS NOT NULL AND new IS NULL) AS removed",
            "count_if(old != new) AS changed",
        )

    def difference(self, from_version: int, to_version: int) -> DataFrame:
        """Return the net inserts, updates and deletes from one version to another, with the new values."""
        change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        changed_df = self._two_versions(from_version, to_version).filter(
            "NOT old <=> new"
        )
        return changed_df.selectExpr(
            f"{change_type} AS change_type", *self.keys, "new.*"
        )

    def _state(self) -> Column:
        """Return the row's post-image as a struct of its values, or null for a delete."""
        return when(col("operation") != DELETE, struct(*self.values))

    def _snapshot(self, commit_filter: Column) -> DataFrame:
        latest_df = latest_per_key(
            self.commits.filter(commit_filter), self.keys, ["commit_version"]
        )
        return latest_df.filter(col("operation") != DELETE).select(
            *self.keys, *self.values, "commit_version"
        )

    def _steps(self, commit_filter: Column) -> DataFrame:
        """Return each change with its key's `before` and `after` state. Assumes at most one row per key and version."""
        key_window = Window.partitionBy(*self.keys).orderBy("commit_version")
        states_df = self.commits.filter(commit_filter).select(
            *_COMMIT_COLUMNS, *self.keys, self._state().alias("after")
        )
        return states_df.withColumn("before", lag("after").over(key_window))

    def _two_versions(self, old_version: int, new_version: int) -> DataFrame:
        """Return each key's state at both versions in a single pass over the log."""
        version = col("commit_version")
        return (
            self.commits.filter(version <= max(old_version, new_version))
            .groupBy(*self.keys)
            .agg(
                max_by(self._state(), when(version <= old_version, version)).alias(
                    "old"
                ),
                max_by(self._state(), when(version <= new_version, version)).alias(
                    "new"
                ),
            )
        )


def _is_committed_as_of(as_of: datetime) -> Column:
    return col("committed_at") <= timestamp_ntz_literal(as_of.replace(microsecond=0))
