"""A versioned table with atomic commits and immutable data files."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from candlelake import market
from candlelake.sources import filesystem
from candlelake.sources.tables import Table

# Optional column recording how an edit affected each row: inserted, updated or kept.
ACTION_COLUMN = "edit_action"

# A revision number, or an exchange-local timestamp that selects the latest revision as of the start of that second.
Version = int | datetime

_COMPLETE = "_COMPLETE"
_EMPTY = "_EMPTY"
_DEFINITION_FILE = "_definition.json"


class Revision(NamedTuple):
    """A committed write. `batch_id` is the source micro-batch ID or upstream table revision, or -1 if none."""

    number: int
    appends: bool
    batch_id: int
    marker: str


@dataclass(frozen=True)
class RevisionedTable(Table):
    """A table where each write goes to a new `revision=N` folder and is committed by an empty marker file.

    A revision either appends to its partitions or overwrites them. Readers build each partition from its latest
    committed overwrite and subsequent appends, so an interrupted write is never visible. Earlier revisions stay
    readable until the table owner deletes the `superseded` folders. Use numeric or date partition columns.

    Attributes:
        commit_time: Exchange-local timestamp to record for new revisions, overriding the actual commit time.
    """

    commit_time: datetime | None = field(default=None, kw_only=True)

    @staticmethod
    def open(
        spark: SparkSession, path: str, revision: Version | None = None
    ) -> "RevisionedTable":
        """Open the table at `path` with the schema and partitioning of `revision`, by default the latest."""
        schemaless_table = RevisionedTable(spark, path, StructType())
        if not (history := schemaless_table.revisions(revision)):
            raise FileNotFoundError(f"there is no table at {path}")
        metadata = schemaless_table._noted(history[-1].number)
        schema = StructType.fromJson(metadata["schema"])
        return RevisionedTable(
            spark, path, schema, tuple(metadata["partition_by"]), metadata["format"]
        )

    def exists(self) -> bool:
        """Return whether the table has a committed revision."""
        return bool(self.revisions())

    def revisions(self, as_of: Version | None = None) -> list[Revision]:
        """List committed revisions, oldest first, optionally up to and including `as_of`."""
        history = []
        for marker in self._list(f"revision=*/{_COMPLETE}.*"):
            mode, batch_id = marker.split(".")[1:]
            history.append(
                Revision(
                    _parse_revision_number(marker),
                    mode == "append",
                    int(batch_id),
                    marker,
                )
            )
        history.sort()
        if isinstance(as_of, datetime):
            cutoff = as_of.replace(microsecond=0, tzinfo=ZoneInfo(market.TIME_ZONE))
            while history and self.committed_at(history[-1]) > cutoff:
                history.pop()
        elif as_of is not None:
            while history and history[-1].number != as_of:
                history.pop()
        if as_of is not None and not history:
            raise ValueError(f"{self.path} has no complete revision {as_of}")
        return history

    def newest(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        return max((revision.number for revision in self.revisions()), default=-1)

    def committed_at(self, revision: Revision) -> datetime:
        """Return a revision's recorded commit time, falling back to its marker file's modification time."""
        if commit_time := self._noted(revision.number).get("commit_time"):
            return datetime.fromisoformat(commit_time).replace(
                tzinfo=ZoneInfo(market.TIME_ZONE)
            )
        return filesystem.get_modification_time(
            self.spark, f"{self.path}/{revision.marker}"
        )

    def last_batch(self) -> int:
        """Return the highest committed `batch_id`, which streams use to detect replayed batches."""
        return max((revision.batch_id for revision in self.revisions()), default=-1)

    def folders(
        self,
        revision: Version | None = None,
        partitions: Collection[str] | None = None,
        after: int = -1,
    ) -> dict[str, list[str]]:
        """Map each partition to its data folders, oldest first and relative to the table path.

        `partitions` restricts the result to those partitions, and `after` restricts it to later revisions.
        """
        is_append = {
            commit.number: commit.appends
            for commit in self.revisions(revision)
            if commit.number > after
        }
        by_partition = defaultdict(list)
        for folder in sorted(
            self._partition_folders("revision=*", partitions) if is_append else [],
            key=_parse_revision_number,
        ):
            if (number := _parse_revision_number(folder)) in is_append:
                partition = folder.partition("/")[2]
                by_partition[partition] = (
                    [*by_partition[partition], folder]
                    if is_append[number]
                    else [folder]
                )
        return {
            name: paths
            for name, paths in by_partition.items()
            if partitions is None or name in partitions
        }

    def superseded(self) -> list[str]:
        """List the folders used only by earlier revisions or aborted writes."""
        latest = self.newest()
        current = {folder for folders in self.folders().values() for folder in folders}
        older = (
            folder
            for folder in self._partition_folders("revision=*")
            if _parse_revision_number(folder) < latest
        )
        return [folder for folder in older if folder not in current]

    def read(self, revision: Version | None = None) -> DataFrame:
        """Read the table as of a revision or timestamp, by default the latest revision."""
        return self.read_partitions(None, revision)

    def read_partitions(
        self, names: Collection[str] | None, revision: Version | None = None
    ) -> DataFrame:
        """Read the named partitions, or all partitions if `names` is None."""
        return self.read_folders(
            folder
            for folders in self.folders(revision, names).values()
            for folder in folders
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders, as listed by `folders()`."""
        return self._load(folders).selectExpr(*self.schema.names)

    def read_with_actions(self) -> DataFrame:
        """Read all rows with the `action` the latest revision applied to each: inserted, updated or kept."""
        df = self._load(
            folder for folders in self.folders().values() for folder in folders
        )
        action = when(col("revision") == self.newest(), col(ACTION_COLUMN))
        return df.select(
            *self.schema.names, coalesce(action, lit("kept")).alias("action")
        )

    def append(self, rows: DataFrame, batch_id: int = -1) -> int:
        """Append `rows` in a new revision and return the row count."""
        return self._commit(rows, f"append.{batch_id}")

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str] = (), batch_id: int = -1
    ) -> int:
        """Overwrite the partitions present in `rows` in a new revision and return the row count.

        Any partition listed in `partitions` that receives no rows is truncated.
        """
        return self._commit(rows, f"replace.{batch_id}", partitions)

    def replace_all(self, rows: DataFrame, batch_id: int = -1) -> int:
        """Overwrite the whole table with `rows` in a new revision and return the row count."""
        return self.replace_partitions(rows, self.folders(), batch_id)

    def _commit(
        self, rows: DataFrame, marker_suffix: str, partitions: Collection[str] = ()
    ) -> int:
        revision = self._new_revision()
        folder = f"{self.path}/{revision}"
        action_columns = [ACTION_COLUMN] if ACTION_COLUMN in rows.columns else []
        row_count = self._save(
            rows.selectExpr(*self.schema.names, *action_columns),
            folder,
            "errorifexists",
        )
        target_folders = {
            f"{revision}/{partition}" for partition in partitions if partition
        }
        for empty_folder in target_folders.difference(
            self._partition_folders(revision)
        ):
            filesystem.create_marker(self.spark, f"{self.path}/{empty_folder}/{_EMPTY}")
        filesystem.write_text(
            self.spark, f"{folder}/{_DEFINITION_FILE}", json.dumps(self._definition())
        )
        self._mark_complete(revision, marker_suffix)
        return row_count

    def _mark_complete(self, revision: str, marker_suffix: str) -> None:
        filesystem.create_marker(
            self.spark, f"{self.path}/{revision}/{_COMPLETE}.{marker_suffix}"
        )

    def _definition(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "format": self.file_format,
            "commit_time": self.commit_time and self.commit_time.isoformat(),
        }

    def _noted(self, number: int) -> dict:
        return json.loads(
            filesystem.read_text(
                self.spark, f"{self.path}/revision={number}/{_DEFINITION_FILE}"
            )
        )

    def _new_revision(self) -> str:
        return f"revision={max(map(_parse_revision_number, self._list('revision=*')), default=-1) + 1}"

    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema))
            .add(ACTION_COLUMN, "string")
            .add("revision", "integer")
        )

    def _load(self, folders: Iterable[str]) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self._stored_schema())
            .options(**self._options)
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (reader.option("basePath", self.path) if paths else reader).load(paths)

    def _partition_folders(
        self, revision_glob: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List partition folders under `revision_glob`: all by default, or a superset of those in `partitions`."""
        if partitions is None or not self.partition_by:
            return self._list(
                "/".join([revision_glob, *(f"{name}=*" for name in self.partition_by)])
            )
        levels = zip(*(name.split("/") for name in partitions))
        level_globs = ("{" + ",".join(sorted(set(level))) + "}" for level in levels)
        return self._list("/".join([revision_glob, *level_globs])) if partitions else []

    def _list(self, pattern: str) -> list[str]:
        return filesystem.matching(self.spark, self.path, pattern)


def overwrite_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at `path` with `rows` and read it back."""
    table = RevisionedTable(rows.sparkSession, path, rows.schema)
    table.replace_all(rows)
    return table.read()


def _parse_revision_number(path: str) -> int:
    return int(path.split("/")[0].removeprefix("revision="))
