"""Tables that streams write incrementally. Each micro-batch writes only its own data."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from candlelake.sources import filesystem
from candlelake.sources.revisions import RevisionedTable, Version

# The compaction interval in batches, and the soft limit on folders per partition.
TIDY_EVERY = 16
MAX_FOLDERS = 512


@dataclass
class _ListingCache:
    is_trusted: bool = False
    by_pattern: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class StreamTable(RevisionedTable):
    """A table that gets one revision per batch and automatically compacts and expires old revisions."""

    _written: set[str] = field(default_factory=set, init=False)
    _doomed: set[str] = field(default_factory=set, init=False)
    _memory: _ListingCache = field(default_factory=_ListingCache, init=False)

    @contextmanager
    def as_sole_writer(self) -> Iterator[None]:
        """Use cached file listings for the duration of a batch, assuming there are no other writers.

        The table is listed in full once. After that only new revisions are listed, however long the history grows.
        """
        self._memory.is_trusted = True
        try:
            yield
        finally:
            self._memory.is_trusted = False

    def tidy_after(self, batch_id: int) -> None:
        """Periodically compact partitions that have grown by 50%, or are inactive and split across many folders.

        This limits write amplification and keeps a single late row from triggering a rewrite of an old partition.
        """
        if (batch_id + 1) % TIDY_EVERY:
            return
        recent_revisions = {
            f"revision={revision.number}" for revision in self.revisions()[-TIDY_EVERY:]
        }

        def should_compact(folders: list[str]) -> bool:
            if folders[-1].partition("/")[0] not in recent_revisions:
                return len(folders) >= TIDY_EVERY
            base_size, *delta_sizes = (
                filesystem.size(self.spark, f"{self.path}/{folder}")
                for folder in folders
            )
            return 2 * sum(delta_sizes) >= base_size or len(folders) >= MAX_FOLDERS

        self.compact(should_compact)
        self._retire()

    def compact(self, should_compact: Callable[[list[str]], bool] = bool) -> None:
        """Rewrite each multi-folder partition that matches `should_compact` (all by default) as a single folder."""
        partitions = (
            folders
            for folders in self.folders().values()
            if len(folders) > 1 and should_compact(folders)
        )
        if folders_to_compact := [
            folder for folders in partitions for folder in folders
        ]:
            self.replace_partitions(
                self._joined(self.read_folders(folders_to_compact)),
                batch_id=self.last_batch(),
            )

    def _joined(self, parts: DataFrame) -> DataFrame:
        return self.gathered(parts)

    def _retire(self) -> None:
        """Delete revisions written by this run that were already superseded at the previous call.

        The delay lets in-flight reads finish. Revisions from earlier runs are left for the table owner to clean up.
        """
        for revision in self._doomed:
            filesystem.remove(self.spark, f"{self.path}/{revision}")
        for pattern, paths in self._memory.by_pattern.items():
            self._memory.by_pattern[pattern] = [
                path for path in paths if path.partition("/")[0] not in self._doomed
            ]
        self._written.difference_update(self._doomed)
        active_revisions = {
            folder.partition("/")[0]
            for folders in self.folders().values()
            for folder in folders
        }
        active_revisions.update(
            f"revision={latest.number}" for latest in self.revisions()[-1:]
        )
        self._doomed.clear()
        self._doomed.update(self._written - active_revisions)

    def _new_revision(self) -> str:
        self._written.add(revision := super()._new_revision())
        return revision

    def _mark_complete(self, revision: str, kind: str) -> None:
        super()._mark_complete(revision, kind)
        for pattern, paths in list(self._memory.by_pattern.items()):
            self._memory.by_pattern[pattern] = paths + super()._list(
                pattern.replace("revision=*", revision)
            )

    def _partition_folders(
        self, revisions: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        return super()._partition_folders(
            revisions, None if self._memory.is_trusted else partitions
        )

    def _list(self, pattern: str) -> list[str]:
        if not (self._memory.is_trusted and pattern.startswith("revision=*")):
            return super()._list(pattern)
        if pattern not in self._memory.by_pattern:
            self._memory.by_pattern[pattern] = super()._list(pattern)
        return self._memory.by_pattern[pattern]


@dataclass(frozen=True)
class AggregateTable(StreamTable):
    """A table that stores one folder of partial aggregates per batch. `combine` merges them by key.

    The grouping keys must determine the partition. Partitions with multiple folders are merged on read.
    """

    combine: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's partial aggregates, unless the batch has already been committed."""
        if batch_id > self.last_batch():
            self.append(self.combine(batch_df), batch_id)

    def read_partitions(
        self, names: Collection[str] | None, revision: Version | None = None
    ) -> DataFrame:
        """Read the given partitions, merging partial aggregates into one row per key."""
        partitions = self.folders(revision, names).values()
        compacted_df = self.read_folders(
            folders[0] for folders in partitions if len(folders) == 1
        )
        folders_to_merge = [
            folder for folders in partitions if len(folders) > 1 for folder in folders
        ]
        return (
            compacted_df.unionByName(self.combine(self.read_folders(folders_to_merge)))
            if folders_to_merge
            else compacted_df
        )

    def _joined(self, parts: DataFrame) -> DataFrame:
        return self.combine(parts)
