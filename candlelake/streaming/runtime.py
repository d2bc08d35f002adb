"""Runtime settings and job handles for streaming queries."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlelake.sources import filesystem
from candlelake.sources.tables import Table
from candlelake.streaming.totals import RunningTotals, track_progress
from candlelake.workspace import session_settings

# Keep state on disk in RocksDB and checkpoint only each batch's changes, unless the session overrides these settings.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query with its output table, persistent progress counters and completion callback."""

    query: StreamingQuery
    table: Table
    progress: RunningTotals
    conclude: Callable[[], None] = lambda: None

    def finish(self) -> DataFrame:
        """Await termination, run the completion callback and return the output table. Raise if the query failed."""
        self.query.awaitTermination()
        self._catch_up()
        self.conclude()
        return self.table.read()

    def status(self) -> dict:
        """Return whether the query is active, its error, and its input, output and late row counts across all runs."""
        self._catch_up()
        totals = self.progress.read()
        error = self.query.exception()
        counts = {
            name: totals[name]
            for name in ("batches", "input_rows", "output_rows", "late_rows", *totals)
        }
        return {"active": self.query.isActive, "error": error and str(error), **counts}

    def _catch_up(self) -> None:
        """Record the batches whose progress events have not reached the listener yet."""
        for batch_progress in self.query.recentProgress:
            self.progress.add_progress(batch_progress)


@dataclass(frozen=True)
class StreamSettings:
    """Storage, watermark and trigger settings for streaming queries.

    Restarting a stream with the same `root` resumes it. A table is tied to its checkpoint, so use a new root
    to start from scratch or to switch between live and backlog processing.

    Attributes:
        lateness: The watermark delay: how long a window accepts late data before it is finalized. With None, no
            row is late and the query is stateless: each batch appends its partial aggregates to the table.
        trigger: The micro-batch trigger interval. With None, the stream processes all available data and stops.
        state_partitions: The stream's number of shuffle partitions, which cannot change after its first run.
            Defaults to the session setting.
    """

    root: str
    lateness: str | None = "2 minutes"
    trigger: str | None = "10 seconds"
    state_partitions: int | None = None

    @classmethod
    def for_backlog(cls, root: str) -> "StreamSettings":
        """Return settings that process all stored messages, regardless of their order, and then stop."""
        return cls(root, lateness=None, trigger=None)

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.root}/{name}"

    def start(self, writer: DataStreamWriter, table: Table) -> StreamJob:
        """Start the query that writes `table`, with its own checkpoint and, by default, the RocksDB state store."""
        name = table.path.removeprefix(f"{self.root}/")
        trigger_options = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        checkpoint = f"{self.root}/checkpoints/{name}"
        writer = writer.trigger(**trigger_options).option(
            "checkpointLocation", checkpoint
        )
        spark_conf = {
            key: table.spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            spark_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        checkpoint_files = filesystem.matching(
            table.spark, checkpoint, "{offsets,commits,state}/*"
        )
        if has_only_temp_offsets := checkpoint_files and all(
            path.startswith("offsets/.") for path in checkpoint_files
        ):
            # Stopping during the first offset write leaves a hidden temp file, which Spark treats as a corrupt log.
            spark_conf["spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart"] = (
                "false"
            )
        progress = track_progress(table.spark, table.path, self.path(f"totals/{name}"))
        # These settings have no per-query options; the query copies the session config at startup.
        with session_settings(table.spark, spark_conf):
            query = writer.queryName(table.path).start()
            # Only the checkpoint check reads the original session's config. It runs on the query thread, so wait for it.
            while (
                has_only_temp_offsets
                and query.isActive
                and query.status["message"].startswith("Initializing")
            ):
                time.sleep(0.01)
        return StreamJob(query, table, progress)
