"""Cumulative stream metrics that survive restarts. Spark only retains the last 100 batches of the current run."""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from candlelake.sources import filesystem


class RunningTotals:
    """Cumulative batch counters, persisted to a small file in `folder`. Adding a batch takes constant time.

    Each batch writes a new file before deleting the previous one, so an interruption always leaves a complete file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._lock = threading.Lock()
        self._latest: tuple[int, dict[str, int]] | None = None
        self._own_file: str | None = None

    def read(self) -> Counter:
        """Return the current totals, including the number of `batches`."""
        with self._lock:
            return Counter((self._latest or self._stored())[1])

    def add(self, batch_id: int, counts: Mapping[str, int]) -> None:
        """Add a batch's counts, unless this batch or a later one has already been recorded."""
        with self._lock:
            last_batch_id, previous_totals = self._latest or self._stored()
            if batch_id <= last_batch_id:
                return
            totals = Counter(previous_totals)
            totals.update(counts, batches=1)
            file = f"{self._folder}/{batch_id:012}-{uuid.uuid4().hex}.json"
            filesystem.write_text(self._spark, file, json.dumps(totals))
            previous_file, self._own_file, self._latest = (
                self._own_file,
                file,
                (batch_id, totals),
            )
            if previous_file:
                filesystem.remove(self._spark, previous_file)

    def add_progress(self, progress: StreamingQueryProgress) -> None:
        """Add a batch's input row count, its count of rows dropped by the watermark, and its observed integer metrics."""
        if "addBatch" not in progress.durationMs:
            # Idle queries also report progress, using the ID of the next batch.
            return
        observed_metrics = (
            metric
            for row in progress.observedMetrics.values()
            for metric in row.asDict().items()
        )
        counts = {
            name: value for name, value in observed_metrics if isinstance(value, int)
        }
        late_row_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        self.add(
            progress.batchId,
            counts | {"input_rows": progress.numInputRows, "late_rows": late_row_count},
        )

    def _stored(self) -> tuple[int, dict[str, int]]:
        for name in reversed(filesystem.matching(self._spark, self._folder, "*.json")):
            if (
                text := filesystem.read_text(self._spark, f"{self._folder}/{name}")
            ).endswith("}"):
                return int(name.partition("-")[0]), json.loads(text)
        return -1, {}


def track_progress(spark: SparkSession, query_name: str, folder: str) -> RunningTotals:
    """Register the named query so that its future progress is added to the totals in `folder`.

    Spark reports progress after committing a batch, so a batch interrupted by a crash or shutdown may not be counted.
    """
    totals = _get_progress_listener(spark).streams[query_name] = RunningTotals(
        spark, folder
    )
    return totals


class _ProgressListener(StreamingQueryListener):
    def __init__(self):
        self.streams: dict[str, RunningTotals] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: queries are registered before they start."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if totals := self.streams.get(event.progress.name):
            totals.add_progress(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """No-op: a query stays registered until a restart replaces its entry."""


@cache
def _get_progress_listener(spark: SparkSession) -> _ProgressListener:
    """Return the session's shared listener. One is enough because every listener receives every event."""
    spark.streams.addListener(listener := _ProgressListener())
    return listener
