"""Streaming sinks that keep tables up to date. All tolerate interruption at any point and are idempotent on replay."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from candlelake.operators.ordering import top_n_per_group
from candlelake.sources.tables import Table
from candlelake.streaming.aggregates import MergeableAggregate, WindowedAggregate
from candlelake.streaming.runtime import StreamJob, StreamSettings
from candlelake.streaming.tables import AggregateTable, StreamTable
from candlelake.workspace import broadcast_if_small, materialize, new_temp_path


def append_rows(
    df: DataFrame, name: str, settings: StreamSettings, *partition_by: str
) -> StreamJob:
    """Append every row exactly once using Spark's file sink."""
    table = Table(df.sparkSession, settings.path(name), df.schema, partition_by)
    writer = (
        _observe_row_count(df)
        .writeStream.format(table.file_format)
        .partitionBy(*partition_by)
    )
    return settings.start(writer.option("path", table.path), table)


def print_rows(df: DataFrame, num_rows: int = 10) -> StreamingQuery:
    """Print the first rows of each batch to the console, for inspecting a stream during development."""
    options = {
        "numRows": num_rows,
        "checkpointLocation": new_temp_path(df.sparkSession, "console"),
    }
    return (
        df.writeStream.format("console").outputMode("update").options(**options).start()
    )


def get_stream_table(
    df: DataFrame, name: str, settings: StreamSettings, *partition_by: str
) -> StreamTable:
    """Return the table `name` under the root path, with the schema of `df`."""
    return StreamTable(df.sparkSession, settings.path(name), df.schema, partition_by)


def get_aggregate_table(
    aggregate: MergeableAggregate,
    name: str,
    settings: StreamSettings,
    *partition_by: str,
) -> AggregateTable:
    """Return the table `name` under the root path, with the output schema of `aggregate`."""
    aggregated_df = aggregate.combine(aggregate.parts)
    return AggregateTable(
        aggregated_df.sparkSession,
        settings.path(name),
        aggregated_df.schema,
        partition_by,
        combine=aggregate.combine,
    )


def for_each_batch(
    df: DataFrame,
    tables: Sequence[StreamTable],
    settings: StreamSettings,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamJob:
    """Call `write_batch` with each batch and its ID, compacting `tables` periodically. Return the first table's job."""

    def write_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            for table in tables:
                stack.enter_context(table.as_sole_writer())
            write_batch(batch_df, batch_id)
            for table in tables:
                table.tidy_after(batch_id)

    return settings.start(
        _observe_row_count(df).writeStream.foreachBatch(write_and_compact), tables[0]
    )


def write_aggregate(
    aggregate: MergeableAggregate,
    name: str,
    settings: StreamSettings,
    *partition_by: str,
) -> StreamJob:
    """Aggregate a stream into an `AggregateTable`. The query is stateless and never drops late rows."""
    table = get_aggregate_table(aggregate, name, settings, *partition_by)
    return replace(
        for_each_batch(aggregate.parts, [table], settings, table.fold),
        conclude=table.compact,
    )


def write_windows(
    windows: WindowedAggregate, name: str, settings: StreamSettings
) -> StreamJob:
    """Append each window as it closes in live mode, or aggregate windows incrementally in backlog mode."""
    if settings.lateness:
        return append_rows(windows.closed(settings.lateness), name, settings, "date")
    return write_aggregate(windows.summary(), name, settings, "date")


@dataclass(frozen=True)
class WindowEvaluator:
    """Defines how a stream evaluates each key's windows in event-time order.

    Attributes:
        judge: Computes results from windows. Must return one row per window if `reach` is set. When all results
            are stored, the earlier windows it receives include their result columns.
        reach: The lookback, as the number of preceding windows that a result depends on.
        select: Selects the rows to store, given the new results and the existing rows they replace.
        announce: Callback that receives finalized results and their batch ID. Called again if the batch is replayed.
        outlets: The tables that `announce` writes to.
    """

    judge: Callable[[DataFrame], DataFrame]
    reach: int = 0
    select: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    announce: Callable[[DataFrame, int], None] = lambda results_df, batch_id: None
    outlets: Sequence[StreamTable] = ()

    def to_store(self, results_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the rows to write in place of `existing_df`."""
        return self.select(results_df, existing_df) if self.select else results_df


def evaluate_windows(
    windows: WindowedAggregate,
    evaluator: WindowEvaluator,
    name: str,
    settings: StreamSettings,
) -> StreamJob:
    """Apply `evaluator` to the windows and maintain a table of the results."""
    empty_df = windows.parts.sparkSession.createDataFrame(
        [], windows.closed(None).schema
    )
    table = get_stream_table(evaluator.judge(empty_df), name, settings, "date")
    return (_evaluate_live_windows if settings.lateness else _evaluate_backlog_windows)(
        windows, evaluator, table, name, settings
    )


def _observe_row_count(df: DataFrame) -> DataFrame:
    return df.observe("sink", count("*").alias("output_rows"))


def _evaluate_live_windows(
    windows: WindowedAggregate,
    evaluator: WindowEvaluator,
    table: StreamTable,
    name: str,
    settings: StreamSettings,
) -> StreamJob:
    """Evaluate closed windows. They are final and arrive in order, so a batch needs only each key's latest results."""
    lookback_table = get_stream_table(table.read_folders([]), f"state/{name}", settings)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be evaluated once and in full, even if its output has already been written.
        input_df = materialize(batch_df).withColumn("is_new", lit(True))
        if batch_id <= lookback_table.last_batch():
            return
        if evaluator.reach:
            input_df = input_df.unionByName(
                lookback_table.read(), allowMissingColumns=True
            )
        results_df = evaluator.judge(input_df)
        new_results_df = results_df.filter("is_new") if evaluator.reach else results_df
        if batch_id > table.last_batch():
            table.append(
                evaluator.to_store(new_results_df, table.read_folders([])), batch_id
            )
        evaluator.announce(new_results_df, batch_id)
        if evaluator.reach:
            lookback_df = top_n_per_group(
                results_df, windows.keys, [desc("window_start")], evaluator.reach
            )
            lookback_table.replace_all(lookback_df, batch_id)

    return for_each_batch(
        windows.closed(settings.lateness),
        [table, lookback_table, *evaluator.outlets],
        settings,
        write_batch,
    )


def _evaluate_backlog_windows(
    windows: WindowedAggregate,
    evaluator: WindowEvaluator,
    table: StreamTable,
    name: str,
    settings: StreamSettings,
) -> StreamJob:
    """Evaluate backlog windows. Any batch can update any window, so results are final only when the stream ends.

    The table is still up to date after every batch: each affected key is re-evaluated from its earliest
    updated window onward, and only the date partitions from that point on are rewritten.
    """
    aggregate = windows.summary()
    keys = list(windows.keys)
    aggregate_table = get_aggregate_table(aggregate, f"state/{name}", settings, "date")

    def reevaluate_updated_keys(batch_id: int) -> None:
        last_evaluated_batch = table.last_batch()
        evaluated_revisions = (
            revision.number
            for revision in aggregate_table.revisions()
            if revision.batch_id <= last_evaluated_batch
        )
        new_folders = aggregate_table.folders(
            after=max(evaluated_revisions, default=-1)
        )
        affected_days = [
            day
            for day in aggregate_table.folders()
            if new_folders and day >= min(new_folders)
        ]
        updates_df = aggregate_table.read_folders(
            folder for folders in new_folders.values() for folder in folders
        )
        updated_keys_df = broadcast_if_small(
            updates_df.groupBy(*keys).agg(F.min("window_start").alias("since"))
        )

        def flag_affected_windows(df: DataFrame) -> DataFrame:
            return (
                df.join(updated_keys_df, keys, "left")
                .withColumn("is_new", expr("window_start >= since"))
                .drop("since")
            )

        input_df = flag_affected_windows(
            aggregate_table.read_partitions(affected_days)
        ).filter("is_new")
        if evaluator.reach:
            history_df = flag_affected_windows(
                (aggregate_table if evaluator.select else table).read()
            ).filter("NOT is_new")
            lookback_df = top_n_per_group(
                history_df, keys, [desc("window_start")], evaluator.reach
            )
            input_df = input_df.unionByName(lookback_df, allowMissingColumns=True)
        results_df = evaluator.judge(input_df)
        existing_df = flag_affected_windows(table.read_partitions(affected_days))
        new_results_df = evaluator.to_store(
            results_df.filter("is_new") if evaluator.reach else results_df,
            existing_df.filter("is_new"),
        )
        output_dfs = (
            df.select(*table.schema.names)
            for df in (existing_df.filter("is_new IS NOT TRUE"), new_results_df)
        )
        table.replace_partitions(
            table.gathered(DataFrame.union(*output_dfs)), affected_days, batch_id
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregate_table.fold(batch_df, batch_id)
        if not table.exists():
            table.append(
                evaluator.to_store(
                    evaluator.judge(aggregate_table.read()), table.read()
                ),
                batch_id,
            )
        elif batch_id > table.last_batch():
            reevaluate_updated_keys(batch_id)

    job = for_each_batch(
        aggregate.parts, [table, aggregate_table], settings, write_batch
    )
    return replace(
        job, conclude=lambda: evaluator.announce(table.read(), table.last_batch())
    )
