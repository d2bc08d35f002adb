"""Ingest landed data into the lake."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from candlelake import layouts, market
from candlelake.functions.times import date_parts
from candlelake.layouts import TableLayout
from candlelake.operators import bronze, quality
from candlelake.operators.conformance import (
    SchemaChange,
    conform_to_schema,
    check_schema_evolution,
)
from candlelake.operators.quality_rules import bronze_rules
from candlelake.plans.errors import VerificationError
from candlelake.sources.revisions import RevisionedTable
from candlelake.sources.tables import Table
from candlelake.workspace import broadcast_if_small, materialize

logger = logging.getLogger(__name__)

MIN_BATCH_SCORE = 0.5


@dataclass(frozen=True)
class IngestionResult:
    """The target and rejects tables of a load, with the number of records written to each."""

    table: Table
    rejects: Table
    accepted: int
    rejected: int

    def ledger(self) -> DataFrame:
        """Return the union of both tables, including the `missing_fields` and `accepted` columns."""
        accepted_rows = self.table.read().withColumns(
            {"missing_fields": lit(""), "accepted": lit(True)}
        )
        return accepted_rows.unionByName(self.rejects.read())


def ingest_points(
    points: DataFrame,
    bronze_path: str,
    min_score: float = MIN_BATCH_SCORE,
    market_type: str = bronze.UNKNOWN,
) -> DataFrame:
    """Append batches scoring at least `min_score` to bronze. Each batch is accepted or rejected as a whole.

    Points already in the table are skipped, so the job is idempotent and safe to restart. Returns one row
    per batch with its quality result and the number of its rows now in the table.
    """
    table = layouts.BRONZE.at(points.sparkSession, bronze_path)
    batch_results = materialize(
        quality.evaluate_rules(points, bronze_rules(), by=["batch_id"]).selectExpr(
            "batch_id",
            "total_records AS records",
            "failed_rules",
            "quality_score",
            f"quality_score >= {min_score} AS accepted",
        )
    )
    rejected_batches = broadcast_if_small(
        batch_results.filter("NOT accepted").select("batch_id")
    )
    new_points = points.join(rejected_batches, "batch_id", "left_anti").withColumns(
        date_parts("data_timestamp")
    )
    duplicate_count = 0
    if table.exists():
        existing_ids = table.read_alongside(new_points).selectExpr(
            "sequence_id AS point_id"
        )
        duplicate_ids = materialize(
            new_points.select("point_id").join(existing_ids, "point_id", "left_semi")
        )
        new_points = new_points.join(duplicate_ids.distinct(), "point_id", "left_anti")
        duplicate_count = duplicate_ids.count()
    # The raw JSON is as large as the rest of the row, so it is added only after the shuffle.
    appended_count = table.append(
        bronze.to_bronze(table.gathered(new_points), market_type=market_type)
    )
    accepted_count = (
        batch_results.filter("accepted").agg(zeroifnull(F.sum("records"))).first()[0]
    )
    if duplicate_count + appended_count != accepted_count:
        raise VerificationError(
            f"{bronze_path} holds {duplicate_count + appended_count} of the {accepted_count} accepted points"
        )
    logger.info("appended %d points to %s", appended_count, bronze_path)
    return batch_results.withColumn("records_written", expr("if(accepted, records, 0)"))


def ingest_signals(
    signals: DataFrame,
    path: str,
    rejects_path: str,
    run_time: datetime,
    source: str = "strategy",
) -> IngestionResult:
    """Append complete signal records to the signals table and incomplete ones to the rejects table."""
    records = bronze.with_lineage(signals, "signal_time", source, run_time)
    return _ingest_records(records, layouts.SIGNALS, path, rejects_path)


def ingest_risk_events(
    events: DataFrame,
    path: str,
    rejects_path: str,
    run_time: datetime,
    source: str = market.RISK_SOURCE,
) -> IngestionResult:
    """Append complete risk records to the risk table and incomplete ones to the rejects table."""
    records = bronze.with_lineage(
        bronze.with_event_timestamp(events), "event_timestamp", source, run_time
    )
    return _ingest_records(records, layouts.RISK_EVENTS, path, rejects_path)


def append_with_schema_evolution(
    batch: DataFrame, path: str, layout: TableLayout
) -> SchemaChange:
    """Append a batch if it satisfies the table's schema evolution rules; otherwise leave the table unchanged.

    Use `RevisionedTable.open` to read the table with the evolved schema. Added columns are null for older rows.
    """
    spark = batch.sparkSession
    existing_table = (
        RevisionedTable.open(spark, path) if layout.at(spark, path).exists() else None
    )
    change = check_schema_evolution(
        existing_table and existing_table.schema, batch.schema, layout.may_drop_columns
    )
    if change.allowed:
        rows = (
            existing_table.read_folders([]).unionByName(batch, allowMissingColumns=True)
            if existing_table
            else batch
        )
        table = RevisionedTable(spark, path, rows.schema, layout.partition_by)
        table.append(table.gathered(rows))
    logger.info("load offered to %s: %s", path, change)
    return change


def _ingest_records(
    records: DataFrame, layout: TableLayout, path: str, rejects_path: str
) -> IngestionResult:
    conformed_records = conform_to_schema(records, layout.schema)
    table = layout.at(records.sparkSession, path)
    rejects_table = Table(records.sparkSession, rejects_path, conformed_records.schema)
    accepted_count = table.append(table.gathered(conformed_records.filter("accepted")))
    rejected_count = rejects_table.append(
        rejects_table.gathered(conformed_records.filter("NOT accepted"))
    )
    logger.info(
        "appended %d records to %s and set %d aside",
        accepted_count,
        path,
        rejected_count,
    )
    return IngestionResult(table, rejects_table, accepted_count, rejected_count)
