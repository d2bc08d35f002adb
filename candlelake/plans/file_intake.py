"""Validate each landed file and load the valid ones into bronze."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    exists,
    isnotnull,
    lit,
    map_contains_key,
    struct,
    when,
)
from pyspark.sql.types import DataType

from candlelake import layouts, schemas
from candlelake.functions import times
from candlelake.operators.audits import audit_exported_bars
from candlelake.operators.bronze import UNKNOWN, to_bronze
from candlelake.plans.errors import VerificationError
from candlelake.sources import record_files
from candlelake.workspace import write_and_reload

logger = logging.getLogger(__name__)

_POINT_FIELD_TYPES = {
    field.name: field.dataType for field in schemas.LANDING_SCHEMAS["market_points"]
}
_BAR_FIELD_TYPES = {
    name: _POINT_FIELD_TYPES[name] for name in ("symbol", *schemas.BAR_VALUES)
}
# Columns found in exported bronze records but not in points. Values provided by a file are preserved.
_BRONZE_PASSTHROUGH_COLUMNS = (
    "sequence_id",
    "market_type",
    "trading_session",
    "is_trading_halt",
    "raw_data",
    "validation_errors",
)
_MAX_LOGGED_FILES = 20


@dataclass(frozen=True)
class FileAudit:
    """Persisted validation results (`verdicts`, one row per `file_path`) and their totals.

    `status` is `loaded`, `unreadable` or `missing_columns`; the last two include a `reason`. Only loaded files have
    `records` and the metrics and warning flags from `audit_exported_bars`.
    """

    verdicts: DataFrame
    files: int
    bad_files: int
    records: int

    @property
    def all_valid(self) -> bool:
        """Whether every file could be loaded."""
        return not self.bad_files


def ingest_json_array_files(
    spark: SparkSession, folder: str, bronze_path: str, market_type: str = UNKNOWN
) -> FileAudit:
    """Append points or exported bronze records from all valid JSON array files under `folder` to bronze.

    Invalid files are skipped entirely. Processed files are not tracked, so use a separate folder for each delivery.
    """
    field_types = _POINT_FIELD_TYPES | {
        name: schemas.BRONZE[name].dataType for name in _BRONZE_PASSTHROUGH_COLUMNS
    }
    audit, records = _audit_files(
        record_files.read_json_arrays(spark, folder), field_types, "data_timestamp"
    )
    table = layouts.BRONZE.at(spark, bronze_path)
    partitioned_records = table.gathered(
        records.withColumns(times.date_parts("data_timestamp"))
    )
    rows = to_bronze(
        partitioned_records.withColumn("stated", struct(*_BRONZE_PASSTHROUGH_COLUMNS)),
        market_type=market_type,
    )
    column_overrides = {
        name: coalesce(f"stated.{name}", name) for name in _BRONZE_PASSTHROUGH_COLUMNS
    }
    column_overrides["ingestion_timestamp"] = coalesce(
        "ingestion_timestamp", times.now()
    )
    appended_count = table.append(rows.withColumns(column_overrides))
    if appended_count != audit.records:
        raise VerificationError(
            f"{bronze_path} got {appended_count} of the {audit.records} records of sound files"
        )
    return audit


def audit_csv_files(spark: SparkSession, folder: str) -> FileAudit:
    """Validate all CSV bar files under `folder`. Columns may appear in any order, and extra columns are ignored."""
    return _audit_files(
        record_files.read_csv_files(spark, folder),
        _BAR_FIELD_TYPES | {"timestamp": schemas.TIME},
        "timestamp",
    )[0]


def _audit_files(
    files: DataFrame, field_types: Mapping[str, DataType], time_column: str
) -> tuple[FileAudit, DataFrame]:
    """Return the audit results and the typed records from valid files. Each file is parsed once."""
    required_columns = lit(["symbol", time_column, *schemas.BAR_VALUES])
    missing_columns = F.filter(
        required_columns,
        lambda name: ~exists("records", lambda record: map_contains_key(record, name)),
    )
    exploded_records = files.withColumn(
        "missing", when(isnotnull("records"), array_join(missing_columns, ", "))
    ).selectExpr(
        "file_path",
        "missing",
        "explode_outer(if(missing = '', records, null)) AS record",
    )
    typed_columns = (
        record_files.cast_field(col("record")[name], data_type).alias(name)
        for name, data_type in field_types.items()
    )
    with record_files.tune_for_small_files(files.sparkSession):
        rows = write_and_reload(
            exploded_records.select("file_path", "missing", *typed_columns), "records"
        )
    valid_rows = rows.filter("missing = ''")
    metrics = audit_exported_bars(
        valid_rows.withColumn("timestamp", col(time_column)), by="file_path"
    )
    parsed_files = metrics.unionByName(
        rows.filter("missing != ''").select("file_path", "missing"),
        allowMissingColumns=True,
    )
    file_results = (
        record_files.list_file_paths(files)
        .join(parsed_files, "file_path", "full")
        .selectExpr(
            "file_path",
            "CASE WHEN records > 0 THEN 'loaded' WHEN missing != '' THEN 'missing_columns' ELSE 'unreadable' END AS status",
            "if(records > 0, null, coalesce('no record has ' || missing, 'empty, cut off or malformed')) AS reason",
            "coalesce(records, 0) AS records",
            *metrics.columns[2:],
        )
    )
    file_results = write_and_reload(file_results, "file-verdicts")
    audit = FileAudit(
        file_results,
        *file_results.selectExpr(
            "count(*)", "count(reason)", "coalesce(sum(records), 0)"
        ).first(),
    )
    for invalid_file in file_results.filter("reason IS NOT NULL").take(
        _MAX_LOGGED_FILES
    ):
        logger.info("left out %s: %s", invalid_file.file_path, invalid_file.reason)
    level = logging.INFO if audit.all_valid else logging.WARNING
    logger.log(
        level,
        "%d of %d files are bad; the others hold %d records",
        audit.bad_files,
        audit.files,
        audit.records,
    )
    return audit, valid_rows
