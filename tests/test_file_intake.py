"""Tests for validation and ingestion of landing files. All malformed files are synthetic."""

import json
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

from candlelake import layouts, schemas
from candlelake.plans import file_intake
from candlelake.sources import csv_bars
from tests.samples import bars, values

RECORD = {
    "point_id": 1,
    "symbol": ' é"\n',
    "data_timestamp": "2024-03-04T09:00:00.000001",
    "volume": 2**53 + 1,
    "value": 0.1 + 0.2,
    **dict.fromkeys(schemas.PRICES, 5_000),
}
VALID_JSON = json.dumps([RECORD, RECORD], indent=1)
HEADER = "symbol,timestamp,open_price,high_price,low_price,close_price,volume,value"


def landed(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def verdicts(audit: file_intake.FileAudit) -> dict:
    return {Path(unquote(row.file_path)).stem: row for row in audit.verdicts.collect()}


def test_json_array_ingestion_reports_invalid_files_and_loads_the_rest(spark, tmp_path):
    unreadable_files = {
        "cut": VALID_JSON[:-1],
        "empty": "",
        "object": json.dumps(RECORD),
        "two": f"{VALID_JSON},{VALID_JSON}",
        "tail": VALID_JSON + "x",
        "null": VALID_JSON[:-1] + ",null]",
        "number": VALID_JSON[:-1] + ",1]",
        "blank": VALID_JSON[:-1] + ',""]',
        "syntax": VALID_JSON.replace("5000", "5e", 1),
        "forged": VALID_JSON + ',[{"seal":"0"}]],"rest":[[]',
        "nested": f"[{VALID_JSON}]",
        "nothing": "null",
    }
    exported_record = RECORD | {
        "point_id": None,
        "sequence_id": 7,
        "market_type": "STOCK",
        "high_price": 1,
        "volume": None,
    }
    files = unreadable_files | {
        "year=2024/sound file": VALID_JSON,
        "flawed": json.dumps(
            [exported_record, {"symbol": "B", "extra": {"deep": [1]}}]
        ),
        "short": json.dumps(
            [{key: value for key, value in RECORD.items() if key[0] != "v"}]
        ),
        "none": "[]",
    }
    input_dir = landed(
        tmp_path / "in",
        {f"{name}.json": text for name, text in files.items()}
        | {"packed.gz": "no gzip"},
    )

    audit = file_intake.ingest_json_array_files(
        spark, input_dir, str(tmp_path / "bronze")
    )

    results = verdicts(audit)
    assert {name: row.status for name, row in results.items()} == {
        **dict.fromkeys([*unreadable_files, "packed"], "unreadable"),
        **dict.fromkeys(["short", "none"], "missing_columns"),
        **dict.fromkeys(["sound file", "flawed"], "loaded"),
    }
    assert (audit.files, audit.bad_files, audit.records, audit.all_valid) == (
        17,
        15,
        4,
        False,
    )
    assert (
        results["short"].reason == "no record has volume, value"
        and results["cut"].has_nulls is None
    )
    assert (
        results["sound file"].passed
        and results["flawed"].has_nulls
        and results["flawed"].price_inconsistent
    )
    bronze_df = layouts.BRONZE.at(spark, str(tmp_path / "bronze")).read()
    assert values(bronze_df, "sequence_id", "market_type") == [
        (None, "unknown"),
        *[(1, "unknown")] * 2,
        (7, "STOCK"),
    ]
    assert values(
        bronze_df.filter("sequence_id = 1"),
        "symbol",
        "data_timestamp",
        "volume",
        "value",
    )[0] == (
        RECORD["symbol"],
        datetime(2024, 3, 4, 9, 0, 0, 1),
        2**53 + 1,
        0.1 + 0.2,
    )


def test_csv_files_are_audited_individually(spark, landing, tmp_path):
    line = "2024-03-04,2000,2000,2000,2000,1,1"
    prices_df = landing.add("daily_prices", bars('A,"B', [2_000, 3_000], value=1))
    timestamped_df = prices_df.withColumn(
        "timestamp", prices_df.trade_date.cast("timestamp_ntz")
    )
    csv_bars.write_combined(timestamped_df, str(tmp_path / "in/export"))
    files = {
        "quoted": f'note,{HEADER}\r\n"two\nlines, ""quoted""",AAA,{line}\r\n',
        "blank": f"{HEADER}\nAAA,{line}\n,{line[:-3]}0,1",
        "short": "symbol,timestamp\nAAA,2024-03-04",
        "ragged": f"{HEADER}\nAAA,{line},9",
        "open": f'{HEADER}\n"AAA,{line}',
        "twice": f"symbol,{HEADER}\nA,A,{line}",
    }

    audit = file_intake.audit_csv_files(
        spark, landed(tmp_path / "in", {f"{k}.csv": v for k, v in files.items()})
    )

    results = {
        name.split("-")[0]: (row.status, row.records, row.passed)
        for name, row in verdicts(audit).items()
    }
    assert results == {
        "part": ("loaded", 2, True),
        "quoted": ("loaded", 1, True),
        "blank": ("loaded", 2, False),
        "short": ("missing_columns", 0, None),
        **dict.fromkeys(["ragged", "open", "twice"], ("unreadable", 0, None)),
    }


def test_small_files_and_directories_are_batched_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    file_count = 40 * sc.defaultParallelism
    input_dir = landed(
        tmp_path / "in",
        {f"batch={i}/points.json": VALID_JSON for i in range(file_count)},
    )

    sc.setLocalProperty("spark.jobGroup.id", input_dir)
    try:
        audit = file_intake.ingest_json_array_files(
            spark, input_dir, str(tmp_path / "bronze")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(input_dir)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (audit.files, audit.records) == (file_count, 2 * file_count)
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        <= file_count / 10
    )
