"""End-to-end tests that invoke the CLI as a scheduler would."""

import json

import pytest

from candlelake.cli import main
from candlelake.plans.errors import NoDataError
from candlelake.sources.revisions import RevisionedTable
from tests.samples import at, make_market_point, tick, values


def test_builds_layers_from_date_and_path_arguments(spark, landing, tmp_path, capsys):
    landing.add("listings")
    landing.add("feed_payloads")
    data_args = ["--data", landing.folder]
    bronze_args, silver_args, gold_args = (
        [f"--{name}", str(tmp_path / name)] for name in ("bronze", "silver", "gold")
    )
    for i in range(3):
        landing.add(
            "market_points", [make_market_point(time=at(i, i // 2), close=100.0 + i)]
        )
        main(["ingest", *data_args, *bronze_args])

    main(["compact", "--layout", "bronze", "--path", bronze_args[1]])
    main(["silver", *data_args, *bronze_args, *silver_args])
    main(["silver", *data_args, *bronze_args, *silver_args, "--date", "2024-03-05"])
    main(["gold", *data_args, *silver_args, *gold_args, "--date", "2024-03-05"])
    main(["versions", "--path", bronze_args[1]])
    main(["report", *data_args, *silver_args, *gold_args])
    main(
        [
            "retention",
            "--layout=bronze",
            f"--path={bronze_args[1]}",
            f"--root={tmp_path}",
            "--date=2024-03-12",
        ]
    )

    assert "| 2024-03-05|            1|" in capsys.readouterr().out
    assert values(spark.read.parquet(str(tmp_path / "archive")), "day") == [4, 4]
    assert len(RevisionedTable.open(spark, bronze_args[1]).read().inputFiles()) == 2
    assert values(
        RevisionedTable.open(spark, gold_args[1]).read(), "date", "sma_5"
    ) == [("2024-03-05", 101.5)]
    main(["gold", *data_args, *silver_args, *gold_args, "--intraday"])
    assert values(
        RevisionedTable.open(spark, gold_args[1]).read(), "date", "sma_5"
    ) == [("2024-03-05", 101)]
    with pytest.raises(NoDataError):
        main(["silver", *data_args, *bronze_args, *silver_args, "--date", "2024-03-06"])


def test_late_arriving_close_updates_next_day_gold(spark, landing, tmp_path):
    landing.add("listings")
    landing.add("feed_payloads")
    for batch in (
        [make_market_point(), make_market_point(time=at(days=1), close=120.0)],
        [make_market_point(time=at(60), close=80.0)],
    ):
        landing.add("market_points", batch)
        main(
            [
                "deliver",
                "--data",
                landing.folder,
                "--root",
                str(tmp_path),
                "--with-gold",
            ]
        )

    gold_df = RevisionedTable.open(spark, str(tmp_path / "gold")).read()
    assert values(gold_df, "date", "close", "returns_1d") == [
        ("2024-03-04", 80, None),
        ("2024-03-05", 120, 0.5),
    ]


def test_change_feed_after_file_ingestion_zorder_and_rollback(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "points.json").write_text(
        json.dumps([make_market_point(value=1.0)], default=str)
    )
    path = str(tmp_path / "bronze")
    for _ in range(2):
        main(["ingest-files", "--files", str(tmp_path / "in"), "--bronze", path])

    main(["zorder", "--path", path, "--columns", "symbol", "data_timestamp"])
    main(["roll-back", "--path", path, "--to", "0"])
    main(
        [
            "changes",
            "--path",
            path,
            "--first",
            "0",
            "--last",
            "2999-01-01",
            "--output",
            str(tmp_path / "changes"),
        ]
    )

    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert values(changes_df, "commit_version", "change_type") == [
        (0, "insert"),
        (1, "insert"),
        (3, "delete"),
    ]


def test_streams_process_backlog_and_terminate(spark, landing, tmp_path):
    landing.add("market_messages", [tick(0), tick(1)])
    main(["streams", "--data", landing.folder, "--root", str(tmp_path), "--backlog"])
    assert values(
        spark.read.parquet(str(tmp_path / "silver" / "bars_1_minute")), "tick_count"
    ) == [2]


def test_runs_query_by_name(spark, small_data_dir, tmp_path):
    main(
        [
            "query",
            "dataset_profile",
            "--data",
            small_data_dir,
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 1
