"""Command-line interface for running jobs from a scheduler, parameterised by date and table path."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_date

from candlelake import layouts, market, queries
from candlelake.operators import reports
from candlelake.operators.bronze import UNKNOWN
from candlelake.operators.inventory import DatedTable
from candlelake.operators.silver import (
    CompanyReferenceData,
    with_listing_attributes,
    build_daily_silver,
)
from candlelake.plans import (
    catalogue,
    file_intake,
    gold_upkeep,
    ingestion,
    maintenance,
    refinement,
    restatement,
    versions,
)
from candlelake.session import build_session
from candlelake.sources.landing import load, load_stream
from candlelake.sources.revisions import RevisionedTable, Version
from candlelake.sources.topics import KafkaTopics
from candlelake.sources.vendor_companies import dividends, parse_share_counts
from candlelake.streaming import layers, live_bars
from candlelake.streaming.runtime import StreamSettings

logger = logging.getLogger(__name__)

_PATH_ARG_HELP = {
    "data": "folder of the landed tables",
    "files": "folder of the landed files",
    "bronze": "path of the bronze table",
    "silver": "path of the silver table",
    "gold": "path of the gold table",
    "root": "folder for the tables that are written",
    "path": "path of the table",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in `argv`. Job failures propagate, so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlelake").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and preview the result or write it in full."""
    _write_or_show(queries.discover_queries()[args.name](spark, args.data), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest landed market points into bronze and show the rejected batches."""
    points_df = load(spark, args.data, "market_points")
    ingestion.ingest_points(
        points_df, args.bronze, market_type=args.market_type
    ).filter("NOT accepted").show()


def _run_ingest_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a folder of JSON array files into bronze, and show or write the list of skipped files."""
    audit = file_intake.ingest_json_array_files(
        spark, args.files, args.bronze, args.market_type
    )
    _write_or_show(
        audit.verdicts.filter("reason IS NOT NULL").select("file_path", "reason"), args
    )


def _run_audit_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each CSV bar file in a folder, and show or write the results for files that did not pass."""
    _write_or_show(
        file_intake.audit_csv_files(spark, args.files).verdicts.filter(
            "passed IS NOT TRUE"
        ),
        args,
    )


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a delivery of market points and vendor responses into a lake, and restate the affected days."""
    delivery_dfs = (
        load(spark, args.data, name)
        for name in ("market_points", "feed_payloads", "listings")
    )
    restatement.apply_delivery(*delivery_dfs, args.root, _now(), args.market_type)
    if args.with_gold:
        gold_upkeep.refresh_gold(spark, args.root)


def _run_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one day of silver from bronze, or backfill all days if no date is given."""
    bronze_df = layouts.BRONZE.at(spark, args.bronze).read()
    reference_data = _load_company_facts(spark, args.data)
    if args.date:
        refinement.rebuild_silver_day(
            bronze_df, reference_data, args.silver, args.date, _now()
        )
    else:
        refinement.backfill_silver(bronze_df, reference_data, args.silver, _now())


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild gold from a silver table if one is given, otherwise from the landed daily prices."""
    intraday = bool(args.silver) and args.intraday
    covariations = None
    if args.silver:
        table = layouts.SILVER.at(spark, args.silver)
        covariations = gold_upkeep.refresh_covariations(table) if intraday else None
        silver_df = (
            table if intraday else restatement.get_daily_bars_table(table)
        ).read()
        processing_date = args.date or refinement.get_latest_stored_date(table)
    else:
        prices_df = load(spark, args.data, "daily_prices")
        silver_df = build_daily_silver(prices_df, load(spark, args.data, "listings"))
        processing_date = args.date or refinement.get_latest_trade_date(prices_df)
    share_counts_df = parse_share_counts(load(spark, args.data, "feed_payloads"))
    refinement.build_gold(
        silver_df,
        args.gold,
        processing_date,
        args.since,
        share_counts_df,
        intraday,
        covariations,
    )


def _run_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the medallion pipeline (bronze, silver, gold) on the landed market points."""
    points_df = load(spark, args.data, "market_points")
    refinement.run_medallion_pipeline(
        points_df,
        _load_company_facts(spark, args.data),
        args.root,
        _now(),
        args.intraday,
    )


def _run_streams(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the eight standard streaming queries until all terminate or one fails."""
    settings = (
        StreamSettings.for_backlog(args.root)
        if args.backlog
        else StreamSettings(args.root)
    )
    jobs = layers.start_all(_read_message_stream(spark, args), settings)
    try:
        while not all([job.query.awaitTermination(timeout=1) for job in jobs.values()]):
            pass
        for job in jobs.values():
            job.finish()
    finally:
        for name, job in jobs.items():
            job.query.stop()
            logger.info("%s: %s", name, job.status())


def _run_live_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one-minute and five-minute bars as they close, and store ticks that arrive too late to be included."""
    settings = (
        StreamSettings(args.root, trigger=None)
        if args.backlog
        else StreamSettings(args.root)
    )
    bars = live_bars.start_live_bars(
        _read_message_stream(spark, args, [market.TICK_TOPIC, live_bars.CLOCK_TOPIC]),
        settings,
    )
    try:
        bars.job.finish()
    finally:
        bars.job.query.stop()
        logger.info("over all runs: %s", dict(bars.totals()))


def _run_zorder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Z-order a lake table by the given columns."""
    maintenance.zorder(
        RevisionedTable.open(spark, args.path), args.columns, args.files_per_partition
    )


def _run_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a table's row-level change feed for a version range, and preview it or write it in full."""
    _write_or_show(
        versions.read_change_feed(
            RevisionedTable.open(spark, args.path), args.first, args.last, args.keys
        ),
        args,
    )


def _run_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a table by committing a new version identical to an earlier one."""
    versions.roll_back(RevisionedTable.open(spark, args.path), args.to)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a lake table's fragmented partitions into fewer, clustered files and list the superseded folders."""
    table = RevisionedTable.open(spark, args.path)
    maintenance.compact(table, layouts.LAYOUTS_BY_NAME[args.layout])
    for folder in table.superseded():
        print(f"{table.path}/{folder}")


def _run_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a table's version history with commit times, sizes and schema changes."""
    catalogue.describe_versions(spark, {args.path: args.path}).drop(
        "table_name", "fields"
    ).show(truncate=False)


def _run_retention(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a lake table into new `live` and `archive` folders under the root, excluding expired rows."""
    layout = layouts.LAYOUTS_BY_NAME[args.layout]
    df = layout.at(spark, args.path).read()
    table = DatedTable(args.layout, df, make_date("year", "month", "day"), layout)
    run_date = args.date or _now().date()
    maintenance.apply_retention(
        table, run_date, f"{args.root}/live", f"{args.root}/archive"
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show data quality metrics for a silver table and a summary of the latest day in a gold table."""
    silver_df = layouts.SILVER.at(spark, args.silver).read()
    reports.silver_quality(silver_df).show()
    reports.busiest_symbols(silver_df).show()
    latest_gold_df = reports.latest_gold_day(layouts.GOLD.at(spark, args.gold).read())
    reports.market_summary(
        with_listing_attributes(latest_gold_df, load(spark, args.data, "listings"))
    ).show()
    reports.best_performers(latest_gold_df).show()


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=120)


def _read_message_stream(
    spark: SparkSession, args: argparse.Namespace, topics: Sequence[str] = market.TOPICS
) -> DataFrame:
    if args.kafka:
        return KafkaTopics(spark, args.kafka).read_stream(
            topics, start="earliest" if args.backlog else "latest"
        )
    return load_stream(spark, args.data, "market_messages")


def _parse_version(text: str) -> Version:
    return int(text) if text.isdigit() else datetime.fromisoformat(text)


def _load_company_facts(spark: SparkSession, data_dir: str) -> CompanyReferenceData:
    payloads_df = load(spark, data_dir, "feed_payloads")
    return CompanyReferenceData(
        load(spark, data_dir, "listings"),
        dividends(payloads_df),
        parse_share_counts(payloads_df),
    )


def _now() -> datetime:
    return datetime.now(ZoneInfo(market.TIME_ZONE)).replace(tzinfo=None)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlelake", description="Market data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return command

    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name",
        choices=sorted(queries.discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )

    ingest = add_command("ingest", _run_ingest, "data", "bronze")
    ingest_files = add_command("ingest-files", _run_ingest_files, "files", "bronze")
    deliver = add_command("deliver", _run_deliver, "data", "root")
    deliver.add_argument(
        "--with-gold",
        action="store_true",
        help="also bring the lake's daily gold up to date",
    )
    for command in (ingest, ingest_files, deliver):
        command.add_argument(
            "--market-type",
            default=UNKNOWN,
            help="the kind of instrument that the points price",
        )

    silver = add_command("silver", _run_silver, "data", "bronze", "silver")
    silver.add_argument("--date", type=date.fromisoformat, help="the processing date")

    gold = add_command("gold", _run_gold, "data", "gold")
    gold.add_argument("--silver", help=_PATH_ARG_HELP["silver"])
    gold.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the processing date; by default the latest",
    )
    gold.add_argument(
        "--since",
        type=date.fromisoformat,
        help="also rebuild the days from this one on",
    )

    for command in (gold, add_command("lake", _run_lake, "data", "root")):
        command.add_argument(
            "--intraday",
            action="store_true",
            help="a gold row per silver point, not per day",
        )

    streams = add_command("streams", _run_streams, "root")
    live = add_command("live-bars", _run_live_bars, "root")
    for command in (streams, live):
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help=_PATH_ARG_HELP["data"])
        source_group.add_argument("--kafka", help="Kafka bootstrap servers")
    streams.add_argument(
        "--backlog",
        action="store_true",
        help="take stored messages, none as late, and end",
    )
    live.add_argument(
        "--backlog",
        action="store_true",
        help="take stored messages under the lateness limit, and end",
    )

    zorder = add_command("zorder", _run_zorder, "path")
    zorder.add_argument(
        "--columns",
        required=True,
        nargs="+",
        help="the columns that filters should be able to use",
    )
    zorder.add_argument(
        "--files-per-partition",
        type=int,
        default=10,
        help="at most so many (default: %(default)s)",
    )

    changes = add_command("changes", _run_changes, "path")
    rollback = add_command("roll-back", _run_rollback, "path")
    changes.add_argument(
        "--keys", nargs="*", default=[], help="the columns that identify a row"
    )
    for command, option in (
        (changes, "--first"),
        (changes, "--last"),
        (rollback, "--to"),
    ):
        command.add_argument(
            option,
            required=True,
            type=_parse_version,
            help="a version's number, or a time at the exchange",
        )
    for command in (
        query,
        changes,
        ingest_files,
        add_command("audit-csv", _run_audit_csv, "files"),
    ):
        command.add_argument("--output", help="new folder for the result, as Parquet")

    compact = add_command("compact", _run_compact, "path")
    compact.add_argument("--layout", required=True, choices=layouts.LAYOUTS_BY_NAME)

    retention = add_command("retention", _run_retention, "path", "root")
    retention.add_argument("--layout", required=True, choices=layouts.LAYOUTS_BY_NAME)
    retention.add_argument(
        "--date", type=date.fromisoformat, help="the run date; by default today"
    )

    add_command("versions", _run_versions, "path")
    add_command("report", _run_report, "data", "silver", "gold")
    return parser
