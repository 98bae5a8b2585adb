"""The command line: load a warehouse, publish it, and ask it for reports."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from tallyhouse import schemas
from tallyhouse.assistant.answers import answer_questions
from tallyhouse.functions.dates import AUDIT_CUTOFF, utc_run_time
from tallyhouse.plans.bronze import load_bronze
from tallyhouse.plans.gold import backfill_date_keys, load_gold
from tallyhouse.plans.history import HISTORY_TABLE, get_lines_as_of, write_history
from tallyhouse.plans.loads import load_changed_files, load_warehouse
from tallyhouse.plans.repair import repair_warehouse
from tallyhouse.plans.silver import load_silver
from tallyhouse.plans.validated import load_validated
from tallyhouse.reports import REPORTS
from tallyhouse.semantic.comparisons import compare_by_terms
from tallyhouse.semantic.model import SalesModel
from tallyhouse.semantic.publish import publish_graph, publish_model
from tallyhouse.semantic.vocabulary import summarize_by_terms
from tallyhouse.session import build_session
from tallyhouse.sources.downloads import download_archives
from tallyhouse.sources.order_csv import read_order_files, stream_order_files
from tallyhouse.sources.tables import create_literal_df, read_location
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import monitors
from tallyhouse.streaming.layers import archives_to_bronze

Options = argparse.Namespace


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.root, options.database, options.shard_digits)


def fetch(spark: SparkSession, options: Options) -> DataFrame:
    """Download ZIP archives into a folder; a later URL takes precedence."""
    first_id = int(f"{utc_run_time():%Y%m%d%H%M%S}") * 10_000
    sources = list(enumerate(options.urls, start=first_id))
    wanted = spark.createDataFrame(sources, "archive_id long, source_url string")
    return download_archives(wanted, options.archives)


def load(spark: SparkSession, options: Options) -> None:
    """Run all layers, from a folder of ZIP archives to the star schema."""
    warehouse = _create_warehouse(spark, options)
    places = options.archives, warehouse.root
    rules = options.allow, options.cutoff, options.header
    load_warehouse(spark, *places, options.run_time, warehouse.database, *rules)


def bronze(spark: SparkSession, options: Options) -> DataFrame:
    """Land the CSV files of a folder of ZIP archives, and list them."""
    warehouse = _create_warehouse(spark, options)
    folders = options.archives, warehouse.bronze_folder
    report = load_bronze(spark, *folders, warehouse.database, options.run_time)
    return report.inventory.select(
        "file_name", "archive_id", "member_path", "size_bytes"
    )


def silver(spark: SparkSession, options: Options) -> None:
    """Upsert the Bronze CSV files into Silver."""
    warehouse = _create_warehouse(spark, options)
    source = warehouse.bronze_folder
    table = warehouse.silver.name
    load_silver(spark, source, table, options.run_time, options.cutoff, options.header)


def gold(spark: SparkSession, options: Options) -> None:
    """Bring the star schema up to date from Silver."""
    warehouse = _create_warehouse(spark, options)
    load_gold(spark, warehouse.silver.location, warehouse.gold, options.changed_since)


def backfill(spark: SparkSession, options: Options) -> None:
    """Give every dated fact its date key and a row in the date dimension."""
    backfill_date_keys(_create_warehouse(spark, options).gold)


def catch_up(spark: SparkSession, options: Options) -> None:
    """Carry only the archives and files that are new since the last call through all layers."""
    warehouse = _create_warehouse(spark, options)
    archives_to_bronze(options.archives, warehouse).awaitTermination()
    load_changed_files(warehouse, options.allow, options.cutoff, options.header)


def strict_load(spark: SparkSession, options: Options) -> DataFrame:
    """Load only the valid lines of the Bronze files through to Gold, and account for all lines."""
    warehouse = _create_warehouse(spark, options)
    rules = options.cutoff, options.header
    return load_validated(warehouse, warehouse.bronze_folder, options.run_time, *rules)


def repair(spark: SparkSession, options: Options) -> DataFrame:
    """Remove repeated rows and members and correct wrong amounts, keeping an audit trail."""
    return repair_warehouse(_create_warehouse(spark, options), options.run_time)


def history(spark: SparkSession, options: Options) -> DataFrame:
    """Store every version of each line in Bronze; with --as-of, show those in force then."""
    warehouse = _create_warehouse(spark, options)
    table = warehouse.table(HISTORY_TABLE)
    if options.as_of:
        return get_lines_as_of(table, options.as_of)
    return write_history(
        read_order_files(spark, warehouse.bronze_folder, options.header), table
    )


def monitor(spark: SparkSession, options: Options) -> None:
    """Update daily revenue, delivery counts and customer activity from new Bronze files."""
    warehouse = _create_warehouse(spark, options)
    lines = stream_order_files(spark, warehouse.bronze_folder, options.header)
    trackers = (
        monitors.track_daily_revenue,
        monitors.track_deliveries,
        monitors.track_customers,
    )
    for stream in [track(lines, warehouse) for track in trackers]:
        stream.awaitTermination()


def superseded(spark: SparkSession, options: Options) -> None:
    """List the folders that no table uses any more. Nothing is removed."""
    for folder in _create_warehouse(spark, options).superseded_folders():
        print(folder)


def publish(spark: SparkSession, options: Options) -> None:
    """Register the model for SQL users and write the entity graph."""
    warehouse = _create_warehouse(spark, options)
    publish_model(warehouse)
    publish_graph(SalesModel.stored(warehouse.gold), warehouse)


def report(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made report."""
    return REPORTS[options.name](spark, options.root)


def summarize(spark: SparkSession, options: Options) -> DataFrame:
    """Give sums, averages and counts by groups, named in business terms or by column."""
    where = dict(condition.split("=", 1) for condition in options.where)
    model = SalesModel.read(spark, options.root)
    return summarize_by_terms(model, options.measures, options.by, where)


def compare(spark: SparkSession, options: Options) -> DataFrame:
    """Compare two spans of months, such as Jan-2020:Jun-2020 or :201912, in business terms."""
    model = SalesModel.read(spark, options.root)
    return compare_by_terms(
        model, options.measures, options.by, options.base, options.other
    )


def _months(text: str) -> tuple[str | None, str | None]:
    first, colon, last = text.partition(":")
    return first or None, (last if colon else first) or None


def ask(spark: SparkSession, options: Options) -> DataFrame:
    """Answer questions in Portuguese or English."""
    schema = schemas.TABLE_SCHEMAS["asked_questions"]
    labelled = options.examples
    examples = (
        read_location(spark, labelled, schema)
        if labelled
        else create_literal_df(spark, schema)
    )
    texts = posexplode(lit(options.questions)).alias("question_id", "question_text")
    model = SalesModel.read(spark, options.root)
    replies = answer_questions(spark.range(1).select(texts), model, examples)
    return replies.orderBy("question_id").select("status", "answer_text")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    parser.add_argument("--database", help="the warehouse's name in the catalog")
    parser.add_argument(
        "--shard-digits", type=int, help="shard width of a new warehouse"
    )
    parser.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        added.set_defaults(job=job)
        for folder in folders:
            added.add_argument(folder)
        return added

    def reading_files(job, *folders: str) -> argparse.ArgumentParser:
        added = command(job, *folders)
        added.add_argument("--no-header", dest="header", action="store_false")
        return added

    def flagging(job, *folders: str) -> argparse.ArgumentParser:
        added = reading_files(job, *folders)
        added.add_argument("--cutoff", type=date.fromisoformat, default=AUDIT_CUTOFF)
        return added

    command(fetch, "archives").add_argument("urls", nargs="+")
    for job in (load, catch_up):
        flagging(job, "archives", "root").add_argument(
            "--allow",
            type=int,
            help="stop before Gold if a check on Silver has more violations",
        )
    command(bronze, "archives", "root")
    flagging(silver, "root")
    flagging(strict_load, "root")
    command(gold, "root").add_argument("--changed-since", type=datetime.fromisoformat)
    command(backfill, "root")
    command(repair, "root")
    reading_files(history, "root").add_argument("--as-of", type=datetime.fromisoformat)
    reading_files(monitor, "root")
    command(superseded, "root")
    command(publish, "root")
    reporting = command(report, "root")
    reporting.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    summary = command(summarize, "root")
    summary.add_argument("measures", nargs="+")
    summary.add_argument("--by", nargs="+", default=[])
    summary.add_argument("--where", nargs="+", default=[], metavar="TERM=VALUE")
    comparison = command(compare, "root")
    for period in ("base", "other"):
        comparison.add_argument(period, type=_months)
    comparison.add_argument("measures", nargs="+")
    comparison.add_argument("--by", nargs="+", default=[])
    asking = command(ask, "root")
    asking.add_argument("questions", nargs="+")
    asking.add_argument(
        "--examples", help="Parquet data of questions with their topics"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = options.job(spark or build_session(options.master), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
