"""Run the film warehouse's jobs. A failed job exits with a non-zero status and is safe to rerun."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.jobs import (
    backfill,
    clean,
    daily,
    enrich,
    export,
    load,
    lookup,
    model,
    publish,
    repair,
    report,
)
from reelmart.plans import audits
from reelmart.plans.cleaning import STANDARD_RULES, CleaningRules
from reelmart.schemas import RATING_EXPORTS
from reelmart.session import build_session
from reelmart.sinks.jdbc import Database
from reelmart.sources.batches import read_batch_lines
from reelmart.sources.delivery import Delivery, FileDelivery
from reelmart.sources.languages import load_iso_language_codes
from reelmart.sources.title_search import make_http_search
from reelmart.sources.warehouse import Warehouse, register_extract
from reelmart.storage.store import TableStore
from reelmart.streaming import movies, ratings
from reelmart.streaming.runner import FileStreamSource

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_PATH_ARG_HELP = {
    "delivery": "folder of the raw delivery",
    "cleaned": "folder that 'clean' wrote",
    "star": "folder that 'model' wrote, or a warehouse",
    "warehouse": "folder of the warehouse",
    "extract": "folder of wh_*.parquet tables",
    "work": "folder for the cleaned layer and the star",
    "arrivals": "folder in which files arrive",
    "exports": "Parquet table of rating documents, each with the day it was exported_on",
    "batches": "folder of CSV batches with money figures",
    "quarantine": "folder for the rows that are refused",
    "output": "folder to write to",
    "store": "folder that any of the jobs wrote",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None:
        result.show(args.show, truncate=False)


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the cleaned layer from a raw delivery."""
    delivery = _build_delivery(spark, args)
    rules = _build_cleaning_rules(args)
    cleaned = clean.clean_delivery(delivery, args.output, rules=rules)
    if args.quarantine:
        clean.quarantine_rejects(delivery, args.output, rules)
    return clean.cleaning_summary(delivery, cleaned)


def _model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the eleven star-schema tables from the cleaned layer."""
    language_codes = (
        spark.read.parquet(args.languages)
        if args.languages
        else load_iso_language_codes(spark)
    )
    return model.star_summary(
        model.build_star(args.cleaned, language_codes, args.output)
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the star-schema tables into the warehouse."""
    warehouse = TableStore(spark, args.warehouse)
    load.load_warehouse(Warehouse.at(spark, args.star), warehouse, args.run_id)
    return load.load_summary(warehouse)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the entire warehouse with the star-schema tables."""
    return load.refresh_warehouse(
        Warehouse.at(spark, args.star), TableStore(spark, args.warehouse)
    )


def _daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean, model and load a delivery, resuming any interrupted run with the same id."""
    warehouse = TableStore(spark, args.warehouse)
    return daily.daily_refresh(
        _build_delivery(spark, args),
        args.work,
        warehouse,
        args.run_id,
        _build_cleaning_rules(args),
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missed daily ratings exports into the warehouse."""
    exports = spark.read.schema(RATING_EXPORTS).parquet(args.exports)
    return backfill.backfill_ratings(
        exports, TableStore(spark, args.warehouse)
    ).orderBy("exported_on", ascending=False)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of the warehouse without orphan rows, placeholders or duplicate names."""
    return repair.repair_warehouse(
        spark, Warehouse.at(spark, args.warehouse), args.output
    )


def _audit_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit every file and line in a folder of CSV batches, listing unreadable files first."""
    return audits.batch_files(read_batch_lines(spark, args.batches)).orderBy(
        "status", "skipped_lines", ascending=False
    )


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse from existing Parquet tables."""
    register_extract(TableStore(spark, args.warehouse), args.extract)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the twelve standard reports."""
    return report.report_summary(
        report.write_reports(spark, Warehouse.at(spark, args.warehouse), args.output)
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement on the star-schema tables."""
    report.register_views(Warehouse.at(spark, args.warehouse))
    return spark.sql(args.statement)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the star-schema tables as CSV."""
    return export.export_summary(
        spark, export.export_star(spark, Warehouse.at(spark, args.star), args.output)
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the warehouse into a database, excluding orphan rows. The password is read from REELMART_DB_PASSWORD."""
    properties = dict(setting.split("=", 1) for setting in args.set)
    if password := os.environ.get("REELMART_DB_PASSWORD"):
        properties["password"] = password
    database = Database(spark, args.url, properties)
    return publish.publish_star(
        Warehouse.at(spark, args.warehouse), database, args.quarantine
    )


def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a title search service for movies with missing fields. The token is read from REELMART_SEARCH_TOKEN."""
    token = os.environ.get("REELMART_SEARCH_TOKEN")
    search = make_http_search(
        args.search_url,
        args.details_url,
        {"Authorization": f"Bearer {token}"} if token else None,
    )
    return lookup.look_up_titles(
        _build_delivery(spark, args).movies, search, args.output
    )


def _enrich(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write budget and revenue from title search results as CSV batches."""
    return enrich.enrich_money(_build_delivery(spark, args), args.output)


def _stream_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate a stream of raw movie records, keeping the first record per id."""
    return movies.ingest_movies(
        _build_stream_source(args), TableStore(spark, args.output)
    )


def _stream_revenue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update monthly revenue from a stream of fact rows."""
    return movies.track_monthly_revenue(
        _build_stream_source(args), TableStore(spark, args.output)
    )


def _stream_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a stream of rating documents into the warehouse."""
    return ratings.upsert_ratings(
        _build_stream_source(args), TableStore(spark, args.warehouse)
    )


def _stream_activity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update daily rating activity per genre from a stream of rating documents."""
    return ratings.track_activity(
        _build_stream_source(args),
        Warehouse.at(spark, args.warehouse),
        TableStore(spark, args.output),
    )


def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that no current table references, for cleanup by a retention policy."""
    for folder in TableStore(
        spark, args.store
    ).unused_folders() + export.list_unused_exports(spark, args.store):
        print(folder)


def _build_delivery(spark: SparkSession, args: Namespace) -> Delivery:
    if args.layout == "parquet":
        delivery = Delivery(spark, args.delivery)
    else:
        delivery = FileDelivery(spark, args.delivery, multiline=args.layout == "files")
    if args.answers:
        delivery.search_hits = TableStore(spark, args.answers).read(
            lookup.SEARCH_RESULTS_TABLE
        )
    return delivery


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    return CleaningRules(
        min_amount=args.min_amount, unique_titles=not args.keep_remakes
    )


def _build_stream_source(args: Namespace) -> FileStreamSource:
    return FileStreamSource(args.arrivals, args.format, args.every, args.batch_bytes)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(parents),
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return subparser

    delivery_options = _delivery_options()
    rule_options = _rule_options()
    stream_options = _stream_options()
    add_command(
        "clean", _clean, "delivery output", delivery_options, rule_options
    ).add_argument(
        "--quarantine",
        action="store_true",
        help="also write the rejected movie records with their reasons",
    )
    add_command("model", _model, "cleaned output").add_argument(
        "--languages", help="Parquet table of language codes, in place of ISO 639-1"
    )
    add_command("load", _load, "star warehouse").add_argument(
        "--run-id", help="lets a restart skip finished tables"
    )
    add_command("refresh", _refresh, "star warehouse")
    add_command(
        "daily", _daily, "delivery work warehouse", delivery_options, rule_options
    ).add_argument(
        "--run-id", required=True, help="name of this delivery, such as its date"
    )
    add_command("backfill", _backfill, "exports warehouse")
    add_command("repair", _repair, "warehouse output")
    add_command("audit-batches", _audit_batches, "batches")
    add_command("adopt", _adopt, "extract warehouse")
    add_command("report", _report, "warehouse output")
    add_command("sql", _sql, "warehouse").add_argument("statement")
    add_command("export", _export, "star output")
    publish_parser = add_command("publish", _publish, "warehouse quarantine")
    publish_parser.add_argument("url", help="JDBC URL")
    publish_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="connection property",
    )
    lookup_parser = add_command("lookup", _lookup, "delivery output", delivery_options)
    lookup_parser.add_argument(
        "--search-url", required=True, help="URL with {title} in it"
    )
    lookup_parser.add_argument(
        "--details-url",
        help="URL with {id} in it, if money is only on a film's own page",
    )
    add_command("enrich", _enrich, "delivery output", delivery_options)
    add_command("stream-movies", _stream_movies, "arrivals output", stream_options)
    add_command("stream-revenue", _stream_revenue, "arrivals output", stream_options)
    add_command("stream-ratings", _stream_ratings, "arrivals warehouse", stream_options)
    add_command(
        "stream-activity", _stream_activity, "arrivals warehouse output", stream_options
    )
    add_command("unused", _list_unused, "store")
    return parser


def _delivery_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--layout",
        choices=["files", "lines", "parquet"],
        default="files",
        help="CSV and JSON arrays (default); CSV and JSON with one record per line; Parquet tables",
    )
    parser.add_argument(
        "--answers",
        help="folder that 'lookup' wrote, in place of the delivery's saved searches",
    )
    return parser


def _rule_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--min-amount",
        type=int,
        default=STANDARD_RULES.min_amount,
        help="least plausible amount",
    )
    parser.add_argument(
        "--keep-remakes", action="store_true", help="keep movies that share a title"
    )
    return parser


def _stream_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often: '1 minute'",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=FileStreamSource.batch_bytes,
        help="most input for one micro-batch",
    )
    return parser
