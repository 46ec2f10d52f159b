"""Load, build, test and query an order warehouse.

`run`, `ingest`, `vet` and `test` exit with status 1 if a file exceeds its bad-record limit or an assertion fails.
`diff` exits with status 1 if the tables differ.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ordermart.incremental.star import IncrementalStarSchema
from ordermart.jobs import JOBS, STREAMS
from ordermart.models.mart import Mart
from ordermart.plans.build import build_warehouse
from ordermart.plans.certify import Release
from ordermart.plans.elt import run_elt
from ordermart.plans.replace import replace_warehouse
from ordermart.plans.withdraw import withdraw_drops
from ordermart.quality.checks import all_passed
from ordermart.quality.comparisons import compare_tables
from ordermart.quality.suite import extended_quality_report, quality_report
from ordermart.reports.tracing import write_tracing_tables, trace_orders
from ordermart.session import build_session, create_local_df
from ordermart.sources.evolution import as_declared
from ordermart.sources.exports import MANIFEST, MAX_BAD_RECORDS, Manifest
from ordermart.sources.loader import (
    all_loaded,
    ingest_bronze,
    reload_bronze,
    validate_exports,
)
from ordermart.sources.warehouse import Warehouse
from ordermart.storage import materialize
from ordermart.streaming.running import StreamConfig
from ordermart.streaming.star import withdraw_streamed_drops

# Loaders for the `--tables` choices other than the default built warehouse.
_EXTRA_TABLE_LOADERS = {
    "certified": lambda spark, target: Release.certified(spark, target).mart(),
    "live": lambda spark, target: IncrementalStarSchema(
        Warehouse.at(spark, target)
    ).mart(),
    "detected": as_declared,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "stream" and len(options.folders) != len(
        folder_params := _stream_folder_params(options.name)
    ):
        parser.error(f"{options.name} follows {' and '.join(folder_params)}")
    if options.command == "jobs":
        for name, job in (JOBS | STREAMS).items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    succeeded = options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    return 0 if succeeded else 1


def _ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    manifest = _build_manifest(options)
    max_bad_records = options.max_bad_records
    report = ingest_bronze(
        spark,
        options.exports,
        options.target,
        manifest,
        max_bad_records,
        detect_types=options.detect_types,
    )
    _show(report.orderBy("drop_id", "table_name"), options)
    return all_loaded(report)


def _reload(spark: SparkSession, options: argparse.Namespace) -> bool:
    report = reload_bronze(
        spark,
        options.exports,
        options.target,
        _build_manifest(options),
        options.max_bad_records,
    )
    _show(report.orderBy("table_name"), options)
    return True


def _vet(spark: SparkSession, options: argparse.Namespace) -> bool:
    validation_df = validate_exports(
        spark,
        options.exports,
        options.target,
        _build_manifest(options),
        options.max_bad_records,
    )
    report = materialize(validation_df)
    _show(report.orderBy("within_budget", "drop_id", "file_name"), options)
    return report.filter("NOT within_budget").isEmpty()


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    _show(
        build_warehouse(spark, _resolve_bronze_folder(options), options.target), options
    )
    return True


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    suite = extended_quality_report if options.extended else quality_report
    report = materialize(suite(spark, _load_mart(spark, options)))
    _show(report.orderBy("passed", "model", "column_name", "check_name"), options)
    return all_passed(report)


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    result = run_elt(
        spark,
        options.exports,
        options.target,
        _build_manifest(options),
        options.max_bad_records,
    )
    _show(result.load_report.orderBy("drop_id", "table_name"), options)
    _show(
        result.quality_report.orderBy("passed", "model", "column_name", "check_name"),
        options,
    )
    return all_loaded(result.load_report) and result.passed


def _replace(spark: SparkSession, options: argparse.Namespace) -> bool:
    manifest = _build_manifest(options)
    max_bad_records = options.max_bad_records
    _show(
        replace_warehouse(
            spark, options.exports, options.target, manifest, max_bad_records
        ),
        options,
    )
    return True


def _recover(spark: SparkSession, options: argparse.Namespace) -> bool:
    replaced = Warehouse.at(spark, options.target).recover()
    print("\n".join(replaced) or "No replacement was left half done.")
    return True


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> bool:
    withdraw = withdraw_streamed_drops if options.live else withdraw_drops
    _show(withdraw(spark, options.target, options.drops), options)
    return True


def _diff(spark: SparkSession, options: argparse.Namespace) -> bool:
    differences = materialize(
        compare_tables(spark, options.old, options.new, options.key)
    )
    _show(differences, options)
    return differences.isEmpty()


def _trace(spark: SparkSession, options: argparse.Namespace) -> bool:
    if options.store:
        write_tracing_tables(spark, _load_mart(spark, options), options.target)
    trace = trace_orders(
        spark,
        options.target,
        create_local_df(spark, zip(options.orders), "order_id string"),
    )
    for name, df in {**trace.rows, "summary": trace.summary()}.items():
        print(name)
        _show(df, options)
    return True


def _job(spark: SparkSession, options: argparse.Namespace) -> bool:
    job = JOBS[options.name]
    target_kwargs = (
        {"target": options.target}
        if "target" in inspect.signature(job).parameters
        else {}
    )
    # A job that publishes a gold table must rebuild it from silver rather than read the table it is overwriting.
    is_publish_job = options.name.startswith("publish_")
    result = job(
        spark, _load_mart(spark, options, use_gold=not is_publish_job), **target_kwargs
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)
    return True


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    stream = STREAMS[options.name]
    mart_kwargs = (
        {"at_rest": _load_mart(spark, options)}
        if "at_rest" in inspect.signature(stream).parameters
        else {}
    )
    _show(
        stream(
            spark,
            *options.folders,
            **mart_kwargs,
            target=options.target,
            pace=StreamConfig(options.interval),
        ),
        options,
    )
    return True


def _stream_folder_params(stream_name: str) -> list[str]:
    return [
        name
        for name in inspect.signature(STREAMS[stream_name]).parameters
        if name.endswith("_folder")
    ]


def _load_mart(
    spark: SparkSession, options: argparse.Namespace, use_gold: bool = True
) -> Mart:
    if options.tables in _EXTRA_TABLE_LOADERS:
        return _EXTRA_TABLE_LOADERS[options.tables](spark, options.target)
    return Mart.over(
        spark,
        _resolve_bronze_folder(options),
        f"{options.target}/gold" if use_gold else None,
    )


def _resolve_bronze_folder(options: argparse.Namespace) -> str:
    return options.bronze or f"{options.target}/bronze"


def _build_manifest(options: argparse.Namespace) -> Manifest:
    file_overrides = dict(options.file)
    return [
        replace(entry, file_name=file_overrides.get(entry.table, entry.file_name))
        for entry in MANIFEST
    ]


def _parse_table_file_arg(text: str) -> tuple[str, str]:
    table, _, file_name = text.partition("=")
    valid_tables = [entry.table for entry in MANIFEST]
    if table not in valid_tables or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=FILE, where TABLE is one of {', '.join(valid_tables)}"
        )
    return table, file_name


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    session_args.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )

    common_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    common_args.add_argument("--target", required=True, help="the warehouse folder")

    load_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    load_args.add_argument(
        "exports", help="a folder of CSV files, or of numbered folders of them"
    )
    load_args.add_argument(
        "--max-bad-records",
        type=int,
        default=MAX_BAD_RECORDS,
        help="the budget of each file",
    )
    load_args.add_argument(
        "--file",
        type=_parse_table_file_arg,
        action="append",
        default=[],
        metavar="TABLE=FILE",
        help="an export's file name",
    )

    build_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    build_args.add_argument(
        "--bronze", help="a folder of bronze tables, if they are not the target's own"
    )

    read_args = argparse.ArgumentParser(add_help=False, parents=[build_args])
    read_args.add_argument(
        "--tables",
        choices=["built", *_EXTRA_TABLE_LOADERS],
        default="built",
        help="which tables to read",
    )

    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "run", parents=[load_args], help="ingest, build and test"
    ).set_defaults(run=_run)
    ingest_parser = commands.add_parser(
        "ingest", parents=[load_args], help="load CSV exports into bronze"
    )
    ingest_parser.add_argument(
        "--detect-types",
        action="store_true",
        help="take columns and types from the files",
    )
    ingest_parser.set_defaults(run=_ingest)
    commands.add_parser(
        "reload", parents=[load_args], help="replace whole bronze tables"
    ).set_defaults(run=_reload)
    commands.add_parser(
        "vet", parents=[load_args], help="count and set aside bad records"
    ).set_defaults(run=_vet)
    commands.add_parser(
        "build", parents=[build_args], help="publish silver and gold"
    ).set_defaults(run=_build)
    replace_parser = commands.add_parser(
        "replace",
        parents=[load_args],
        help="replace all of bronze and gold, or nothing",
    )
    replace_parser.set_defaults(run=_replace)
    recover_parser = commands.add_parser(
        "recover",
        parents=[common_args],
        help="complete a replacement whose job was killed",
    )
    recover_parser.set_defaults(run=_recover)
    withdraw_parser = commands.add_parser(
        "withdraw",
        parents=[common_args],
        help="take drops back out, and correct the star",
    )
    withdraw_parser.add_argument(
        "drops", nargs="+", type=int, metavar="DROP", help="a drop's number"
    )
    withdraw_parser.add_argument(
        "--live", action="store_true", help="from the star that stream_star keeps"
    )
    withdraw_parser.set_defaults(run=_withdraw)
    diff_parser = commands.add_parser(
        "diff", parents=[session_args], help="compare two stored tables row by row"
    )
    diff_parser.add_argument("old", help="a Parquet path or a table name")
    diff_parser.add_argument("new", help="a Parquet path or a table name")
    diff_parser.add_argument(
        "--key", action="append", required=True, help="a key column"
    )
    diff_parser.set_defaults(run=_diff)
    trace_parser = commands.add_parser(
        "trace", parents=[read_args], help="show all stored rows of some orders"
    )
    trace_parser.add_argument("orders", nargs="*", metavar="ORDER_ID")
    trace_parser.add_argument(
        "--store",
        action="store_true",
        help="first lay the tables out for tracing, as they are now",
    )
    trace_parser.set_defaults(run=_trace)
    test_parser = commands.add_parser(
        "test", parents=[read_args], help="evaluate the assertions"
    )
    test_parser.add_argument(
        "--extended", action="store_true", help="add three stricter assertions"
    )
    test_parser.set_defaults(run=_test)
    job_parser = commands.add_parser(
        "job", parents=[read_args], help="run a report, audit or model"
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see 'ordermart jobs'"
    )
    job_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    job_parser.set_defaults(run=_job)
    stream_parser = commands.add_parser(
        "stream", parents=[read_args], help="follow folders into which files land"
    )
    stream_parser.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="see 'ordermart jobs'"
    )
    stream_parser.add_argument(
        "folders", nargs="+", metavar="FOLDER", help="where the files land"
    )
    stream_parser.add_argument(
        "--interval",
        help="keep watching this often, such as '1 minute', instead of catching up once",
    )
    stream_parser.set_defaults(run=_stream)
    commands.add_parser("jobs", help="list the jobs and streams")
    return parser
