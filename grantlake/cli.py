"""Crawl open-data portals, build the awards warehouse, and report on it."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from grantlake.jobs import BATCH_JOBS, STREAMING_JOBS
from grantlake.plans import build, export, load, merge, refresh, statistics
from grantlake.plans.crawl import Crawler, crawl_portal
from grantlake.plans.report import WAREHOUSE_REPORTS, run_report
from grantlake.quality.star_keys import star_tests
from grantlake.session import build_session, materialize
from grantlake.sinks.csv_files import read_csv
from grantlake.sinks.database import Database
from grantlake.sinks.landed_tables import (
    LandedTables,
    resolve_sql_names,
    run_warehouse_sql,
)
from grantlake.sinks.versions import NotPublishedError
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources.crawls import CrawlStore
from grantlake.sources.endpoints import endpoint_fanout
from grantlake.sources.landed import read_landed_folder
from grantlake.sources.tables import conform_to_schema, read_table, table_path
from grantlake.sources.web import Client
from grantlake.storage import Folder
from grantlake.streaming.runner import await_all, stream_table

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad value instead of quarantining it",
    },
    "--run-id": {"help": "name of this run; repeat it to resume after a failure"},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most connections open at a time",
    },
    "--output": {"help": "new folder for the whole result, as Parquet"},
}


class UsageError(ValueError):
    """Raised when a command is given an invalid combination of options."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    if options.handler is _jobs:
        return _jobs()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log = logging.getLogger("grantlake")
    log.setLevel(logging.INFO)
    try:
        return (
            options.handler(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except (build.MalformedAwardsError, NotPublishedError, UsageError) as error:
        log.error("%s", error)
        return 1


def _crawl(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a crawl of a CKAN portal's dataset catalogs, record pages and files."""
    client = Client(connections=options.connections)
    crawler = Crawler(spark, options.data, client, options.all_files)
    datasets = spark.tvf.explode(lit(options.datasets)).toDF("dataset_id")
    report = crawl_portal(crawler, datasets, options.api_url, options.retry)
    _show(report.groupBy("kind", "state").count())


def _crawl_endpoints(spark: SparkSession, options: Namespace) -> None:
    """Fetch the configured endpoint templates and sources of a statistics API."""
    if CrawlStore(spark, options.data).last_finished():
        raise UsageError(
            f"{options.data} holds a portal's crawls; give the API its own folder"
        )
    crawler = Crawler(spark, options.data, Client(connections=options.connections))
    if Folder(spark, table_path(options.data, "endpoint_sources")).exists():
        crawler.crawl_sources(read_table(spark, options.data, "endpoint_sources"))
    responses = crawler.crawl_endpoints(
        endpoint_fanout(spark, options.data), options.base_url
    )
    _show(responses.groupBy("status").count())


def _refresh_endpoints(spark: SparkSession, options: Namespace) -> None:
    """Land the crawled endpoints, or their fallback files, and load them into bronze."""
    warehouse = Warehouse(spark, options.warehouse)
    _show(
        statistics.endpoint_refresh(spark, options.data, warehouse, options.fallbacks)
    )


def _apply_changes(spark: SparkSession, options: Namespace) -> None:
    """Apply a Parquet file or folder of corrections and withdrawals to silver and gold."""
    changes = conform_to_schema(spark.read.parquet(options.changes), "award_changes")
    merge.apply_changes(Warehouse(spark, options.warehouse), changes)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Extract the crawled datasets and rebuild every layer from their awards."""
    warehouse = Warehouse(spark, options.warehouse)
    _show(
        refresh.medallion_refresh(
            spark, options.data, warehouse, options.strict, options.run_id
        )
    )


def _load_awards(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the bronze awards table from a CSV file or folder."""
    awards = read_csv(spark, options.csv, sep=options.delimiter)
    build.load_bronze(Warehouse(spark, options.warehouse), awards)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of arbitrary CSV files into bronze, inferring their schemas."""
    tables = LandedTables(Warehouse(spark, options.warehouse))
    files = read_landed_folder(spark, options.folder)
    if options.full_refresh:
        load.full_refresh(tables, files)
        _show(tables.describe())
    else:
        _show(load.reload(tables, files))


def _build(spark: SparkSession, options: Namespace) -> None:
    """Rebuild some or all of the layers downstream of bronze."""
    warehouse = Warehouse(spark, options.warehouse)
    build.build(warehouse, options.select, options.strict, options.run_id)
    _show(
        build.measure_relations(
            warehouse, list(filter(warehouse.exists, build.AWARD_RELATIONS))
        )
    )


def _test(spark: SparkSession, options: Namespace) -> int:
    """Validate the keys of the published star schema; exit with status 1 if a test fails."""
    results = materialize(
        star_tests(build.stored_star(Warehouse(spark, options.warehouse)))
    )
    _show(results)
    return 0 if results.filter(~col("passed")).isEmpty() else 1


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Export the star schema to a database, using JDBC_USER and JDBC_PASSWORD if they are set."""
    env_vars = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    properties = (
        dict(setting.split("=", 1) for setting in options.property) | credentials
    )
    database = Database(spark, options.jdbc_url, properties, options.connections)
    warehouse = Warehouse(spark, options.warehouse)
    relations = {relation: warehouse.read(relation) for relation in build.GOLD_MODELS}
    _show(export.publish_to_database(database, relations))


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's relations and loaded files."""
    _show(
        run_warehouse_sql(Warehouse(spark, options.warehouse), options.query),
        options.output,
    )


def _tables(spark: SparkSession, options: Namespace) -> None:
    """List the loaded files and their SQL table names in the bronze schema."""
    sql_names = resolve_sql_names(Warehouse(spark, options.warehouse))
    if sql_names is None:
        raise NotPublishedError(f"no files have been loaded into {options.warehouse}")
    _show(sql_names.select("sql_name", "slug", "row_count", "columns"), options.output)


def _where(spark: SparkSession, options: Namespace) -> None:
    """Print the current storage location of a table or a landed output."""
    print(Warehouse(spark, options.warehouse).versions(options.name).current().location)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a job by name. With --warehouse, reports read from it and other jobs write to it."""
    job = BATCH_JOBS[options.job]
    job_kwargs = (
        {"warehouse": Warehouse(spark, options.warehouse)} if options.warehouse else {}
    )
    if job_kwargs and options.job in WAREHOUSE_REPORTS:
        _show(run_report(job_kwargs["warehouse"], options.job), options.output)
    elif job_kwargs and "warehouse" not in inspect.signature(job).parameters:
        raise UsageError(f"{options.job} neither reads nor writes a warehouse")
    elif not options.data:
        raise UsageError(f"{options.job} needs --data")
    else:
        _show(job(spark, options.data, **job_kwargs), options.output)


def _jobs() -> int:
    """List the jobs available to the run command."""
    for name, job in BATCH_JOBS.items():
        print(f"{name:25}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in a folder."""
    job, table = STREAMING_JOBS[options.job]
    queries = job(
        stream_table(spark, options.inbox, table), options.target, options.interval
    )
    await_all(queries)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders of superseded and failed builds for manual cleanup."""
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="grantlake", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(name: str, handler, *shared_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in shared_options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    crawl = add_command("crawl", _crawl, "--data", "--connections")
    crawl.add_argument("api_url", help="such as https://portal.example/api/3/action")
    crawl.add_argument("datasets", nargs="+", metavar="dataset_id")
    crawl.add_argument(
        "--retry", action="store_true", help="only retry the last crawl's failures"
    )
    crawl.add_argument(
        "--all-files", action="store_true", help="download beside record pages too"
    )

    add_command(
        "crawl-endpoints", _crawl_endpoints, "--data", "--connections"
    ).add_argument("base_url")
    add_command("refresh", _refresh, "--data", "--warehouse", "--strict", "--run-id")

    endpoints = add_command(
        "refresh-endpoints", _refresh_endpoints, "--data", "--warehouse"
    )
    endpoints.add_argument(
        "--fallbacks", help="folder under which the fallback paths lie"
    )
    add_command("apply-changes", _apply_changes, "--warehouse").add_argument("changes")

    load_awards = add_command("load-awards", _load_awards, "--warehouse")
    load_awards.add_argument("csv")
    load_awards.add_argument("--delimiter", default=",")

    load_files = add_command("load", _load, "--warehouse")
    load_files.add_argument("folder")
    load_files.add_argument(
        "--full-refresh", action="store_true", help="infer all schemas anew"
    )

    build_layers = add_command("build", _build, "--warehouse", "--strict", "--run-id")
    build_layers.add_argument(
        "--select", nargs="+", choices=build.MODEL_LAYERS, default=build.MODEL_LAYERS
    )
    add_command("test", _test, "--warehouse")

    publish = add_command("publish", _publish, "--warehouse", "--connections")
    publish.add_argument("jdbc_url")
    publish.add_argument(
        "--property", action="append", default=[], metavar="NAME=VALUE"
    )

    add_command("sql", _sql, "--warehouse", "--output").add_argument("query")
    add_command("tables", _tables, "--warehouse", "--output")
    add_command("where", _where, "--warehouse").add_argument(
        "name", help="such as landing.portal"
    )

    run = add_command("run", _run, "--output")
    run.add_argument(
        "job", choices=BATCH_JOBS, metavar="job", help="see the jobs command"
    )
    for option in ("--data", "--warehouse"):
        run.add_argument(option, help=_OPTIONS[option]["help"])

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("inbox")
    stream.add_argument("target")
    stream.add_argument(
        "--interval", help='keep running, with a batch every "1 minute", say'
    )

    add_command("jobs", _jobs)
    add_command("unused", _unused, "--warehouse")
    return parser
