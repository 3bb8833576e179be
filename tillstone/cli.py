"""Load, check and analyse marketplace data on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstone.jobs import STREAMING_JOBS, discover_batch_jobs
from tillstone.plans.bronze import load_bronze, load_bronze_inferred
from tillstone.plans.catalog import publish_tables
from tillstone.plans.incremental import load_new_orders
from tillstone.plans.medallion import TABLES, run_pipeline
from tillstone.session import build_session
from tillstone.sources.csv_files import read_csv, write_csv
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Warehouse
from tillstone.streaming.runner import read_parquet_stream

LAYERS = ("bronze", "bronze_landed", "silver")
PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job failures propagate, so the process exits with a non-zero status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstone").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the batch jobs and what each does."""
    for name, job in discover_batch_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_pipeline(arguments: argparse.Namespace) -> None:
    """Build the bronze, silver and gold layers from the seven CSV exports."""
    spark = build_session()
    new_orders = (
        read_csv(spark, arguments.new_orders, SCHEMAS["orders"])
        if arguments.new_orders
        else None
    )
    options = {
        "resume": arguments.resume,
        "single_line": _get_single_line_tables(arguments),
    }
    _output_result(
        run_pipeline(
            spark, arguments.exports, arguments.warehouse, new_orders, **options
        ),
        arguments,
    )


def _load_bronze(arguments: argparse.Namespace) -> None:
    """Load the seven CSV exports into bronze, using declared or inferred schemas."""
    load = load_bronze_inferred if arguments.infer_types else load_bronze
    result = load(
        build_session(),
        arguments.exports,
        arguments.warehouse,
        single_line=_get_single_line_tables(arguments),
    )
    _output_result(result, arguments)


def _publish(arguments: argparse.Namespace) -> None:
    """Copy warehouse tables to a Spark catalog namespace, overwriting previously published versions."""
    publish_tables(
        Warehouse(build_session(), arguments.warehouse),
        arguments.namespace,
        arguments.tables,
    )


def _book_orders(arguments: argparse.Namespace) -> None:
    """Merge orders from a CSV file into silver, assigning IDs and dates above the high-water marks."""
    spark = build_session()
    new_orders = read_csv(spark, arguments.orders, SCHEMAS["orders"])
    load_new_orders(
        Warehouse(spark, arguments.warehouse),
        new_orders,
        as_completed=arguments.as_completed,
    )


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one batch job."""
    job = discover_batch_jobs()[arguments.job]
    options = _parse_job_options(job, arguments.set)
    spark = build_session()
    if "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = arguments.warehouse
    result = job(spark, _open_source(spark, arguments), **options)
    _output_result(result, arguments)
    if arguments.fail_on_rows and not result.isEmpty():
        raise SystemExit(f"{arguments.job} has findings")


def _run_stream(arguments: argparse.Namespace) -> None:
    """Run one streaming job on the Parquet files that arrive under DELIVERIES/<table>."""
    job, tables = STREAMING_JOBS[arguments.job]
    options = _parse_job_options(job, arguments.set)
    spark = build_session()
    if "shop" in inspect.signature(job).parameters:
        options["shop"] = _open_source(spark, arguments)
    streams = [
        read_parquet_stream(spark, f"{arguments.deliveries}/{table}", table)
        for table in tables
    ]
    job(
        *streams,
        warehouse=Warehouse(spark, arguments.warehouse),
        every=arguments.every,
        **options,
    ).awaitTermination()


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a SQL statement, such as SHOW TABLES, against the warehouse tables."""
    spark = build_session()
    Warehouse(spark, arguments.warehouse).register()
    _output_result(spark.sql(arguments.statement), arguments)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact the small files created by repeated appends to a table."""
    Warehouse(build_session(), arguments.warehouse).compact(arguments.table)


def _list_unused(arguments: argparse.Namespace) -> None:
    """List folders left by superseded or failed writes, without deleting them."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _open_source(spark: SparkSession, arguments: argparse.Namespace) -> Shop:
    if arguments.parquet:
        return Shop.from_parquet(spark, arguments.parquet)
    if arguments.csv:
        return Shop.from_csv(
            spark, arguments.csv, single_line=_get_single_line_tables(arguments)
        )
    if arguments.landing:
        return Shop.from_landing(spark, arguments.landing)
    if arguments.catalog is not None:
        return Shop.from_catalog(spark, arguments.catalog)
    if arguments.warehouse:
        return Shop.from_warehouse(
            Warehouse(spark, arguments.warehouse), arguments.layer
        )
    raise SystemExit(
        "name the input: --parquet, --csv, --landing, --catalog or --warehouse"
    )


def _get_single_line_tables(arguments: argparse.Namespace) -> Sequence[str]:
    return list(SCHEMAS) if arguments.single_line == [] else arguments.single_line or []


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` pairs into job options, decoding valid JSON unless the option's default is a string."""
    defaults = {
        p.name: p.default
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    }
    valid_names = sorted(defaults.keys() - {"warehouse", "every"})
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in valid_names:
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(valid_names) or 'none'}"
            )
        try:
            options[name] = (
                raw_value if isinstance(defaults[name], str) else json.loads(raw_value)
            )
        except json.JSONDecodeError:
            options[name] = raw_value
    return options


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output and arguments.format == "csv":
        write_csv(result, arguments.output)
    elif arguments.output:
        result.write.format(arguments.format).save(arguments.output)
    elif arguments.save_as:
        result.write.format(arguments.format).saveAsTable(
            arguments.save_as, mode=arguments.save_mode
        )
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional, metavar=positional.upper())
        return subparser

    add_command("jobs", _list_jobs)

    pipeline = add_command("pipeline", _run_pipeline, "exports", "warehouse")
    pipeline.add_argument(
        "--new-orders", metavar="CSV", help="orders to book beyond the high-water marks"
    )
    pipeline.add_argument(
        "--resume", action="store_true", help="continue the most recent load"
    )
    _add_single_line_argument(pipeline)
    _add_output_arguments(pipeline)

    bronze = add_command("bronze", _load_bronze, "exports", "warehouse")
    bronze.add_argument(
        "--infer-types",
        action="store_true",
        help="take the columns and types from the files",
    )
    _add_single_line_argument(bronze)
    _add_output_arguments(bronze)

    publish = add_command("publish", _publish, "warehouse", "namespace")
    publish.add_argument(
        "--tables",
        metavar="TABLE",
        nargs="+",
        default=TABLES,
        help="default: all three layers",
    )

    book = add_command("book", _book_orders, "orders", "warehouse")
    book.add_argument(
        "--as-completed",
        action="store_true",
        help="flag them as completed whatever their status",
    )

    run = add_command("run", _run_job)
    run.add_argument(
        "job", metavar="JOB", choices=discover_batch_jobs(), help="see the jobs command"
    )
    run.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where tables are stored; without it the run is a trial",
    )
    run.add_argument(
        "--fail-on-rows",
        action="store_true",
        help="exit with an error if a check finds anything",
    )
    _add_input_arguments(run)
    _add_output_arguments(run)

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("deliveries", metavar="DELIVERIES")
    stream.add_argument("warehouse", metavar="WAREHOUSE")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop when caught up",
    )
    _add_input_arguments(stream)

    _add_output_arguments(add_command("sql", _run_sql, "warehouse", "statement"))
    add_command("compact", _compact, "warehouse", "table")
    add_command("unused", _list_unused, "warehouse")
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="an option of the job",
    )
    group = parser.add_argument_group(
        "input (default: the warehouse's silver tables)"
    ).add_mutually_exclusive_group()
    group.add_argument(
        "--parquet", metavar="FOLDER", help="FOLDER/shop_<table>.parquet"
    )
    group.add_argument("--csv", metavar="FOLDER", help="FOLDER/<table>.csv")
    group.add_argument(
        "--landing", metavar="FOLDER", help="unchecked files at FOLDER/<entity>/<file>"
    )
    group.add_argument(
        "--catalog", metavar="PREFIX", help="catalog tables named PREFIX<table>"
    )
    group.add_argument(
        "--layer", choices=LAYERS, default="silver", help="a layer of the warehouse"
    )
    _add_single_line_argument(parser)


def _add_single_line_argument(parser: argparse.ArgumentParser) -> None:
    help_text = "no value of these CSV exports (of all, if none is named) holds a line break, so files can be split"
    parser.add_argument("--single-line", metavar="TABLE", nargs="*", help=help_text)


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    output = parser.add_argument_group(
        f"output (default: show the first {PREVIEW_ROWS} rows)"
    )
    target = output.add_mutually_exclusive_group()
    target.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new folder"
    )
    target.add_argument(
        "--save-as", metavar="TABLE", help="write all rows to a new catalog table"
    )
    replace_help = "let --save-as replace an existing table"
    output.add_argument(
        "--replace",
        dest="save_mode",
        action="store_const",
        const="overwrite",
        help=replace_help,
    )
    output.add_argument(
        "--format",
        default="parquet",
        help="any format the cluster can write (default: parquet)",
    )
