"""The command line: one subcommand per stage, for a scheduler to call. Errors exit non-zero."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from activitymart import catalog, commands
from activitymart.operators.incremental import Retry
from activitymart.plans.load import LOAD_MODES
from activitymart.schema import STAR_TABLES
from activitymart.session import build_session
from activitymart.sources.catalog_table import CatalogWarehouse
from activitymart.sources.jdbc_table import JdbcWarehouse

_TABLE_NAMES = [table.name for table in STAR_TABLES]
_WAREHOUSE_HELP = (
    "a folder that holds the tables as NAME.parquet, catalog:DATABASE or a JDBC URL"
)
_FORMAT_DESCRIPTIONS = {
    "json": "files that each hold a JSON array",
    "jsonl": "JSON Lines files",
    "staged": "a staging area",
    "export_files": "Parquet of uploaded documents",
    "export_lines": "Parquet of delivered lines",
    "user_records": "Parquet of typed records",
    "legacy_posts": "Parquet of the text feed",
}


def _table_setting(text: str) -> tuple[str, str]:
    table, _, value = text.partition("=")
    if table not in _TABLE_NAMES or not value:
        raise ArgumentTypeError(
            f"expected TABLE=VALUE with one of {', '.join(_TABLE_NAMES)}"
        )
    return table, value


def _add_per_table_arg(
    parser: ArgumentParser, flag: str, metavar: str, text: str
) -> None:
    parser.add_argument(
        flag,
        type=_table_setting,
        action="append",
        default=[],
        metavar=metavar,
        help=text,
    )


def _add_source_args(parser: ArgumentParser, *formats: str) -> None:
    described = "; ".join(f"{name}: {_FORMAT_DESCRIPTIONS[name]}" for name in formats)
    parser.add_argument("source", help="a file, folder or glob pattern")
    parser.add_argument(
        "--format",
        choices=formats,
        default=formats[0],
        help=f"{described} (default: %(default)s)",
    )


def _checking(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fail-on-violation", action="store_true", help="fail instead of warning"
    )


def _building(parser: ArgumentParser) -> None:
    parser.add_argument("--files", type=int, help="files per table; costs a shuffle")
    parser.add_argument(
        "--keep-unengaged",
        action="store_true",
        help="keep posts without reactions or comments",
    )


def _choosing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", action="append", choices=_TABLE_NAMES, help="default: all five"
    )


def _warehouse(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--warehouse", required=required, help=_WAREHOUSE_HELP)
    _add_common_warehouse_args(parser)


def _read_warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help=_WAREHOUSE_HELP)
    _add_common_warehouse_args(parser)


def _add_common_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--buckets",
        type=int,
        default=CatalogWarehouse.buckets,
        help="of each new catalog table",
    )
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="lines like user=... and password=...",
    )
    parser.add_argument(
        "--jdbc-schema", help="the database schema that holds the tables"
    )
    parser.add_argument(
        "--jdbc-connections",
        type=int,
        default=JdbcWarehouse.connections,
        help="the most per table",
    )
    _add_per_table_arg(
        parser, "--target", "TABLE=NAME", "a table's stored name; default: wh_TABLE"
    )


def _keyed(parser: ArgumentParser) -> None:
    _add_per_table_arg(
        parser, "--key", "TABLE=COLUMNS", "another load key, such as calendar=datetime"
    )


def _named(parser: ArgumentParser) -> None:
    parser.add_argument("--name", help="a table takes each named load only once")


def _retrying(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--attempts", type=int, default=Retry.attempts, help="tries per write"
    )
    parser.add_argument(
        "--pause", type=float, default=Retry.pause_seconds, help="seconds between"
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows as Parquet to this new folder")
    parser.add_argument(
        "--rows", type=int, default=30, help="rows to print without --output"
    )


def build_parser() -> ArgumentParser:
    """All subcommands. Each sets ``action`` to the function that carries it out."""
    parser = ArgumentParser(
        prog="activitymart", description="A warehouse for social activity."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def command(action: Callable, *option_groups: Callable) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        text = catalog.get_summary(action)
        subparser = subcommands.add_parser(name, help=text, description=text)
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    run = command(commands.run, _building, _checking, _warehouse, _keyed, _retrying)
    _add_source_args(run, *commands.DOCUMENT_FORMATS, *commands.LINE_FORMATS)
    run.add_argument("--name", required=True, help="new for each run, such as its date")
    run.add_argument(
        "--work", required=True, help="the folder in which runs keep their tables"
    )
    run.add_argument("--staging", help="the staging area, which JSON documents need")
    run.add_argument(
        "--only-new", action="store_true", help="skip what earlier runs have staged"
    )

    extract = command(commands.extract)
    _add_source_args(extract, *commands.DOCUMENT_FORMATS)
    extract.add_argument("--staging", required=True, help="the staging area")

    transform = command(commands.transform, _building, _checking)
    _add_source_args(transform, *_FORMAT_DESCRIPTIONS)
    transform.add_argument("--output", required=True, help="gets one folder per table")

    validate = command(commands.validate, _choosing, _checking, _result)
    validate.add_argument("transformed", help="the output of a transform")

    load = command(commands.load, _choosing, _warehouse, _keyed, _retrying, _named)
    load.add_argument("transformed", help="the output of a transform")
    load.add_argument("--mode", choices=LOAD_MODES, default="new")

    backfill = command(commands.backfill, _choosing, _warehouse, _keyed, _retrying)
    _add_source_args(backfill, "user_records")
    backfill.add_argument("--name", required=True, help="new for each backfill")

    _add_source_args(command(commands.upsert, _warehouse, _retrying), "user_records")
    _add_source_args(
        command(commands.load_strictly, _warehouse, _retrying, _named), "user_records"
    )
    command(commands.repair_calendar, _warehouse, _retrying)
    command(commands.repair_facts, _warehouse, _retrying, _named)
    command(commands.repair_comments, _warehouse, _retrying)
    command(commands.compact, _choosing, _warehouse, _retrying)
    command(commands.superseded, _choosing, _warehouse)
    publish = command(commands.publish, _choosing, _warehouse)
    publish.add_argument(
        "--output", required=True, help="gets each table as NAME.parquet"
    )

    stream = command(commands.stream, _result)
    stream.add_argument(
        "stream", choices=catalog.STREAMS, metavar="STREAM", help="see: list"
    )
    stream.add_argument(
        "inbox", nargs="+", help="one folder for each table that the stream reads"
    )
    stream.add_argument(
        "--folder", required=True, help="gets the stream's progress and tables"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; default: end when caught up"
    )
    _warehouse(stream, required=False)

    job = command(commands.job, _result)
    job.add_argument("job", choices=catalog.JOBS, metavar="JOB", help="see: list")
    _read_warehouse(job)

    sql = command(commands.sql, _result, _read_warehouse)
    sql.add_argument("query")

    subcommands.add_parser("list", help="List the jobs and streams.")
    return parser


def _find_missing_option(options: Namespace) -> str | None:
    if options.command == "run" and options.format in commands.DOCUMENT_FORMATS:
        return None if options.staging else "JSON documents need --staging"
    if options.command == "stream":
        stream = catalog.STREAMS[options.stream]
        if len(options.inbox) != len(stream.reads):
            return (
                f"{options.stream} needs one inbox each for {', '.join(stream.reads)}"
            )
        if stream.loads_warehouse and not options.warehouse:
            return f"{options.stream} needs --warehouse"
    return None


def _print_catalog() -> None:
    print("Jobs:")
    for name, job in catalog.JOBS.items():
        print(f"  {name}: {catalog.get_summary(job)}")
    print("Streams:")
    for name, stream in catalog.STREAMS.items():
        print(
            f"  {name} ({', '.join(stream.reads)}): {catalog.get_summary(stream.start)}"
        )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or in one made for it."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if problem := _find_missing_option(options):
        parser.error(problem)
    if options.command == "list":
        _print_catalog()
    elif spark:
        options.action(spark, options)
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("activitymart").setLevel(logging.INFO)
        with build_session(f"activitymart {options.command}") as session:
            options.action(session, options)
