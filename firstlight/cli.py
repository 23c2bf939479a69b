"""Command-line interface for the activation job and the jobs in the catalog."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from firstlight.catalog import JOBS, STREAMS
from firstlight.days import valid_day
from firstlight.plans.clean import Dictionaries
from firstlight.plans.job import (
    READ_AHEAD_DAYS,
    ActivationJob,
    log_report,
    initialise_warehouse,
)
from firstlight.plans.restate import restate
from firstlight.plans.warehouse import TABLES, Warehouse
from firstlight.quality.stored_tables import audit_warehouse
from firstlight.session import build_session
from firstlight.sources.delivery import MissingDumpError
from firstlight.sources.folders import DumpFolders
from firstlight.sources.inputs import Inputs, StreamedInputs

log = logging.getLogger(__name__)

_RULE_OPTION = {
    "dest": "rules",
    "nargs": 2,
    "action": "append",
    "metavar": ("COLUMN", "PATTERN"),
    "help": "cut COLUMN down to the first match of PATTERN; repeat for further rules",
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="firstlight", description="Count device activations."
    )
    parser.set_defaults(
        reconcile=False, notify=log_report, rules=None, late_days=None, table=[]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_warehouse_commands(subparsers.add_parser)

    run_parser = subparsers.add_parser("run", help="run one report, audit or model")
    for job, job_parser in _add_job_parsers(run_parser, JOBS):
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(store=[])
        parameters = list(inspect.signature(job).parameters)[2:]
        if any(name.endswith("_dir") for name in parameters):
            job_parser.add_argument(
                "--store", nargs=1, default=[], help="where to keep its tables"
            )
        if "rules" in parameters:
            job_parser.add_argument("--rule", **_RULE_OPTION)

    stream_parser = subparsers.add_parser(
        "stream", help="start or resume one streaming job"
    )
    for job, job_parser in _add_job_parsers(stream_parser, STREAMS):
        job_parser.add_argument(
            "--landing", required=True, help="folder that the dumps land in"
        )
        job_parser.add_argument(
            "--store", required=True, help="where to keep checkpoint and tables"
        )
        job_parser.add_argument(
            "--every", help='keep running, for example every "5 minutes"'
        )
        if "late_days" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--late-days", type=int, help="how long to wait for a late dump"
            )
    args = parser.parse_args(argv)
    if args.table and not args.database:
        parser.error("--table needs --database")
    if unknown_tables := sorted(dict(args.table).keys() - {*TABLES, "legacy_daily"}):
        parser.error(f"there is no table {', '.join(unknown_tables)}")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    optional_args = {"rules": args.rules, "late_days": args.late_days}
    job_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    if args.command == "run":
        result = JOBS[args.job](spark, args.inputs, *args.store, **job_kwargs)
        result.write.parquet(args.output)
    elif args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else None
        job = STREAMS[args.job](spark, args.store, trigger, **job_kwargs)
        landing = StreamedInputs(spark, args.landing)
        job.follow(landing, Inputs(spark, args.inputs)).awaitTermination()
    else:
        _run_warehouse_command(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firstlight").setLevel(logging.INFO)
    with build_session(f"firstlight {args.command}") as spark:
        run(spark, args)


def _run_warehouse_command(spark: SparkSession, args: argparse.Namespace) -> None:
    storage_args = (args.warehouse, args.warehouse_format, args.database)
    warehouse = Warehouse(spark, *storage_args, dict(args.table))
    match args.command:
        case "set-up":
            inputs = Inputs(spark, args.inputs, args.input_format, args.day)
            initialise_warehouse(warehouse, inputs)
        case "day":
            _job(warehouse, args).run_day(args.day)
        case "catch-up":
            _job(warehouse, args).catch_up(args.day, args.read_ahead)
        case "scheduled":
            try:
                _job(warehouse, args).catch_up(args.day, args.read_ahead)
            except MissingDumpError as error:
                log.warning("stopping until the next run: %s", error)
        case "backfill":
            _job(warehouse, args).backfill(args.day)
        case "redo":
            _job(warehouse, args).redo_from(args.day)
        case "restate":
            restate(_job(warehouse, args)).write.parquet(args.output)
        case "audit":
            audit_warehouse(warehouse).write.parquet(args.output)


def _add_warehouse_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    warehouse_parser = _build_warehouse_parser()
    input_parser = _build_input_parser()

    def add_command(name: str, help_text: str, *parents: argparse.ArgumentParser):
        return add_parser(
            name,
            parents=[warehouse_parser, *parents],
            help=help_text,
            description=help_text,
        )

    day_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    day_parser.add_argument("day", type=valid_day, metavar="DAY", help="yyyy-MM-dd")
    activation_parser = argparse.ArgumentParser(add_help=False, parents=[day_parser])
    activation_parser.add_argument(
        "--reconcile",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="compare each day with the older system's figures",
    )
    activation_parser.add_argument(
        "--notify",
        type=resolve_name,
        default=log_report,
        metavar="MODULE:FUNCTION",
        help="who is handed each day's reconciliation, instead of the log",
    )
    catch_up_parser = argparse.ArgumentParser(
        add_help=False, parents=[activation_parser]
    )
    catch_up_parser.add_argument(
        "--read-ahead",
        type=int,
        default=READ_AHEAD_DAYS,
        help="days to work out in one pass",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="new folder for the findings"
    )

    add_command(
        "set-up",
        "take over the key histories; DAY is the first day still to count",
        day_parser,
    )
    add_command("day", "replace DAY in all tables", activation_parser)
    add_command(
        "catch-up",
        "run every unfinished day through DAY, saving progress",
        catch_up_parser,
    )
    add_command(
        "scheduled",
        "catch up as far towards DAY as every input has delivered",
        catch_up_parser,
    )
    add_command(
        "backfill",
        "run every unfinished day through DAY in a single pass",
        activation_parser,
    )
    add_command(
        "redo",
        "redo DAY and every finished day after it, after a late dump",
        activation_parser,
    )
    add_command(
        "restate",
        "correct the finished days after a dictionary was edited",
        input_parser,
        output_parser,
    )
    add_command(
        "audit", "check that the stored tables agree with each other", output_parser
    )


def _add_job_parsers(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> Iterator[tuple[Callable, argparse.ArgumentParser]]:
    """Add one subcommand per job, using the first line of the job's docstring as its help text."""
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        help_text = job.__doc__.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=help_text, description=help_text)
        job_parser.add_argument(
            "--inputs", required=True, help="folder of the input tables"
        )
        yield job, job_parser


def _build_warehouse_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="folder of progress and stored tables"
    )
    parser.add_argument(
        "--warehouse-format", default="parquet", help="parquet, avro or orc"
    )
    parser.add_argument(
        "--database", help="read and write the tables by name in this database"
    )
    parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="what a stored table, or legacy_daily, is called in the database",
    )
    return parser


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--inputs", required=True, help="folder of the input tables")
    parser.add_argument(
        "--input-format", default="parquet", help="parquet, avro or orc"
    )
    parser.add_argument(
        "--dump-folders", help="read the dumps from DUMP_FOLDERS/<day>/<feed>"
    )
    parser.add_argument(
        "--folder-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "NAME"),
        help="what a feed's dump folder is called, if not after the feed",
    )
    parser.add_argument("--rule", **_RULE_OPTION)
    return parser


def _job(warehouse: Warehouse, args: argparse.Namespace) -> ActivationJob:
    spark = warehouse.spark
    file_format = args.input_format
    source = inputs = Inputs(spark, args.inputs, file_format)
    if args.dump_folders:
        folder_names = dict(args.folder_name)
        source = DumpFolders(
            spark, args.dump_folders, file_format, folder_names=folder_names
        )
    return ActivationJob(
        source,
        Dictionaries.read(inputs),
        warehouse,
        _read_legacy_daily(inputs, args) if args.reconcile else None,
        args.notify,
        args.rules or (),
        wait_for_all=args.command == "scheduled",
    )


def _read_legacy_daily(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    if table_name := dict(args.table).get("legacy_daily"):
        return inputs.spark.table(f"{args.database}.{table_name}")
    return inputs.table("legacy_daily")
