"""Command-line interface: ``parcelflow JOB --input DIR --output DIR``. Use ``--help`` to list the jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from parcelflow import plans, streaming
from parcelflow.functions.tariff import Tariff
from parcelflow.session import build_session
from parcelflow.sources.kafka import KafkaBus
from parcelflow.sources.operational import ServiceDatabases
from parcelflow.sources.schemas import TOPICS
from parcelflow.streaming.consumer import Feed
from parcelflow.streaming.feeds import (
    BYTES_PER_BATCH,
    ROWS_PER_BATCH,
    FileFeed,
    KafkaFeed,
    ReplayFeed,
)
from parcelflow.streaming.monitoring import REFRESH_SECONDS


def _tariff(text: str) -> Tariff:
    return Tariff(**json.loads(text))


def _databases(text: str) -> ServiceDatabases:
    return ServiceDatabases(**json.loads(text))


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


# Maps each supported job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "output_dir": (
        "--output",
        {"required": True, "help": "folder of the job's tables"},
    ),
    "star_dir": (
        "--star",
        {"help": "output folder of a star load or stream, to read in place of the bus"},
    ),
    "index_dir": (
        "--index",
        {"help": "output folder of index_waybills, to fetch orders and parcels by key"},
    ),
    "month": (
        "--month",
        {"type": _month, "metavar": "YYYY-MM", "help": "take only this month"},
    ),
    "waybills": (
        "--waybills",
        {"nargs": "+", "metavar": "AWB", "help": "the waybills to look up"},
    ),
    "batch": (
        "--batch",
        {"type": int, "help": "number of the batch, as list_batches shows it"},
    ),
    "tariff": (
        "--tariff",
        {"type": _tariff, "help": "JSON object with the price list fields to change"},
    ),
    "database_url": ("--database-url", {"help": "JDBC URL of the target database"}),
    "databases": (
        "--databases",
        {
            "type": _databases,
            "help": "JSON object of JDBC URLs: orders, couriers, hubs",
        },
    ),
    "table": ("--table", {"help": "name of the table, as list_tables shows it"}),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions in ``plans`` and ``streaming`` that take (spark, data_dir)."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="parcelflow", description="Run a parcel logistics job on Spark."
    )
    parser.set_defaults(
        kafka=None, batch_rows=None, batch_bytes=None, batch_files=None, follow=None
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        parameters = inspect.signature(job).parameters
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--result",
            help="new folder for the result as Parquet (default: show some rows)",
        )
        for parameter in parameters.values():
            if parameter.name in _OPTIONS:
                flag, option_kwargs = _OPTIONS[parameter.name]
                default_kwargs = {"required": parameter.default is parameter.empty}
                command.add_argument(
                    flag, dest=parameter.name, **default_kwargs | option_kwargs
                )
        if "feed" in parameters:
            command.add_argument(
                "--kafka",
                metavar="SERVERS",
                help="read the bus from these Kafka brokers",
            )
            limits = command.add_mutually_exclusive_group()
            limits.add_argument(
                "--batch-rows",
                type=int,
                metavar="N",
                help="take at most N rows, in arrival order",
            )
            limits.add_argument(
                "--batch-bytes",
                type=int,
                metavar="N",
                help="take whole files of about N bytes in all",
            )
            limits.add_argument(
                "--batch-files",
                type=int,
                metavar="N",
                help="take N whole files at a time",
            )
            follow_kwargs = {
                "nargs": "?",
                "const": f"{REFRESH_SECONDS} seconds",
                "metavar": "INTERVAL",
            }
            command.add_argument(
                "--follow",
                help="keep polling for input, by default every %(const)s",
                **follow_kwargs,
            )
        if "bus" in parameters:
            command.add_argument(
                "--kafka", metavar="SERVERS", required=True, help="the Kafka brokers"
            )
        if "feed" in parameters or "bus" in parameters:
            command.add_argument(
                "--topic-prefix",
                default="",
                help="what precedes each topic's name on Kafka",
            )
    return parser


def _build_kafka_bus(args: argparse.Namespace) -> KafkaBus | None:
    if not args.kafka:
        return None
    return KafkaBus(args.kafka, {topic: args.topic_prefix + topic for topic in TOPICS})


def _build_source(args: argparse.Namespace) -> Feed | None:
    interval = args.follow
    n_rows = args.batch_rows
    n_bytes = args.batch_bytes
    n_files = args.batch_files
    if args.kafka:
        if (n_bytes, n_files) != (None, None):
            raise ValueError("a batch from Kafka is limited by --batch-rows")
        return KafkaFeed(
            _build_kafka_bus(args),
            interval,
            ROWS_PER_BATCH if n_rows is None else n_rows,
        )
    if n_rows is not None:
        return ReplayFeed(interval=interval, rows_per_batch=n_rows, min_batches=1)
    if (interval, n_bytes, n_files) == (None, None, None):
        return None
    return FileFeed(
        interval=interval,
        bytes_per_batch=BYTES_PER_BATCH if n_bytes is None else n_bytes,
        files_per_batch=n_files,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = build_parser().parse_args(argv)
    arg_values = vars(args) | {
        "bus": _build_kafka_bus(args),
        "feed": _build_source(args),
    }
    job_kwargs = {
        name: arg_values[name]
        for name in inspect.signature(args.job).parameters
        if arg_values.get(name) is not None
    }
    result_df = args.job(build_session(f"parcelflow {args.job.__name__}"), **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
