"""Command-line interface: ``python -m parcelflow.llm JOB --input DIR --result DIR``. ``--help`` lists the jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from parcelflow.llm import queries
from parcelflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="parcelflow.llm", description="Run a corpus job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]:
            command = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command.set_defaults(job=job)
            command.add_argument(
                "--input", required=True, help="folder of the corpus tables"
            )
            command.add_argument(
                "--result", required=True, help="new folder for the result as Parquet"
            )
    args = parser.parse_args(argv)
    spark = build_session(f"parcelflow {args.job.__name__}")
    args.job(spark, args.input).write.parquet(args.result)


if __name__ == "__main__":
    main()
