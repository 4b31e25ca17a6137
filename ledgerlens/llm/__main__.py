"""Command-line entry point for the corpus jobs: ``python -m ledgerlens.llm``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerlens.cli import get_public_functions
from ledgerlens.llm import jobs
from ledgerlens.runtime.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens.llm")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_public_functions(jobs).items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument("--data", required=True, help="the corpus folder")
        job_parser.add_argument(
            "--save", required=True, help="a new folder for the Parquet result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(spark or build_session(args.master), args.data)
    result.write.parquet(args.save)


if __name__ == "__main__":
    main()
