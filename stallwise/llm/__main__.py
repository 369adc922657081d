"""CLI entry point: ``python -m stallwise.llm <job> --data-dir <folder> [--save <folder>]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stallwise.llm.jobs import JOBS
from stallwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stallwise.llm", description="Corpus jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", required=True, help="the folder with the tables"
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit doesn't set it"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="a new Parquet folder for the result"
        )
    args = parser.parse_args(argv)

    result = args.job(build_session(args.master), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
