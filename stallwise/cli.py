"""Command-line interface: ``python -m stallwise <job> --data-dir <folder> [options]``.

Options are derived from each job's keyword-only parameters. Business rules come from a TOML file.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, time
from pathlib import Path

from stallwise.catalog import JOBS, JOBS_BY_TOPIC, Job, get_job_summary
from stallwise.clock import today
from stallwise.session import build_session
from stallwise.settings import RULE_SECTIONS, parse_rules
from stallwise.sinks.csv_files import CSV_WRITE_OPTIONS
from stallwise.sources.warehouse import SourceError
from stallwise.streaming.runner import Pace


def _time_or_none(text: str) -> time | None:
    return None if text == "none" else time.fromisoformat(text)


# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    str | None: {},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    time | None: {"type": _time_or_none, "metavar": "HH:MM|none"},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder with the source tables"
    )
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        if option.name == "output_dir":
            parser.add_argument(flag, required=True, help="the folder to publish in")
        elif option.annotation is Pace:
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that are new"
            )
            parser.add_argument(
                "--poll-seconds", type=int, help="keep running, at this interval"
            )
        elif option.annotation not in RULE_SECTIONS.values():
            default = today() if option.name == "as_of" else option.default
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[option.annotation]
            parser.add_argument(
                flag, default=default, help=f"default: {default}", **type_kwargs
            )
    parser.add_argument(
        "--rules", type=Path, help="a TOML file that changes the business rules"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: 20"
    )
    output.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    output.add_argument(
        "--save-csv", metavar="FOLDER", help="write the result to a new CSV folder"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stallwise", description="Marketplace reports on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    commands.add_parser("list", help="name all jobs; JOB --help describes one")
    for name, job in JOBS.items():
        fmt = argparse.RawDescriptionHelpFormatter
        command = commands.add_parser(
            name, description=inspect.getdoc(job), formatter_class=fmt
        )
        _add_options(command, job)
    return parser


def build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Build a job's keyword arguments from the parsed command-line arguments."""
    configs_by_type = parse_rules(args.rules.read_text("utf-8") if args.rules else "")
    if "poll_seconds" in args:
        configs_by_type[Pace] = Pace(args.files_per_batch, args.poll_seconds)
    return {
        option.name: configs_by_type.get(option.annotation)
        or getattr(args, option.name)
        for option in _get_job_options(job)
    }


def _format_job_list() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            topic,
            *[f"  {job.__name__:<30} {get_job_summary(job)}" for job in jobs],
        ]
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return

    job = JOBS[args.command]
    try:
        job_kwargs = build_job_kwargs(job, args)
    except (OSError, ValueError) as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stallwise").setLevel(logging.INFO)
    try:
        result = job(build_session(args.master), args.data_dir, **job_kwargs)
    except SourceError as exc:
        parser.exit(1, f"stallwise: {exc}\n")
    if args.save:
        result.write.parquet(args.save)
    elif args.save_csv:
        result.write.options(**CSV_WRITE_OPTIONS).csv(args.save_csv)
    else:
        result.show(args.show, truncate=40)
