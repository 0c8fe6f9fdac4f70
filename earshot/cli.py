"""Run any job from the command line; its keyword parameters become options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence
from types import ModuleType

from earshot.errors import InputError
from earshot.jobs import JOB_MODULES, discover_jobs
from earshot.runtime import build_session
from earshot.sources.store import Store


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earshot", description="Run a job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="store the result as a Parquet table in this folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            kwargs = (
                {"action": "store_true"}
                if arg_type is bool
                else {"type": arg_type, "default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                help="default: %(default)s",
                **kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = discover_jobs(modules)[job_name](spark, **options)
    except InputError as error:
        print(f"earshot: {error}", file=sys.stderr)
        return 2
    if output_dir:
        result = Store(spark, output_dir).save(job_name, result)
    if show_rows:
        result.show(show_rows, truncate=60)
    return 0
