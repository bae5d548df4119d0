"""Command-line interface: ``python -m demandcast JOB --input FOLDER --output FOLDER``.

Each job is exposed as a subcommand, with its keyword-only arguments as options.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from demandcast.plans import (
    audit,
    baselines,
    cycle,
    delivery,
    evaluation,
    features,
    forecasting,
    incremental,
    ingest,
    panel,
    reports,
    sales,
    stages,
)
from demandcast.session import build_session
from demandcast.sources.outputs import Outputs
from demandcast.sources.scratch import scratch_scope
from demandcast.sources.tables import verify_columns
from demandcast.streaming import monitoring, totals, uploads

_BATCH_JOB_MODULES = [
    stages,
    ingest,
    audit,
    sales,
    panel,
    features,
    reports,
    baselines,
    evaluation,
    forecasting,
]
_MAINTENANCE_JOB_MODULES = [delivery, cycle, incremental, totals, monitoring, uploads]

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions in ``modules`` whose only positional parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(inspect.unwrap(job)).args == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_BATCH_JOB_MODULES, *_MAINTENANCE_JOB_MODULES)

# Not exposed as options: these are either set by --output or take DataFrames.
_EXCLUDED_PARAMS = ("output_dir", "batches")


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, Any]:
    defaults = inspect.unwrap(job).__kwdefaults__ or {}
    return {
        name: default
        for name, default in defaults.items()
        if name not in _EXCLUDED_PARAMS
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = "--" + name.replace("_", "-")
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, getattr(default, field.name))
    elif name == "paths":
        parser.add_argument(
            flag,
            nargs="+",
            default=[],
            metavar="TABLE=PATH",
            type=lambda text: text.split("=", 1),
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            nargs=2,
            default=default,
            metavar=("LOW", "HIGH"),
            type=type(default[0]),
            help=f"default: {default}",
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            flag, default=default, type=arg_type, help=f"default: {default}"
        )


def _get_option_value(args: argparse.Namespace, name: str, default: Any) -> Any:
    if is_dataclass(default):
        return replace(
            default,
            **{field.name: getattr(args, field.name) for field in fields(default)},
        )
    return dict(args.paths) if name == "paths" else getattr(args, name)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="demandcast", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and show its first rows. If the job does not write its own output, save it under the job name."""
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    options = {
        name: _get_option_value(args, name, default)
        for name, default in _get_job_options(job).items()
    }
    spark = build_session(f"demandcast {args.job}")
    verify_columns(spark, args.input)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, output_dir=args.output, **options)
    else:
        with scratch_scope():
            result_df = Outputs(spark, args.output).write(
                args.job, job(spark, args.input, **options)
            )
    result_df.show(truncate=False)


if __name__ == "__main__":
    main()
