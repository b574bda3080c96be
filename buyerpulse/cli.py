"""Run a job from the command line: `python -m buyerpulse review_alerts <data folder> --out <folder>`."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from buyerpulse import plans
from buyerpulse.session import build_session
from buyerpulse.sinks.outputs import Outputs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs in `buyerpulse.plans`."""
    modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return {
        name: job
        for info in modules
        for name, job in get_module_jobs(importlib.import_module(info.name)).items()
    }


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="buyerpulse",
        description="Customer-feedback analytics on Apache Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument("--out", help="the folder for the job's tables and reports")
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option, as JSON or text",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit decides that"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    signature = inspect.signature(job)
    job_writes_output = "out_dir" in signature.parameters
    if job_writes_output:
        options["out_dir"] = args.out
    try:
        signature.bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    for name, value in options.items():
        if is_dataclass(default := signature.parameters[name].default):
            options[name] = replace(default, **value)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("buyerpulse").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **options)
    if args.out and not job_writes_output:
        result = Outputs(spark, args.out).save(args.job, result)
    if args.show:
        result.show(args.show, truncate=60)
