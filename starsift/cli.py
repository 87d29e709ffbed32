"""Command-line interface. Each job in :mod:`starsift.plans` is a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from starsift import scratch
from starsift.functions.catalog import MAIN_CATEGORY
from starsift.plans import (
    cleaning,
    full_analysis,
    learning,
    loading,
    overviews,
    product_links,
    rankings,
    segmentation,
    statistics,
    streams,
    text_mining,
)
from starsift.plans.steps import measures, preparation, scoring, transfers, wording
from starsift.session import build_session
from starsift.sources.database import Database, save_table
from starsift.streaming.runner import Pace

JOB_MODULES = (
    *(
        full_analysis,
        loading,
        cleaning,
        rankings,
        overviews,
        statistics,
        segmentation,
        text_mining,
        product_links,
    ),
    *(learning, streams, transfers, preparation, measures, scoring, wording),
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. A job is a public function with a ``spark`` parameter."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(job).parameters
    }


def parse_args(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> argparse.Namespace:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Product-review analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help=f"write the result to FOLDER/{name}.parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="rows to print (default: 100)",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser.parse_args(argv)


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job, optionally saving the result and printing its first rows."""
    result = args.function(spark, **_get_parameter_values(args.function, args))
    if args.save:
        result = save_table(result, args.save, args.job)
    if args.show:
        result.show(args.show, truncate=80)
    return result


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job in its own Spark session, then clean up its scratch tables."""
    args = parse_args(argv, modules)
    with build_session(args.master) as spark:
        try:
            run_job(spark, args)
        finally:
            scratch.remove_scratch_dir(spark)


def _get_job_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target, eval_str=True).parameters.values()
        if param.name != "spark"
    ]


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _get_job_parameters(target):
        if param.name == "source":
            parser.add_argument(
                "source", help="folder of the collections, or a connection URI"
            )
            parser.add_argument(
                "--format",
                default="parquet",
                help="parquet (default), json, orc, mongodb, ...",
            )
            parser.add_argument(
                "--database", help="name of a database within the source"
            )
            parser.add_argument(
                "--option",
                action="append",
                default=[],
                metavar="KEY=VALUE",
                help="reader option",
            )
            parser.add_argument(
                "--category",
                default=MAIN_CATEGORY,
                help="sales-rank category (default: %(default)s)",
            )
        elif param.annotation is Pace:
            _add_parameters(parser, Pace)
        elif param.default is param.empty:
            parser.add_argument(param.name)
        else:
            flag = "--" + param.name.replace("_", "-")
            converter = _get_type_converter(param.annotation)
            parser.add_argument(
                flag, type=converter, default=param.default, help="default: %(default)s"
            )


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    """Return an argparse type converter for an annotation. Optional numeric types also accept ``none``."""
    base_type, *other_types = get_args(annotation) or [annotation]

    def value(text: str) -> object:
        if base_type is bool:
            return bool(["false", "true"].index(text.lower()))
        return (
            None
            if other_types and base_type is not str and text.lower() == "none"
            else base_type(text)
        )

    return value


def _get_parameter_values(
    target: Callable, args: argparse.Namespace
) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        if param.name == "source":
            options = dict(option.split("=", 1) for option in args.option)
            return Database(
                args.source, args.database, args.format, options, args.category
            )
        if param.annotation is Pace:
            return Pace(**_get_parameter_values(Pace, args))
        return getattr(args, param.name)

    return {param.name: resolve_value(param) for param in _get_job_parameters(target)}
