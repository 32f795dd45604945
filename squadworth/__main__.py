"""Command line: ``python -m squadworth JOB SOURCE_DIR [OUTPUT_DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from squadworth.catalog import JOBS, Job
from squadworth.sources.store import Outputs


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="squadworth", description="Estimate what football players are worth."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source_dir", help="folder that holds the source tables")
        subparser.add_argument(
            "output_dir", nargs="?", help="folder for the result tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        for param in inspect.signature(job).parameters.values():
            if param.default not in (param.empty, None):
                flag = f"--{param.name.replace('_', '-')}"
                param_type = type(param.default)
                arg_kwargs = (
                    {"action": argparse.BooleanOptionalAction}
                    if param_type is bool
                    else {"type": param_type}
                )
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **arg_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job. If the job writes no tables itself, save its result under the job's name."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, output_dir, rows_to_show = (
        options.pop(key) for key in ("job", "output_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("squadworth").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"squadworth {name}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    job = jobs[name]
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, output_dir=output_dir, **options)
    else:
        result = job(spark, **options)
        if output_dir:
            outputs = Outputs(spark, output_dir)
            outputs.publish(**{name: result})
            result = outputs.read(name)
    if rows_to_show:
        result.show(rows_to_show, truncate=False)


if __name__ == "__main__":
    main()
