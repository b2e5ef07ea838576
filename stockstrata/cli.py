"""Command-line interface: ``python -m stockstrata <job> <landing_dir> [options]``.

A job is any public function in the ``AREAS`` packages that returns a DataFrame and whose first
parameters are ``spark``, ``landing_dir`` and ``warehouse_dir``. Other parameters become options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

import stockstrata
from stockstrata.session import build_session

AREAS = (
    "bronze silver gold plans quality kpi supply forecasting streaming layout".split()
)

_JOB_PARAMETERS = ["spark", "landing_dir", "warehouse_dir"]


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by ``<area>.<function>``."""
    jobs = {}
    for area in AREAS:
        package = importlib.import_module(f"{stockstrata.__name__}.{area}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[f"{area}.{name}"] = function
    return jobs


def _is_job(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function)
    leading_params = list(signature.parameters)[: len(_JOB_PARAMETERS)]
    return (
        leading_params == _JOB_PARAMETERS and signature.return_annotation == "DataFrame"
    )


def build_parser() -> argparse.ArgumentParser:
    """Return a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="stockstrata", description=stockstrata.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("landing_dir", help="the folder in which raw data arrives")
        command.add_argument("--warehouse-dir", help="the folder of the stored tables")
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for parameter in list(inspect.signature(job).parameters.values())[
            len(_JOB_PARAMETERS) :
        ]:
            default = parameter.default
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    type(default).fromisoformat
                    if isinstance(default, date)
                    else json.loads
                ),
                default=default,
                help=f"{'in ISO format' if isinstance(default, date) else 'as JSON'}; {default}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its result or write it to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(stockstrata.__name__).setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows_to_show, truncate=False)
