"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.costs import jobs as cost_jobs
from fleetlens.plans.inventory import jobs as inventory_jobs
from fleetlens.plans.limits import jobs as limit_jobs
from fleetlens.plans.metrics import jobs as metric_jobs
from fleetlens.plans.network import jobs as network_jobs
from fleetlens.plans.prices import jobs as price_jobs
from fleetlens.plans.sizing import jobs as sizing_jobs
from fleetlens.plans.usage import jobs as usage_jobs
from fleetlens.plans.warehouse import jobs as warehouse_jobs
from fleetlens.session import build_session
from fleetlens.streaming import jobs as stream_jobs

JOB_MODULES = [
    metric_jobs,
    inventory_jobs,
    price_jobs,
    network_jobs,
    limit_jobs,
    sizing_jobs,
    cost_jobs,
    usage_jobs,
    warehouse_jobs,
    stream_jobs,
]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job entry points defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.getmodule(job) is module and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(
        "fleetlens", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="else print N rows"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    param_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if param_type is bool:
        subparser.add_argument(option, action="store_true")
    else:
        converter = _PARSERS.get(param_type, param_type)
        default = parameter.default
        subparser.add_argument(
            option, type=converter, default=default, help="default: %(default)s"
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job selected on the command line and print or save its result."""
    args = vars(build_parser(modules).parse_args(argv))
    job_name, output_dir, num_rows = (args.pop(key) for key in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = discover_jobs(modules)[job_name](spark, **args)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=60)
