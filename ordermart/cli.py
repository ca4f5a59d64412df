"""Command-line interface for building the medallion layers or running a job by name."""

import argparse
import logging
from collections.abc import Sequence

from ordermart.errors import OrdermartError
from ordermart.jobs import (
    discover_jobs,
    parse_options,
    has_output_param,
    get_job_summary,
)
from ordermart.plans.config import load_config
from ordermart.plans.medallion import run_medallion
from ordermart.session import build_session
from ordermart.sources.parquet import write_table

logger = logging.getLogger(__name__)

DEFAULT_CONFIG_FILE = "param_config.yaml"


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The default command builds the medallion layers."""
    parser = argparse.ArgumentParser(
        prog="ordermart",
        description="Build the bronze, silver and gold layers from CSV exports.",
    )
    parser.add_argument(
        "--config_file",
        default=DEFAULT_CONFIG_FILE,
        help="YAML settings (default: %(default)s)",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the latest run has finished",
    )
    parser.set_defaults(command=_run_medallion_command)

    subparsers = parser.add_subparsers(title="other commands")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument(
        "--data", required=True, help="the source tables, or a bronze layer"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the job's tables and result"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.set_defaults(command=_run_job)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments = parse_arguments(argv)
    try:
        arguments.command(arguments)
    except (OrdermartError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_medallion_command(arguments: argparse.Namespace) -> None:
    config = load_config(arguments.config_file)
    run_medallion(build_session(), config, arguments.resume).gold.printSchema()


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:28} {get_job_summary(job)}" for name, job in discover_jobs().items()
        )
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = parse_options(job, arguments.set)
    if has_output_param(job):
        options["output"] = arguments.output
    result = job(build_session(f"ordermart {arguments.job}"), arguments.data, **options)
    path = f"{arguments.output}/results/{arguments.job}.parquet"
    write_table(result, path)
    logger.info("stored the result at %s", path)
