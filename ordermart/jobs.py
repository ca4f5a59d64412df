"""Discovery and option parsing for jobs that can be run by name.

A job is a public function ``(spark, data_dir, ...) -> DataFrame`` in one of ``JOB_PACKAGES``.
Jobs that write tables also take an ``output`` directory. Matching functions are discovered
automatically and need no registration.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from ordermart.errors import ConfigError

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "quality", "forecasting", "reports", "models", "streaming")

_OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple: lambda text: text.split(","),
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    return {
        name: member
        for module in _iter_job_modules()
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def has_output_param(job: Job) -> bool:
    """Return whether the job has an ``output`` parameter."""
    return "output" in inspect.signature(job).parameters


def parse_options(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into job keyword arguments, inferring types from defaults."""
    parsers = {
        name: _OPTION_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(job).parameters.items()
        if type(parameter.default) in _OPTION_PARSERS
    }
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ConfigError(
                f"{job.__name__} has no option {name}; it has {list(parsers)}"
            )
        try:
            options[name] = parsers[name](raw_value)
        except ValueError as error:
            raise ConfigError(f"option {name}: {error}") from error
    return options


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            yield importlib.import_module(f"{package.__name__}.{module.name}")


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
