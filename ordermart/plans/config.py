"""Configuration for the bronze, silver and gold job."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from ordermart.errors import ConfigError
from ordermart.sources.csv_files import DEFAULT_FILE_PREFIX

try:
    import yaml
except ImportError:
    yaml = None

GOLD_TABLE = "big_table"
GOLD_PARTITION_COLUMNS = ("english_category_name",)


@dataclass(frozen=True)
class Layout:
    """Storage paths for the bronze, silver and gold tables."""

    output_folder: str
    bronze_layer: str = "bronze_layer"
    silver_layer: str = "silver_layer"
    gold_layer: str = "gold_layer"
    partition_columns: tuple[str, ...] = GOLD_PARTITION_COLUMNS

    def bronze(self, table_name: str) -> str:
        """Return the path of a bronze table."""
        return f"{self.output_folder}/{self.bronze_layer}/{table_name}_bronze.parquet"

    def silver(self, table_name: str) -> str:
        """Return the path of a silver table."""
        return f"{self.output_folder}/{self.silver_layer}/{table_name}_silver.parquet"

    @property
    def gold(self) -> str:
        """The path of the gold table."""
        return f"{self.output_folder}/{self.gold_layer}/{GOLD_TABLE}_gold.parquet"


@dataclass(frozen=True)
class JobConfig:
    """The job's input CSV files and output storage layout.

    ``time_layout`` is the Spark datetime pattern for exports not in year-month-day format.
    """

    input_folder: str
    files: tuple[str, ...]
    layout: Layout
    file_prefix: str = DEFAULT_FILE_PREFIX
    time_layout: str | None = None

    @classmethod
    def from_mapping(cls, settings: Any) -> "JobConfig":
        """Validate parsed settings and build a config. See ``param_config.yaml`` for the format."""
        paths = _get_setting(settings, "paths", Mapping)
        files = _get_name_list(settings, "files")
        layout = Layout(
            output_folder=_get_setting(paths, "output_folder", str),
            bronze_layer=_get_setting(paths, "bronze_layer", str),
            silver_layer=_get_setting(paths, "silver_layer", str),
            gold_layer=_get_setting(paths, "gold_layer", str),
            partition_columns=_get_name_list(settings, "partition_columns"),
        )
        has_prefix = "file_prefix" in settings
        prefix = (
            _get_setting(settings, "file_prefix", str)
            if has_prefix
            else _infer_file_prefix(files)
        )
        time_layout = (
            _get_setting(settings, "time_layout", str)
            if "time_layout" in settings
            else None
        )
        return cls(
            _get_setting(paths, "input_folder", str), files, layout, prefix, time_layout
        )


def load_config(path: str) -> JobConfig:
    """Read a YAML configuration file."""
    if yaml is None:
        raise ConfigError("reading a configuration file needs the PyYAML package")
    try:
        return JobConfig.from_mapping(
            yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        )
    except yaml.YAMLError as error:
        raise ConfigError(f"{path} is not valid YAML: {error}") from error


def _get_setting(section: Any, key: str, expected_type: type) -> Any:
    value = section.get(key) if isinstance(section, Mapping) else None
    if not isinstance(value, expected_type):
        raise ConfigError(
            f"setting {key} must be a {expected_type.__name__.lower()}, not {value!r}"
        )
    return value


def _get_name_list(section: Any, key: str) -> tuple[str, ...]:
    values = _get_setting(section, key, list)
    if not all(isinstance(value, str) for value in values):
        raise ConfigError(f"setting {key} must list text values, not {values!r}")
    return tuple(values)


def _infer_file_prefix(files: tuple[str, ...]) -> str:
    """The shop's name, taken from files that are all called ``<shop>_<table>_dataset.csv``."""
    file_names = [
        file.rpartition("/")[2] for file in files if file.endswith("_dataset.csv")
    ]
    prefixes = {name.partition("_")[0] for name in file_names}
    return (
        f"{prefixes.pop()}_"
        if len(file_names) > 1 and len(prefixes) == 1
        else DEFAULT_FILE_PREFIX
    )
