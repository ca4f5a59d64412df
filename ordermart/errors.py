"""Exceptions raised for invalid input or configuration."""


class OrdermartError(Exception):
    """Base class of every error raised by this package."""


class ConfigError(OrdermartError, ValueError):
    """A job configuration or a required Spark setting is missing or invalid."""


class MissingColumnError(OrdermartError, ValueError):
    """A table is missing a required column."""


class MalformedCsvError(OrdermartError, ValueError):
    """A CSV file cannot be split into records."""


class MissingLoadError(OrdermartError):
    """One of a stored table's load directories is missing."""


class TableError(OrdermartError):
    """Reading or writing a table failed. The original exception is available as ``__cause__``."""

    def __init__(self, table: str, cause: Exception) -> None:
        super().__init__(f"table {table}: {cause}")
        self.table = table
