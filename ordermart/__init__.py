"""Build modelling tables, forecasts and reports from marketplace exports with Apache Spark."""

__version__ = "0.1.0"
