"""Spark SQL data types for marketplace columns."""

TEXT = "string"
INTEGER = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"

# Use decimal so that sums are exact and independent of partitioning.
MONEY = "decimal(18,2)"

# Wall-clock time. The exports do not specify a time zone, and none is assumed.
TIME = "timestamp_ntz"
