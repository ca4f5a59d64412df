"""Storage layer: table schemas, CSV input and Parquet tables."""
