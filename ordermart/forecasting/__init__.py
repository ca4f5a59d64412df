"""Weekly sales, features and statistical forecasts of next week's units per product."""
