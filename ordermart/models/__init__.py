"""Machine learning models. Each trains on historical data and returns predictions for later data."""

from datetime import date

# Order and review models train on data available before this date and score the rest.
SCORING_START = date(2018, 5, 1)
SEED = 17
