"""Batch jobs that load, clean and join the exports into modelling tables."""
