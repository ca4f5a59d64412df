"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes the data that arrived since its last run with the same output folder, then stops.
No job uses a watermark, because late data must never be dropped.
"""
