"""Composite jobs: the daily run, backfills, report specs, slicing and incremental maintenance."""
