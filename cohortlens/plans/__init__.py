"""Composed jobs. Each ``(spark, folder, ...)`` function reads tables named
``<folder>/<table>.parquet`` and returns its result as a DataFrame."""
