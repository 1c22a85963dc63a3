"""Runnable jobs. Each takes a ``SparkSession`` and the folder holding the shop's tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame; jobs that publish files
also take the output folder."""
