"""storelens: retail order analytics and log search as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers: typed exports, raw delimited text, directory trees of logs.
* ``functions`` -- Column-level helpers (parsing, dates, money, text rendering).
* ``operators`` -- DataFrame -> DataFrame building blocks (joins, reports, log search).
* ``plans``     -- runnable jobs that read a data folder and return a result DataFrame.
* ``sinks``     -- writers for delimited text and compressed Parquet.
* ``streaming`` -- incremental and streaming versions of the ingest, revenue and search jobs.
* ``workspace`` -- the shared folder (``spark.checkpoint.dir``) for checkpoints and outputs.
"""

__version__ = "0.1.0"
