"""lethe: cascading purges and reference-code upkeep for a document database, on Spark.

The library removes a range of documents and every row that depends on them from a set of
related Parquet tables, reports what each table lost, and keeps a diagnosis-code table and its
pipe-delimited description files current. All work is expressed with DataFrame operations so
that Catalyst plans the scans, joins and shuffles.

Layout:

* ``sources``    reading tables and writing results (never over an input)
* ``functions``  column expressions shared by many jobs (canonical codes, time text, ...)
* ``operators``  DataFrame-in, DataFrame-out building blocks (deletes, keys, codes, audits, ...)
* ``plans``      whole jobs assembled from operators (cascade purge, request runner, release)
* ``streaming``  Structured Streaming versions of the log, usage, release and request jobs
* ``jobs``       one callable per named job, taking ``(spark, root)`` and returning a DataFrame
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
