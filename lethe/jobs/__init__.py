"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``. Keyword arguments carry the
job's parameters; their defaults are the sample values of the examples in the README (a
thousand-id range, the documented run time and release date), so every job can be run as is.

Many jobs have a ``*_SQL`` constant next to them: the same result written as plain SQL over
views named after the tables. Tests run it in DuckDB to check the Spark job independently.
Templates contain ``{name}`` placeholders filled by ``render_sql``.
"""

from __future__ import annotations

from lethe.jobs.defaults import SAMPLE, render_sql

__all__ = ["SAMPLE", "render_sql"]
