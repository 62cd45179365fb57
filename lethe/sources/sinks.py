"""Writing results without ever touching an input.

Parquet files cannot be changed in place, so every job that "deletes" or "updates" writes new
tables to a folder that must not exist yet and must not overlap any folder it reads. Several
tables of one run go under one run folder; a ``_COMPLETE`` marker is written last so a reader
can tell a finished run from one that stopped part-way.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from lethe.sources.plans import input_folders

COMPLETE_MARKER = "_COMPLETE"


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.realpath(os.path.abspath(parsed.path if parsed.scheme else path))
    return f"{parsed.scheme}://{parsed.netloc}{os.path.normpath(parsed.path)}"


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent.rstrip("/") + "/")


def check_output_path(spark: SparkSession, out: str, inputs: Iterable[str] = ()) -> None:
    """Refuse an output that exists already, or lies inside or contains an input path."""
    out_n = _normalise(out)
    for source in inputs:
        src_n = _normalise(source)
        # The folder holding an input counts as input too: a table's files and its siblings.
        for guarded in (src_n, src_n.rsplit("/", 1)[0] or "/"):
            if _inside(out_n, guarded) or _inside(guarded, out_n):
                raise ValueError(f"output {out} overlaps input {source}")
    if path_exists(spark, out):
        raise FileExistsError(f"output {out} exists already")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, False).close()


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str,
                 inputs: Iterable[str] = (), parallel: int = 8,
                 first: Iterable[str] = ()) -> dict[str, str]:
    """Write each table to ``out_dir/<name>`` as Parquet, then mark the folder complete.

    The tables are independent, so their write jobs are submitted side by side from a few driver
    threads. ``errorifexists`` makes a second write to the same folder fail before touching the
    first; the completion marker is written only after every table is written. The tables named
    in ``first`` are finished before any other is begun.
    """
    inputs, first = list(inputs), set(first)
    for df in tables.values():
        inputs.extend(input_folders(df))
    check_output_path(spark, out_dir, inputs)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for names in ([n for n in tables if n in first], [n for n in tables if n not in first]):
            for future in [pool.submit(write, name) for name in names]:
                future.result()
    _touch(spark, f"{out_dir.rstrip('/')}/{COMPLETE_MARKER}")
    return paths


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a log table; earlier files are never rewritten."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_lines(spark: SparkSession, lines: DataFrame, out: str,
                     inputs: Iterable[str] = ()) -> str:
    """Write a one-column DataFrame as a plain text file (one line per row, no quoting)."""
    inputs = list(inputs) + input_folders(lines)
    check_output_path(spark, out, inputs)
    lines.write.mode("errorifexists").text(out)
    return out
