"""Streaming sources and the change-log sink shared by the streaming jobs.

A table arriving as files (a landing folder, or a single Parquet file) is read with the file
stream source; ``max_files_per_trigger`` controls how much each micro-batch takes.

Stateful aggregations emit, per micro-batch, the keys whose value changed (update mode). The
change-log sink appends those rows with the batch id; the current table is the value from the
newest batch per key. A replayed batch (after a restart) appends the same values again, which
the newest-per-key read absorbs, so nothing is ever rewritten or deleted.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file) as they appear."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        # A single file: the stream source needs a folder, so match the file by a pattern.
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def change_log_writer(path: str):
    """``foreachBatch`` function appending a micro-batch's changed rows with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_values(spark: SparkSession, path: str, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Current table of a change log: per key, the values written by the newest batch."""
    log = spark.read.parquet(path)
    newest = F.max_by(F.struct(*columns), F.col("batch_id"))
    return log.groupBy(*keys).agg(newest.alias("__v")).select(
        *keys, *[F.col(f"__v.{c}").alias(c) for c in columns])


def run_until_caught_up(query) -> None:
    """Wait for an available-now query and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
