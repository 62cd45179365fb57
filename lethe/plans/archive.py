"""Archiving closed documents, and putting archived ones back.

An archive run has fixed phases: first the records of all documents are written, then the pending
markers, then the surviving tables and the stamped archive log. The inputs are never changed, so a
run that stops between phases has lost nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators.archive import archive_records, closed_documents, returning_rows, with_missing_log_rows
from lethe.operators.joins import key_set
from lethe.plans.purge import PurgeResult, purge_range
from lethe.sources.plans import input_folders
from lethe.sources.sinks import check_output_path, write_tables

RESTORED_TABLES = ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp", "gsp_history")


@dataclass
class ArchiveRun:
    """The written archive, read back, and the purge that followed."""

    archive: DataFrame
    purge: PurgeResult


def archive_documents(spark: SparkSession, tables: Mapping[str, DataFrame], statuses: Sequence[int],
                      before: datetime | str, run_ts: datetime, folder: str, archive_set: str | None = None,
                      failure_log: str | None = None) -> ArchiveRun:
    """Copy closed documents whole to ``folder/archive``, then purge them into ``folder/tables``.

    ``tables`` needs the document tables and ``archive_log``. Every archived document has its log
    rows stamped with ``run_ts``; one without a log row gets one, in the set ``archive_set`` (by
    default the run's date). A purge that fails is logged in the failure log.
    """
    check_output_path(spark, folder, [path for df in tables.values() for path in input_folders(df)])
    keys = key_set(closed_documents(tables["doc_master"], statuses, before).select("doc_id"), "doc_id")
    archive_records(tables, keys).write.mode("errorifexists").parquet(f"{folder}/archive")
    log = with_missing_log_rows(tables["archive_log"], keys, run_ts, archive_set or f"{run_ts:%Y-%m-%d}")
    purge = purge_range(spark, {**tables, "archive_log": log}, None, None, batch_size=1, mode="archive", run_ts=run_ts,
                        out_dir=f"{folder}/tables", failure_log=failure_log, keys=keys)
    return ArchiveRun(spark.read.parquet(f"{folder}/archive"), purge)


def restore_documents(spark: SparkSession, archive: DataFrame, tables: Mapping[str, DataFrame], out_dir: str,
                      set_name: str | None = None) -> DataFrame:
    """Put the archived documents of ``set_name`` (null: all) and their rows back into ``tables``.

    Writes the restored tables under ``out_dir`` and reports rows before, restored and after for
    each. A row comes back as often as the original table held it, whatever number of records hold
    it; restoring again adds nothing.
    """
    records = archive if set_name is None else archive.where(F.col("set_name") == F.lit(set_name))
    restored = {name: tables[name].unionByName(returning_rows(records, name, tables[name])) for name in RESTORED_TABLES}
    paths = write_tables(spark, restored, out_dir, input_folders(archive))
    counts = [(name, tables[name].count(), spark.read.parquet(paths[name]).count()) for name in RESTORED_TABLES]
    return spark.createDataFrame([(name, before, after - before, after) for name, before, after in counts],
                                 "table_name string, rows_before long, rows_restored long, rows_after long")
