"""Row updates of a purge run: status marks, archive stamps and the failure log.

Updates return the whole table with the changed values; nothing is modified in place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.timefmt import seconds_crossed, ts_literal
from lethe.operators.joins import KeySet, flag

# Purge modes: the status a document gets while its purge is pending, and the mode name that
# the failure log records.
MODES = {
    "normal": {"script": 1, "status": -28, "name": "Normal"},
    "archive": {"script": 2, "status": -25, "name": "spArchivedDeleteArchiveDocs_II"},
}
SCRIPT_MODES = {spec["script"]: mode for mode, spec in MODES.items()}

FAILURE_LOG_COLUMNS = ("script_name", "document_count", "min_doc_id", "max_doc_id",
                       "action_date", "duration", "info_message")


def mode_spec(mode: str) -> dict:
    if mode not in MODES:
        raise ValueError(f"unknown purge mode {mode!r}; expected one of {sorted(MODES)}")
    return MODES[mode]


def script_name(script: F.Column) -> F.Column:
    """Mode name logged for a numeric script value; null for unknown values."""
    expr = F.lit(None).cast("string")
    for number, mode in sorted(SCRIPT_MODES.items(), reverse=True):
        expr = F.when(script == number, F.lit(MODES[mode]["name"])).otherwise(expr)
    return expr


def mark_status(root: DataFrame, lo: int | None, hi: int | None, mode: str = "normal",
                key: str = "doc_id") -> DataFrame:
    """Set ``status`` of root rows with ``lo <= id <= hi`` to the mode's purge marker.

    The key set is the root's own rows in range, so no join is needed: a projection with a
    conditional keeps the scan, the update and the write in one stage.
    """
    marker = mode_spec(mode)["status"]
    if lo is None or hi is None or lo > hi:
        return root
    hit = F.col(key).between(F.lit(lo), F.lit(hi))
    cols = [F.when(hit, F.lit(marker)).otherwise(F.col("status")).cast("int").alias("status")
            if c == "status" else F.col(c) for c in root.columns]
    return root.select(*cols)


def stamp_deleted_date(log: DataFrame, keys: KeySet, run_ts: datetime | str,
                       key: str = "doc_id") -> DataFrame:
    """Set ``deleted_date`` to ``run_ts`` on log rows of purged documents; insert nothing."""
    flagged = flag(log, keys, [(key, keys.columns[0])], "__purged")
    cols = [F.when(F.col("__purged"), ts_literal(run_ts)).otherwise(F.col(c)).alias(c)
            if c == "deleted_date" else F.col(c) for c in log.columns]
    return flagged.select(*cols)


def log_failed_batches(attempts: DataFrame) -> DataFrame:
    """One failure-log row per failed batch attempt, keyed by ``attempt_id``.

    The duration counts second boundaries crossed between start and end, and the message is
    the stored error text itself.
    """
    failed = attempts.where(F.col("error_message").isNotNull())
    return failed.select(
        "attempt_id", script_name(F.col("script")).alias("script_name"),
        F.col("doc_count").cast("long").alias("document_count"),
        F.col("min_doc_id").cast("long"), F.col("max_doc_id").cast("long"),
        F.col("ended_at").alias("action_date"),
        seconds_crossed(F.col("started_at"), F.col("ended_at")).cast("long").alias("duration"),
        F.col("error_message").alias("info_message"))


def failure_log_rows(bounds: DataFrame, started: datetime, ended: datetime,
                     message: str) -> DataFrame:
    """Failure-log rows for batches of a run that did not complete."""
    return bounds.select(
        "script_name", F.col("doc_count").cast("long").alias("document_count"),
        F.col("min_doc_id").cast("long"), F.col("max_doc_id").cast("long"),
        ts_literal(ended).alias("action_date"),
        seconds_crossed(ts_literal(started), ts_literal(ended)).cast("long").alias("duration"),
        F.lit(message).alias("info_message"))
