"""Purge requests and the attempt history of earlier runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.timefmt import elapsed_seconds
from lethe.operators.impact import range_impact
from lethe.operators.intervals import count_in_ranges


def request_checks(requests: DataFrame) -> DataFrame:
    """Requests with ``reason`` (first failing check), ``valid``, ``reversed`` and ``audit``.

    Checks in order: the mode must be 1 or 2, both bounds must be set, and the batch size must
    be at least 1.
    """
    reason = (F.when(F.col("script").isNull() | ~F.col("script").isin(1, 2), "bad_script")
              .when(F.col("min_doc_id").isNull() | F.col("max_doc_id").isNull(), "null_bound")
              .when(F.col("batch_size").isNull() | (F.col("batch_size") < 1), "bad_batch_size"))
    checked = requests.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return checked.select(
        "*", valid.alias("valid"), (valid & (F.col("min_doc_id") > F.col("max_doc_id"))).alias("reversed"),
        F.coalesce(F.col("delete_audit") == 1, F.lit(False)).alias("audit"))


def validate_purge_requests(requests: DataFrame, master: DataFrame) -> DataFrame:
    """Per request: validity, the first failing check, reversal, documents covered, audit flag."""
    checked = request_checks(requests)
    runnable = checked.where(F.col("valid") & ~F.col("reversed"))
    counts = count_in_ranges(master.select("doc_id"), runnable.select(
        "request_id", "min_doc_id", "max_doc_id"))
    joined = checked.join(counts, "request_id", "left")
    doc_count = (F.when(~F.col("valid"), F.lit(None))
                 .when(F.col("reversed"), F.lit(0))
                 .otherwise(F.coalesce(F.col("n"), F.lit(0))))
    return joined.select("request_id", "valid", "reason", "reversed",
                         doc_count.cast("long").alias("doc_count"), "audit")


def request_impact(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per request and document table: the rows that would go if this request ran next, alone.

    Invalid requests, reversed ranges and ranges without documents delete nothing; audit rows count
    only for requests that purge them. A row within reach of several requests counts for each.
    """
    checked = request_checks(requests)
    runs = F.col("valid") & ~F.col("reversed")
    found = range_impact(tables, checked.where(runs).select(F.col("min_doc_id").alias("lo"), F.col("max_doc_id").alias("hi")))
    names = [F.lit(name) for name in ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp", "gsp_history", "audit_result")]
    asked = checked.select("request_id", F.when(runs, F.col("min_doc_id")).alias("lo"), F.when(runs, F.col("max_doc_id")).alias("hi"),
                           "audit", F.explode(F.array(*names)).alias("table_name"))
    counts = F.when((F.col("table_name") != "audit_result") | F.col("audit"), F.col("n"))
    return asked.join(found, ["lo", "hi", "table_name"], "left").select(
        "request_id", "table_name", F.coalesce(counts, F.lit(0)).cast("long").alias("rows_deleted"))


def pending_failed_ranges(attempts: DataFrame) -> DataFrame:
    """Batches whose latest attempt (by start time, then attempt id) failed or stopped."""
    latest = F.max_by(F.struct("min_doc_id", "max_doc_id", "error_message", "ended_at"),
                      F.struct("started_at", "attempt_id"))
    per_batch = attempts.groupBy("request_id", "batch_no").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"), latest.alias("__last"))
    pending = per_batch.where(F.col("__last.error_message").isNotNull()
                              | F.col("__last.ended_at").isNull())
    return pending.select("request_id", "batch_no", F.col("__last.min_doc_id").alias("min_doc_id"),
                          F.col("__last.max_doc_id").alias("max_doc_id"), "attempts",
                          F.col("__last.error_message").alias("last_error"))


def failure_summary(attempts: DataFrame) -> DataFrame:
    """Per purge mode: attempts, failures, stops, failed batches and mean duration."""
    failed = F.col("error_message").isNotNull()
    stopped = F.col("error_message").isNull() & F.col("ended_at").isNull()
    seconds = F.when(F.col("ended_at").isNotNull(),
                     elapsed_seconds(F.col("started_at"), F.col("ended_at")))
    return attempts.groupBy("script").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count(F.when(failed, 1)).cast("long").alias("failed"),
        F.count(F.when(stopped, 1)).cast("long").alias("stopped"),
        F.countDistinct(F.when(failed, F.struct("request_id", "batch_no"))).cast("long")
        .alias("failed_batches"),
        F.avg(seconds).alias("mean_seconds"))
