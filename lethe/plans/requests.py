"""Running purge requests: validate all, apply the valid ones in order, report per request.

Requests take effect in ``requested_at`` order (then ``request_id``); a document belongs to the
first valid request whose range covers it, since later requests find it already gone. That
first claim is resolved for all documents at once (``first_cover``), after which the whole
request table is one cascade: the documents of all requests are purged together, audit rows
only for documents claimed by a request asking for it, and the archive log stamped only for
documents claimed by an archive-mode request.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.timefmt import ts_literal
from lethe.operators.cache import cached, written
from lethe.operators.deletes import doomed_by_key
from lethe.operators.intervals import first_cover
from lethe.operators.joins import key_set
from lethe.operators.keys import (assign_batches, check_batch_size, covered_by_ranges,
                                  range_keys)
from lethe.operators.ordered import rank_ascending
from lethe.operators.requests import request_checks
from lethe.operators.updates import MODES, script_name, stamp_deleted_date
from lethe.plans.cascade import build_cascade, run_cascade
from lethe.plans.purge import DOCUMENT_EDGES, REPORTED_TABLES, default_failure_log
from lethe.sources.sinks import append_table, check_output_path, path_exists


@dataclass
class RequestRun:
    out_dir: str
    paths: dict[str, str]
    outcomes: DataFrame


def claimed_documents(requests: DataFrame, master: DataFrame) -> DataFrame:
    """``doc_id``, ``request_id``, ``script``, ``audit`` of each document a request purges."""
    checked = request_checks(requests)
    runnable = checked.where(F.col("valid") & ~F.col("reversed"))
    ordered = rank_ascending(runnable, ["requested_at", "request_id"], "prio")
    claims = first_cover(master.select("doc_id"), ordered.select(
        "request_id", "prio", "min_doc_id", "max_doc_id"))
    return claims.join(runnable.select("request_id", "script", "audit"), "request_id")


def request_batches(claims: DataFrame, requests: DataFrame, default_size: int = 100) -> DataFrame:
    """Bounds of each request's batches, with its own mode name and batch size (one document in
    archive mode), for the failure log."""
    archive = F.col("script") == MODES["archive"]["script"]
    sized = requests.select("request_id", F.when(archive, 1).when(F.col("batch_size") >= 1, F.col("batch_size"))
                            .otherwise(default_size).alias("__size"))
    ranked = cached(rank_ascending(claims.select("request_id", "script", "doc_id"), ["request_id", "doc_id"], "__rank"))
    first = ranked.groupBy("request_id").agg(F.min("__rank").alias("__first")).join(sized, "request_id")
    batch = F.floor((F.col("__rank") - F.col("__first")) / F.col("__size"))
    return ranked.join(first, "request_id").groupBy("request_id", "script", batch.alias("batch_no")).agg(
        F.count(F.lit(1)).alias("doc_count"), F.min("doc_id").alias("min_doc_id"),
        F.max("doc_id").alias("max_doc_id")).withColumn("script_name", script_name(F.col("script")))


def run_purge_requests(spark: SparkSession, requests: DataFrame,
                       tables: Mapping[str, DataFrame], out_dir: str, run_ts: datetime,
                       failure_log: str | None = None, inputs=()) -> RequestRun:
    check_output_path(spark, out_dir, inputs)
    checked = cached(request_checks(requests))
    rejected = checked.where(~F.col("valid"))
    claims = written(claimed_documents(requests, tables["doc_master"]))
    subsets = [claims, claims.where(F.col("audit")),
               claims.where(F.col("script") == MODES["archive"]["script"])]
    with ThreadPoolExecutor(max_workers=3) as pool:
        keys, audit_keys, archive_keys = pool.map(
            lambda df: key_set(df.select("doc_id"), "doc_id", distinct=False), subsets)
    cascade = build_cascade(tables, DOCUMENT_EDGES, keys,
                            report_tables=[t for t in REPORTED_TABLES if t in tables])
    if "audit_result" in tables:
        cascade.dooms.setdefault("audit_result", []).append(doomed_by_key(audit_keys))
    deleted = claims.groupBy("request_id").agg(F.count(F.lit(1)).cast("long").alias("__n"))
    outcomes = checked.join(deleted, "request_id", "left").select(
        "request_id", F.when(F.col("valid"), "done").otherwise("rejected").alias("outcome"),
        "reason", F.when(F.col("valid"), F.coalesce(F.col("__n"), F.lit(0))).otherwise(0)
        .cast("long").alias("docs_deleted"))
    extra = {"rejected_requests": rejected.drop("valid", "reversed", "audit"),
             "request_outcomes": outcomes}
    if "archive_log" in tables:
        extra["archive_log"] = stamp_deleted_date(tables["archive_log"], archive_keys, run_ts)
    paths = run_cascade(spark, cascade, out_dir, failure_log or default_failure_log(spark),
                        "requests", run_ts, 100, extra=extra,
                        batches=lambda: request_batches(claims, requests))
    return RequestRun(out_dir, paths, spark.read.parquet(paths["request_outcomes"]))


def busiest_request(attempts: DataFrame) -> int | None:
    """The request with the most recorded attempts (ties: smallest id)."""
    row = (attempts.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("request_id").asc()).limit(1).collect())
    return row[0]["request_id"] if row else None


def resume_plan(request: dict, attempts: DataFrame, master: DataFrame,
                default_size: int = 100) -> DataFrame:
    """Pending documents of one request, assigned to fresh batches (``doc_id``, ``batch_no``)."""
    size = request.get("batch_size")
    size = int(size) if size is not None and size >= 1 else default_size
    keys = range_keys(master, request.get("min_doc_id"), request.get("max_doc_id"))
    done = attempts.where((F.col("request_id") == F.lit(request["request_id"]))
                          & F.col("error_message").isNull() & F.col("ended_at").isNotNull())
    flagged = covered_by_ranges(keys.df.select("doc_id"), done)
    pending = flagged.where(~F.col("covered")).select("doc_id")
    return assign_batches(pending, check_batch_size(size))


def new_attempt_rows(plan: DataFrame, request: dict, first_id: int, run_ts: datetime) -> DataFrame:
    """One successful attempt row per new batch, for the attempt log."""
    bounds = plan.groupBy("batch_no").agg(F.count(F.lit(1)).cast("int").alias("doc_count"),
                                          F.min("doc_id").alias("min_doc_id"),
                                          F.max("doc_id").alias("max_doc_id"))
    return bounds.select(
        (F.lit(first_id) + F.col("batch_no")).cast("long").alias("attempt_id"),
        F.lit(request["request_id"]).cast("long").alias("request_id"),
        F.lit(request.get("script")).cast("short").alias("script"), "batch_no", "doc_count",
        "min_doc_id", "max_doc_id", ts_literal(run_ts).alias("started_at"),
        ts_literal(run_ts).alias("ended_at"), F.lit(None).cast("string").alias("error_message"))


def resume_purge(spark: SparkSession, request: dict, attempts: DataFrame,
                 tables: Mapping[str, DataFrame], out_dir: str, attempt_log: str,
                 run_ts: datetime, inputs=()) -> tuple[DataFrame, dict[str, str]]:
    """Purge only the pending documents of a request and log one attempt per new batch."""
    check_output_path(spark, out_dir, inputs)
    plan = cached(resume_plan(request, attempts, tables["doc_master"]))
    keys = key_set(plan.select("doc_id"), "doc_id", distinct=False)
    cascade = build_cascade(tables, DOCUMENT_EDGES, keys, audit=request.get("delete_audit") == 1,
                            report_tables=[t for t in REPORTED_TABLES if t in tables])
    mode = "archive" if request.get("script") == MODES["archive"]["script"] else "normal"
    size = request.get("batch_size")
    size = 1 if mode == "archive" else (int(size) if size is not None and size >= 1 else 100)
    extra = {"resume_batches": plan}
    if mode == "archive" and "archive_log" in tables:
        extra["archive_log"] = stamp_deleted_date(tables["archive_log"], keys, run_ts)
    paths = run_cascade(spark, cascade, out_dir, default_failure_log(spark), MODES[mode]["name"],
                        run_ts, size, extra=extra)
    known = attempts.select("attempt_id")
    if path_exists(spark, attempt_log):
        known = known.unionByName(spark.read.parquet(attempt_log).select("attempt_id"))
    top = known.agg(F.max("attempt_id")).first()[0]
    append_table(new_attempt_rows(plan, request, (top or 0) + 1, run_ts), attempt_log)
    return spark.read.parquet(paths["resume_batches"]), paths
