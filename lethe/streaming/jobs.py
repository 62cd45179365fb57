"""Streaming jobs: the failure log, daily code usage, code releases and purge requests.

Each job starts a Structured Streaming query with a checkpoint folder, so a stopped job resumes
where it left off. ``available_now`` processes everything present and stops (a catch-up run);
without it the query keeps running and the caller manages it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.codes import canonical_code, trimmed_upper
from lethe.operators.cache import job_scope
from lethe.operators.codes import CODE_COLUMNS, parse_code_notice
from lethe.operators.updates import log_failed_batches
from lethe.plans.requests import run_purge_requests
from lethe.streaming.sources import change_log_writer, latest_values, run_until_caught_up


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def failure_log_stream(attempts: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True):
    """Append one failure-log row per failed attempt as attempts arrive; repeats logged once.

    The file sink's commit log makes each micro-batch's files appear exactly once, even when a
    batch is replayed after a restart.
    """
    rows = log_failed_batches(attempts.dropDuplicates(["attempt_id"]))
    writer = (rows.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def code_usage_stream(icd: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Daily row counts per canonical code, updated as coded rows arrive, late ones included.

    No watermark: a row coded months ago still updates its day. Rows delivered twice (same row
    id) count once.
    """
    usage = (icd.dropDuplicates(["icd_row_id"])
             .select(canonical_code("dx_code").alias("dx_code"),
                     F.to_date("coded_at").alias("day"))
             .where(F.col("dx_code").isNotNull())
             .groupBy("dx_code", "day").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    writer = (usage.writeStream.outputMode("update").foreachBatch(change_log_writer(out))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def current_code_usage(spark: SparkSession, out: str) -> DataFrame:
    return latest_values(spark, out, ["dx_code", "day"], ["rows"])


def code_release_stream(notice_lines: DataFrame, codes: DataFrame, start_date: date | str,
                        out: str, checkpoint: str, available_now: bool = True):
    """Accept notice codes the code table does not know yet, the first notice row per code.

    "First" is by (file name, line number), kept as streaming state, so arrival order does not
    matter; a code already accepted is updated in place, never added twice.
    """
    known = codes.select(trimmed_upper("diagnosis_code").alias("__code")).distinct()
    parsed = parse_code_notice(notice_lines, start_date).withColumn(
        "__code", trimmed_upper("diagnosis_code"))
    fresh = parsed.join(known, "__code", "left_anti")
    first = fresh.groupBy("__code").agg(
        F.min_by(F.struct(*CODE_COLUMNS), F.struct("file_name", "line_no")).alias("__row"))
    rows = first.select("__code", *[F.col(f"__row.{c}").alias(c) for c in CODE_COLUMNS])
    writer = (rows.writeStream.outputMode("update").foreachBatch(change_log_writer(out))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def released_code_table(spark: SparkSession, codes: DataFrame, out: str) -> DataFrame:
    """The starting code table plus every accepted notice code."""
    accepted = latest_values(spark, out, ["__code"], list(CODE_COLUMNS)).drop("__code")
    return codes.select(*CODE_COLUMNS).unionByName(accepted)


def purge_request_stream(spark: SparkSession, requests: DataFrame,
                         tables: Mapping[str, DataFrame], state: str, checkpoint: str,
                         run_ts: datetime, available_now: bool = True):
    """Apply purge requests as they arrive; keep the purged tables and an outcome log.

    Requests take effect in ``requested_at`` order, whatever order they arrive in, so each
    micro-batch adds its requests to the received set (a repeated request counts once) and
    re-derives the outcome of all received requests from the original tables. Each committed
    step writes its surviving tables and outcomes under a new step folder of ``state``.
    """
    received_path = f"{state}/received/log"  # one level down: outputs may not lie beside an input
    outcomes_path = f"{state}/outcomes"

    def step(batch: DataFrame, batch_id: int) -> None:
        with job_scope():
            apply_step(batch, batch_id)

    def apply_step(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            received_path)
        received = spark.read.parquet(received_path).drop("batch_id").dropDuplicates(
            ["request_id"])
        folder = f"{state}/steps/step-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        result = run_purge_requests(spark, received, tables, folder, run_ts)
        result.outcomes.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "append").parquet(outcomes_path)

    writer = requests.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def current_request_outcomes(spark: SparkSession, state: str) -> DataFrame:
    """Outcome of every received request as of the newest committed step."""
    log = spark.read.parquet(f"{state}/outcomes")
    newest = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(newest)).drop("batch_id").dropDuplicates(
        ["request_id"])


__all__ = [
    "code_release_stream", "code_usage_stream", "current_code_usage", "current_request_outcomes",
    "failure_log_stream", "purge_request_stream", "released_code_table", "run_until_caught_up",
]
