"""Streaming jobs run as catch-up runs: read the table as a stream, process it, return the result.

Each job keeps its sink and checkpoint under ``state`` (a new folder in the work folder by
default); running it again with the same ``state`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs import codes as code_jobs
from lethe.jobs import keys as key_jobs
from lethe.jobs import requests as request_jobs
from lethe.jobs.audits import CANONICAL_SQL
from lethe.jobs.defaults import SAMPLE
from lethe.operators.cache import releasing
from lethe.session import new_run_dir
from lethe.sources.tables import DOCUMENT_TABLES, load_tables, scan_table, table_path
from lethe.streaming import jobs as S
from lethe.streaming.sources import table_stream


@releasing
def stream_failed_batches(spark: SparkSession, root: str, state: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The failure log maintained from purge attempts arriving as a stream."""
    state = state or new_run_dir(spark, "stream-failures")
    attempts = table_stream(spark, table_path(root, "purge_attempts"),
                            max_files_per_trigger=max_files_per_trigger)
    S.run_until_caught_up(S.failure_log_stream(attempts, f"{state}/log", f"{state}/checkpoint"))
    return spark.read.parquet(f"{state}/log")


STREAM_FAILED_BATCHES_SQL = key_jobs.LOG_FAILED_BATCHES_SQL


@releasing
def stream_code_usage(spark: SparkSession, root: str, state: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily usage counts per canonical code, kept current as coded rows stream in."""
    state = state or new_run_dir(spark, "stream-usage")
    icd = table_stream(spark, table_path(root, "doc_icd10"),
                       max_files_per_trigger=max_files_per_trigger)
    S.run_until_caught_up(S.code_usage_stream(icd, f"{state}/changes", f"{state}/checkpoint"))
    return S.current_code_usage(spark, f"{state}/changes")


STREAM_CODE_USAGE_SQL = f"""
SELECT dx_code, day, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT {CANONICAL_SQL} AS dx_code, CAST(coded_at AS DATE) AS day FROM doc_icd10)
WHERE dx_code IS NOT NULL GROUP BY dx_code, day
"""


@releasing
def stream_code_releases(spark: SparkSession, root: str, start_date=SAMPLE["start_date"],
                         state: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The code table kept current as notice lines stream in, adding only unknown codes."""
    state = state or new_run_dir(spark, "stream-releases")
    lines = table_stream(spark, table_path(root, "code_text"),
                         max_files_per_trigger=max_files_per_trigger).where(
        F.col("kind") == "notice")
    codes = scan_table(spark, root, "dx_codes")
    S.run_until_caught_up(S.code_release_stream(lines, codes, start_date, f"{state}/accepted",
                                                f"{state}/checkpoint"))
    return S.released_code_table(spark, codes, f"{state}/accepted")


STREAM_CODE_RELEASES_SQL = code_jobs.RELEASE_CODES_SQL.replace(
    "SELECT * FROM t WHERE termination_date IS NULL AND invalid = 0", "SELECT * FROM t")


@releasing
def stream_purge_requests(spark: SparkSession, root: str, run_ts=SAMPLE["run_ts"],
                          state: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Purge requests applied as they arrive; the outcome of every request once caught up."""
    state = state or new_run_dir(spark, "stream-requests")
    requests = table_stream(spark, table_path(root, "purge_requests"),
                            max_files_per_trigger=max_files_per_trigger)
    tables = load_tables(spark, root, list(DOCUMENT_TABLES) + ["archive_log"])
    S.run_until_caught_up(S.purge_request_stream(spark, requests, tables, state,
                                                 f"{state}/checkpoint", run_ts))
    return S.current_request_outcomes(spark, state)


STREAM_PURGE_REQUESTS_SQL = request_jobs.RUN_PURGE_REQUESTS_SQL
