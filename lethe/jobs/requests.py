"""Purge-request jobs: validation, merged ranges, retries, failure summaries, runs and resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs.defaults import SAMPLE
from lethe.operators import requests as Q
from lethe.operators.cache import releasing
from lethe.operators.intervals import merge_ranges
from lethe.plans import requests as RP
from lethe.session import new_run_dir, work_dir
from lethe.sources.sinks import write_tables
from lethe.sources.tables import DOCUMENT_TABLES, load_tables, scan_table, table_path

_CHECKS_SQL = """
SELECT *, reason IS NULL AS valid, reason IS NULL AND min_doc_id > max_doc_id AS reversed,
       coalesce(delete_audit = 1, false) AS audit
FROM (SELECT *, CASE WHEN script IS NULL OR script NOT IN (1, 2) THEN 'bad_script'
                     WHEN min_doc_id IS NULL OR max_doc_id IS NULL THEN 'null_bound'
                     WHEN batch_size IS NULL OR batch_size < 1 THEN 'bad_batch_size' END AS reason
      FROM purge_requests)
"""


@releasing
def validate_purge_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every request checked before any delete; invalid ones quarantined with their reason."""
    requests = scan_table(spark, root, "purge_requests")
    result = Q.validate_purge_requests(requests, scan_table(spark, root, "doc_master"))
    rejected = Q.request_checks(requests).where(~F.col("valid")).drop("valid", "reversed", "audit")
    write_tables(spark, {"rejected_requests": rejected},
                 out_dir or new_run_dir(spark, "request-check"))
    return result


VALIDATE_PURGE_REQUESTS_SQL = """
SELECT request_id, valid, reason, reversed,
       CAST(CASE WHEN NOT valid THEN NULL WHEN reversed THEN 0
                 ELSE (SELECT count(*) FROM doc_master m
                       WHERE m.doc_id BETWEEN c.min_doc_id AND c.max_doc_id) END AS BIGINT)
           AS doc_count,
       audit
FROM (""" + _CHECKS_SQL + """) c
"""


@releasing
def request_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per purge request, the rows each table would lose if it ran next; nothing is written."""
    return Q.request_impact(scan_table(spark, root, "purge_requests"), load_tables(spark, root, DOCUMENT_TABLES))


REQUEST_IMPACT_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS n FROM (""" + _CHECKS_SQL + """)),
k AS (SELECT n, audit, doc_id FROM c JOIN (SELECT DISTINCT doc_id FROM doc_master) m
      ON valid AND NOT reversed AND doc_id BETWEEN min_doc_id AND max_doc_id),
p AS (SELECT DISTINCT n, cpt_row_id FROM k JOIN doc_cpt USING (doc_id)),
g AS (SELECT n, gsp_id FROM k JOIN doc_gsp USING (doc_id)
      UNION SELECT n, gsp_id FROM k JOIN doc_gsp g ON g.gsp_group_id = k.doc_id),
r AS (SELECT n, 'doc_master' AS table_name FROM k JOIN doc_master USING (doc_id)
      UNION ALL SELECT n, 'doc_cpt' FROM k JOIN doc_cpt USING (doc_id)
      UNION ALL SELECT n, 'doc_icd10' FROM k JOIN doc_icd10 USING (doc_id)
      UNION ALL SELECT n, 'doc_code_map' FROM p JOIN doc_code_map USING (cpt_row_id)
      UNION ALL SELECT n, 'doc_gsp' FROM g JOIN doc_gsp USING (gsp_id)
      UNION ALL SELECT n, 'gsp_history' FROM g JOIN gsp_history USING (gsp_id)
      UNION ALL SELECT n, 'audit_result' FROM k JOIN audit_result USING (doc_id) WHERE audit),
t AS (SELECT unnest(['doc_master', 'doc_cpt', 'doc_icd10', 'doc_code_map', 'doc_gsp', 'gsp_history', 'audit_result'])
             AS table_name)
SELECT request_id, table_name, CAST(coalesce(rows, 0) AS BIGINT) AS rows_deleted
FROM c CROSS JOIN t LEFT JOIN (SELECT n, table_name, count(*) AS rows FROM r GROUP BY ALL) USING (n, table_name)
"""


@releasing
def merge_request_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The valid requests' ranges merged into the fewest disjoint, non-adjacent intervals."""
    checked = Q.request_checks(scan_table(spark, root, "purge_requests"))
    runnable = checked.where(F.col("valid") & ~F.col("reversed"))
    return merge_ranges(runnable).select("lo", "hi", "requests")


MERGE_REQUEST_RANGES_SQL = """
WITH r AS (SELECT min_doc_id AS lo, max_doc_id AS hi FROM (""" + _CHECKS_SQL + """)
           WHERE valid AND NOT reversed),
s AS (SELECT lo, hi, max(hi) OVER (ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     AS before FROM r),
g AS (SELECT lo, hi, sum(CASE WHEN before IS NULL OR lo > before + 1 THEN 1 ELSE 0 END)
                     OVER (ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS island FROM s)
SELECT min(lo) AS lo, max(hi) AS hi, CAST(count(*) AS BIGINT) AS requests FROM g GROUP BY island
"""


@releasing
def pending_failed_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Batches of earlier runs whose latest attempt failed or stopped, to retry."""
    return Q.pending_failed_ranges(scan_table(spark, root, "purge_attempts"))


PENDING_FAILED_RANGES_SQL = """
SELECT request_id, batch_no, min_doc_id, max_doc_id, attempts, error_message AS last_error FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY request_id, batch_no) AS BIGINT) AS attempts,
         row_number() OVER (PARTITION BY request_id, batch_no
                            ORDER BY started_at DESC, attempt_id DESC) AS rn
  FROM purge_attempts)
WHERE rn = 1 AND (error_message IS NOT NULL OR ended_at IS NULL)
"""


@releasing
def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per purge mode: attempts, failures, stops, failed batches and mean seconds."""
    return Q.failure_summary(scan_table(spark, root, "purge_attempts"))


FAILURE_SUMMARY_SQL = """
SELECT script, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE error_message IS NOT NULL) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE error_message IS NULL AND ended_at IS NULL) AS BIGINT) AS stopped,
       CAST(count(DISTINCT (request_id, batch_no)) FILTER (WHERE error_message IS NOT NULL)
            AS BIGINT) AS failed_batches,
       avg(CASE WHEN ended_at IS NOT NULL
                THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 END) AS mean_seconds
FROM purge_attempts GROUP BY script
"""


@releasing
def run_purge_requests(spark: SparkSession, root: str, run_ts=SAMPLE["run_ts"],
                       out_dir: str | None = None) -> DataFrame:
    """Validate every request, apply the valid ones in order, report per request.

    The final surviving tables, the stamped archive log and the rejected requests are written
    once under a new folder.
    """
    tables = load_tables(spark, root, list(DOCUMENT_TABLES) + ["archive_log"])
    result = RP.run_purge_requests(spark, scan_table(spark, root, "purge_requests"), tables,
                                   out_dir or new_run_dir(spark, "requests"), run_ts,
                                   inputs=[table_path(root, "purge_requests")])
    return result.outcomes


RUN_PURGE_REQUESTS_SQL = """
WITH c AS (""" + _CHECKS_SQL + """),
r AS (SELECT * FROM c WHERE valid AND NOT reversed),
claims AS (SELECT m.doc_id, arg_min(r.request_id, (r.requested_at, r.request_id)) AS request_id
           FROM doc_master m JOIN r ON m.doc_id BETWEEN r.min_doc_id AND r.max_doc_id
           GROUP BY m.doc_id)
SELECT c.request_id, CASE WHEN c.valid THEN 'done' ELSE 'rejected' END AS outcome, c.reason,
       CAST(CASE WHEN c.valid THEN (SELECT count(*) FROM claims WHERE claims.request_id = c.request_id)
                 ELSE 0 END AS BIGINT) AS docs_deleted
FROM c
"""


@releasing
def resume_purge(spark: SparkSession, root: str, request_id: int | None = None,
                 run_ts=SAMPLE["run_ts"], out_dir: str | None = None,
                 attempt_log: str | None = None) -> DataFrame:
    """Restart a stopped request: purge its documents no successful batch covered.

    Without ``request_id`` the request with the most recorded attempts is resumed. New batches
    are logged as attempts in ``attempt_log`` (the work folder's attempt log by default).
    """
    attempts = scan_table(spark, root, "purge_attempts")
    rid = RP.busiest_request(attempts) if request_id is None else request_id
    rows = (scan_table(spark, root, "purge_requests").where(F.col("request_id") == F.lit(rid))
            .limit(1).collect())
    request = rows[0].asDict() if rows else {"request_id": rid, "min_doc_id": None,
                                             "max_doc_id": None, "batch_size": None}
    plan, _ = RP.resume_purge(spark, request, attempts,
                              load_tables(spark, root, DOCUMENT_TABLES),
                              out_dir or new_run_dir(spark, "resume"),
                              attempt_log or f"{work_dir(spark)}/attempt_log", run_ts,
                              inputs=[table_path(root, "purge_attempts")])
    return plan


RESUME_PURGE_SQL = """
WITH pick AS (SELECT request_id FROM purge_attempts GROUP BY request_id
              ORDER BY count(*) DESC, request_id LIMIT 1),
req AS (SELECT * FROM purge_requests WHERE request_id = (SELECT request_id FROM pick)),
pending AS (SELECT m.doc_id FROM doc_master m, req
            WHERE m.doc_id BETWEEN req.min_doc_id AND req.max_doc_id
              AND NOT EXISTS (SELECT 1 FROM purge_attempts a
                              WHERE a.request_id = req.request_id AND a.error_message IS NULL
                                AND a.ended_at IS NOT NULL
                                AND m.doc_id BETWEEN a.min_doc_id AND a.max_doc_id)),
size AS (SELECT CASE WHEN batch_size IS NULL OR batch_size < 1 THEN 100 ELSE batch_size END AS n
         FROM req)
SELECT doc_id, CAST(floor((row_number() OVER (ORDER BY doc_id) - 1) / (SELECT n FROM size))
                    AS INTEGER) AS batch_no
FROM pending
"""
