"""Range purges of the document tables, as runnable jobs.

Each purge writes its surviving tables under a new run folder (inside the session's work folder
unless ``out_dir`` is given) and returns a per-table report read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs.defaults import SAMPLE
from lethe.operators.cache import releasing
from lethe.operators.keys import range_keys
from lethe.operators.updates import mark_status as mark
from lethe.operators.updates import stamp_deleted_date as stamp
from lethe.plans import purge as P
from lethe.session import new_run_dir
from lethe.sources.sinks import write_tables
from lethe.sources.tables import DOCUMENT_TABLES, load_tables, scan_table

LO, HI = SAMPLE["lo"], SAMPLE["hi"]

# Rows each document table loses when the documents listed by the query in KEYS are purged;
# shared by the purge jobs. AUDIT_DELETED is 0, or audit_result's rows of purged documents.
_PURGE_REPORT_TEMPLATE = """
WITH k AS (KEYS),
g AS (SELECT gsp_id FROM doc_gsp
      WHERE doc_id IN (SELECT doc_id FROM k) OR gsp_group_id IN (SELECT doc_id FROM k)),
p AS (SELECT cpt_row_id FROM doc_cpt WHERE doc_id IN (SELECT doc_id FROM k)),
r AS (
  SELECT 'doc_master' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE doc_id IN (SELECT doc_id FROM k)) AS rows_deleted FROM doc_master
  UNION ALL
  SELECT 'doc_cpt', count(*), count(*) FILTER (WHERE doc_id IN (SELECT doc_id FROM k)) FROM doc_cpt
  UNION ALL
  SELECT 'doc_icd10', count(*), count(*) FILTER (WHERE doc_id IN (SELECT doc_id FROM k))
  FROM doc_icd10
  UNION ALL
  SELECT 'doc_code_map', count(*),
         count(*) FILTER (WHERE cpt_row_id IN (SELECT cpt_row_id FROM p)) FROM doc_code_map
  UNION ALL
  SELECT 'doc_gsp', count(*), count(*) FILTER (WHERE gsp_id IN (SELECT gsp_id FROM g)) FROM doc_gsp
  UNION ALL
  SELECT 'gsp_history', count(*), count(*) FILTER (WHERE gsp_id IN (SELECT gsp_id FROM g))
  FROM gsp_history
  UNION ALL
  SELECT 'audit_result', count(*), AUDIT_DELETED FROM audit_result)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(rows_deleted AS BIGINT) AS rows_deleted,
       CAST(rows_before - rows_deleted AS BIGINT) AS rows_after
FROM r
"""


def purge_report_sql(keys_sql: str, audit: bool = False, prefix: str = "") -> str:
    """The purge report in SQL for the documents that ``keys_sql`` (a query of doc_id) lists.

    ``prefix`` may open the statement with further common table expressions, ending in a comma.
    """
    audit_expr = ("count(*) FILTER (WHERE doc_id IN (SELECT doc_id FROM k))" if audit else "0")
    body = _PURGE_REPORT_TEMPLATE.replace("AUDIT_DELETED", audit_expr).replace("KEYS", keys_sql)
    if prefix:
        body = body.replace("WITH k AS", prefix + " k AS", 1)
    return body


def _purge_report_sql(lo: str, hi: str, audit: bool) -> str:
    return purge_report_sql(f"SELECT doc_id FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi}",
                            audit)


def _tables(spark, root, extra=()):
    return load_tables(spark, root, list(DOCUMENT_TABLES) + list(extra))


@releasing
def purge_range(spark: SparkSession, root: str, lo=LO, hi=HI, batch_size=SAMPLE["batch_size"],
                out_dir: str | None = None, failure_log: str | None = None) -> DataFrame:
    """Purge the range with the standard cascade (audit rows stay); per-table row report."""
    return P.purge_range(spark, _tables(spark, root), lo, hi, batch_size=batch_size,
                         out_dir=out_dir, failure_log=failure_log).report


PURGE_RANGE_SQL = _purge_report_sql("{lo}", "{hi}", audit=False)


@releasing
def purge_with_audit(spark: SparkSession, root: str, lo=LO, hi=HI,
                     batch_size=SAMPLE["batch_size"], out_dir: str | None = None) -> DataFrame:
    """Purge the range and the purged documents' audit rows; per-table row report."""
    return P.purge_range(spark, _tables(spark, root), lo, hi, batch_size=batch_size, audit=True,
                         out_dir=out_dir).report


PURGE_WITH_AUDIT_SQL = _purge_report_sql("{lo}", "{hi}", audit=True)


@releasing
def purge_by_attribute(spark: SparkSession, root: str, attribute: str = "set_name", value: str = "ED-2021",
                       out_dir: str | None = None) -> DataFrame:
    """Purge every document of a facility, client or document set; per-table row report."""
    return P.purge_by_attribute(spark, _tables(spark, root), attribute, value, out_dir=out_dir).report


PURGE_BY_ATTRIBUTE_SQL = purge_report_sql("SELECT doc_id FROM doc_master WHERE set_name = 'ED-2021'")


@releasing
def _sample_document(spark: SparkSession, root: str) -> int:
    ids = scan_table(spark, root, "doc_master", ["doc_id"]).orderBy("doc_id").limit(5).collect()
    return ids[-1]["doc_id"] if ids else -1


@releasing
def purge_document(spark: SparkSession, root: str, doc_id: int | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Purge one document with the full cascade; an unknown id changes nothing.

    Without ``doc_id`` the sample document is used: the fifth-smallest id of the root table.
    """
    doc_id = _sample_document(spark, root) if doc_id is None else doc_id
    return P.purge_range(spark, _tables(spark, root), doc_id, doc_id, out_dir=out_dir).report


_FIFTH = "(SELECT doc_id FROM doc_master ORDER BY doc_id LIMIT 1 OFFSET 4)"
PURGE_DOCUMENT_SQL = _purge_report_sql(_FIFTH, _FIFTH, audit=False)


@releasing
def purge_impact(spark: SparkSession, root: str, lo=LO, hi=HI, audit: bool = False) -> DataFrame:
    """Dry run: the rows each table would lose; nothing is written."""
    return P.purge_impact(_tables(spark, root), lo, hi, audit)


PURGE_IMPACT_SQL = PURGE_RANGE_SQL


@releasing
def purge_archived(spark: SparkSession, root: str, lo=LO, hi=HI, run_ts=SAMPLE["run_ts"],
                   out_dir: str | None = None) -> DataFrame:
    """Archive-mode purge; returns the archive log as written, stamped with the run time."""
    result = P.purge_range(spark, _tables(spark, root, ["archive_log"]), lo, hi, batch_size=1,
                           mode="archive", run_ts=run_ts, out_dir=out_dir)
    return spark.read.parquet(result.paths["archive_log"])


STAMP_DELETED_DATE_SQL = """
SELECT doc_id, archived_at,
       CASE WHEN doc_id IN (SELECT doc_id FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi})
            THEN CAST({run_ts} AS TIMESTAMP) ELSE deleted_date END AS deleted_date,
       archive_set
FROM archive_log
"""
PURGE_ARCHIVED_SQL = STAMP_DELETED_DATE_SQL


@releasing
def stamp_deleted_date(spark: SparkSession, root: str, lo=LO, hi=HI,
                       run_ts=SAMPLE["run_ts"]) -> DataFrame:
    """The archive log with purged documents' rows stamped with the run time."""
    keys = range_keys(scan_table(spark, root, "doc_master"), lo, hi)
    return stamp(scan_table(spark, root, "archive_log"), keys, run_ts)


@releasing
def mark_status(spark: SparkSession, root: str, lo=LO, hi=HI, mode: str = "normal",
                out_dir: str | None = None) -> DataFrame:
    """Soft delete: root rows in range get the purge marker; written to a new location."""
    marked = mark(scan_table(spark, root, "doc_master"), lo, hi, mode)
    out_dir = out_dir or new_run_dir(spark, "mark-status")
    paths = write_tables(spark, {"doc_master": marked}, out_dir)
    return spark.read.parquet(paths["doc_master"])


MARK_STATUS_SQL = """
SELECT doc_id, CAST(CASE WHEN doc_id BETWEEN {lo} AND {hi} THEN -28 ELSE status END AS INTEGER)
       AS status, set_name, facility_code, client_code, created_at, modified_at
FROM doc_master
"""


@releasing
def write_survivors(spark: SparkSession, root: str, lo=LO, hi=HI,
                    out_dir: str | None = None) -> DataFrame:
    """Write the six document tables' survivors under one new folder; report from the files."""
    return P.write_survivors(spark, _tables(spark, root), lo, hi, out_dir)


WRITE_SURVIVORS_SQL = """
WITH r AS (""" + PURGE_RANGE_SQL + """)
SELECT r.table_name, r.rows_after AS rows_written, CAST(c.n AS INTEGER) AS columns_written
FROM r JOIN (VALUES ('doc_master', 7), ('doc_cpt', 7), ('doc_icd10', 9), ('doc_code_map', 4),
                    ('doc_gsp', 4), ('gsp_history', 4)) c(table_name, n)
  ON c.table_name = r.table_name
"""
