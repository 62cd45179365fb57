"""Archive runs, as jobs: candidates, archiving, and restoring what was archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lethe.jobs.defaults import SAMPLE
from lethe.operators import archive as A
from lethe.operators.cache import releasing
from lethe.plans import archive as P
from lethe.session import new_run_dir
from lethe.sources.tables import load_tables

STATUSES, BEFORE, RUN_TS = SAMPLE["closed_statuses"], SAMPLE["closed_before"], SAMPLE["run_ts"]
TABLES = (*P.RESTORED_TABLES, "archive_log")


@releasing
def archive_candidates(spark: SparkSession, root: str, statuses=STATUSES, before=BEFORE) -> DataFrame:
    """Documents old enough and in a closed status to be archived, with their footprint."""
    return A.archive_candidates(load_tables(spark, root, TABLES), statuses, before)


ARCHIVE_CANDIDATES_SQL = """
SELECT m.doc_id, m.doc_id IN (SELECT doc_id FROM archive_log) AS archived, cpt_rows, icd_rows, link_rows, gsp_rows,
       cpt_rows + icd_rows + link_rows + gsp_rows AS total
FROM (SELECT doc_id,
             (SELECT count(*) FROM doc_cpt c WHERE c.doc_id = d.doc_id) AS cpt_rows,
             (SELECT count(*) FROM doc_icd10 i WHERE i.doc_id = d.doc_id) AS icd_rows,
             (SELECT count(*) FROM doc_code_map l JOIN doc_cpt c USING (cpt_row_id) WHERE c.doc_id = d.doc_id) AS link_rows,
             (SELECT count(*) FROM doc_gsp g WHERE g.doc_id = d.doc_id) AS gsp_rows
      FROM doc_master d
      WHERE status IN {closed_statuses} AND coalesce(modified_at, created_at) < {closed_before}) m
"""


@releasing
def archive_documents(spark: SparkSession, root: str, statuses=STATUSES, before=BEFORE, run_ts=RUN_TS,
                      out_dir: str | None = None) -> DataFrame:
    """Copy old closed documents whole into an archive, then purge them; returns the archive."""
    return P.archive_documents(spark, load_tables(spark, root, TABLES), statuses, before, run_ts,
                               out_dir or new_run_dir(spark, "archive")).archive


@releasing
def restore_documents(spark: SparkSession, root: str, set_name=SAMPLE["restored_set"], statuses=STATUSES, before=BEFORE,
                      run_ts=RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Archive old closed documents, then put those of one document set back into the tables."""
    run = P.archive_documents(spark, load_tables(spark, root, TABLES), statuses, before, run_ts, new_run_dir(spark, "archive"))
    tables = {name: spark.read.parquet(run.purge.paths[name]) for name in P.RESTORED_TABLES}
    return P.restore_documents(spark, run.archive, tables, out_dir or new_run_dir(spark, "restore"), set_name)


_ARCHIVED_SQL = """
k AS (SELECT doc_id, set_name FROM doc_master
      WHERE status IN {closed_statuses} AND coalesce(modified_at, created_at) < {closed_before}),
b AS (SELECT doc_id FROM k WHERE set_name = {restored_set})
"""
# A row was deleted if a document of k reaches it, and returns if one of b does.
RESTORE_DOCUMENTS_SQL = "WITH " + _ARCHIVED_SQL + """,
r AS (
  SELECT 'doc_master' AS t, doc_id IN (SELECT doc_id FROM k) AS gone, doc_id IN (SELECT doc_id FROM b) AS back FROM doc_master
  UNION ALL SELECT 'doc_cpt', doc_id IN (SELECT doc_id FROM k), doc_id IN (SELECT doc_id FROM b) FROM doc_cpt
  UNION ALL SELECT 'doc_icd10', doc_id IN (SELECT doc_id FROM k), doc_id IN (SELECT doc_id FROM b) FROM doc_icd10
  UNION ALL SELECT 'doc_code_map', cpt_row_id IN (SELECT cpt_row_id FROM doc_cpt JOIN k USING (doc_id)),
                   cpt_row_id IN (SELECT cpt_row_id FROM doc_cpt JOIN b USING (doc_id)) FROM doc_code_map
  UNION ALL SELECT 'doc_gsp', gsp_id IN (SELECT gsp_id FROM doc_gsp g JOIN k ON k.doc_id IN (g.doc_id, g.gsp_group_id)),
                   gsp_id IN (SELECT gsp_id FROM doc_gsp g JOIN b ON b.doc_id IN (g.doc_id, g.gsp_group_id)) FROM doc_gsp
  UNION ALL SELECT 'gsp_history', gsp_id IN (SELECT gsp_id FROM doc_gsp g JOIN k ON k.doc_id IN (g.doc_id, g.gsp_group_id)),
                   gsp_id IN (SELECT gsp_id FROM doc_gsp g JOIN b ON b.doc_id IN (g.doc_id, g.gsp_group_id)) FROM gsp_history)
SELECT t AS table_name, count(*) FILTER (WHERE gone IS NOT TRUE) AS rows_before, count(*) FILTER (WHERE back) AS rows_restored,
       count(*) FILTER (WHERE gone IS NOT TRUE OR back) AS rows_after
FROM r GROUP BY t
"""
