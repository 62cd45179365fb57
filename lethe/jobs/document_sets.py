"""Copies of regression document sets, as a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lethe.jobs.defaults import SAMPLE
from lethe.operators.cache import releasing
from lethe.plans import document_sets as D
from lethe.session import new_run_dir
from lethe.sources.tables import DOCUMENT_TABLES, load_tables


@releasing
def copy_document_set(spark: SparkSession, root: str, set_name=SAMPLE["copied_set"], new_name=SAMPLE["copy_name"],
                      out_dir: str | None = None) -> DataFrame:
    """Copy a document set with all dependent rows under new ids and a new name; one row per copied document."""
    return D.copy_document_set(spark, load_tables(spark, root, (*DOCUMENT_TABLES, "archive_log")), set_name, new_name,
                               out_dir or new_run_dir(spark, "document-set"))


_USED = " UNION ALL ".join(f"SELECT {column} AS id FROM {name}" for name, columns in D.ID_COLUMNS["doc_id"].items() for column in columns)
COPY_DOCUMENT_SET_SQL = f"""
SELECT doc_id, (SELECT max(id) FROM ({_USED})) + row_number() OVER (ORDER BY doc_id) AS new_doc_id,
       (SELECT count(*) FROM doc_cpt c WHERE c.doc_id = d.doc_id) AS cpt_rows,
       (SELECT count(*) FROM doc_icd10 i WHERE i.doc_id = d.doc_id) AS icd_rows,
       (SELECT count(*) FROM doc_gsp g WHERE g.doc_id = d.doc_id) AS gsp_rows,
       (SELECT count(*) FROM doc_code_map JOIN doc_cpt c USING (cpt_row_id) WHERE c.doc_id = d.doc_id) AS link_rows,
       (SELECT count(*) FROM gsp_history JOIN doc_gsp g USING (gsp_id) WHERE g.doc_id = d.doc_id) AS history_rows
FROM doc_master d WHERE set_name = {{copied_set}}
"""
