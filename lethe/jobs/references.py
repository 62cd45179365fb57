"""Jobs on references between tables: finding them, and tracing those that lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lethe.operators import references as R
from lethe.operators.cache import releasing
from lethe.sources.tables import DOCUMENT_TABLES, RUN_TABLES, load_tables

KEYS = (("doc_master", "doc_id"), ("doc_cpt", "cpt_row_id"), ("doc_icd10", "icd_row_id"), ("doc_gsp", "gsp_id"),
        ("purge_requests", "request_id"), ("purge_attempts", "attempt_id"))
# Columns outside the root table that name a document.
MENTIONS = (("doc_cpt", "doc_id"), ("doc_icd10", "doc_id"), ("doc_gsp", "doc_id"), ("doc_gsp", "gsp_group_id"),
            ("audit_result", "doc_id"), ("archive_log", "doc_id"))


@releasing
def discover_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns hold the keys of which tables, so that a purge cascade misses no dependent table."""
    return R.discover_references(load_tables(spark, root, (*DOCUMENT_TABLES, *RUN_TABLES)), KEYS)


_ID_COLUMNS = {
    "doc_master": ("doc_id",), "doc_cpt": ("cpt_row_id", "doc_id"), "doc_icd10": ("icd_row_id", "doc_id"),
    "doc_code_map": ("cpt_row_id", "icd_row_id"), "doc_gsp": ("gsp_id", "doc_id", "gsp_group_id"), "gsp_history": ("gsp_id",),
    "audit_result": ("doc_id", "audit_id", "params_id"), "archive_log": ("doc_id",),
    "purge_requests": ("request_id", "min_doc_id", "max_doc_id"),
    "purge_attempts": ("attempt_id", "request_id", "min_doc_id", "max_doc_id"),
}
_VALUES = " UNION ALL ".join(f"SELECT DISTINCT '{t}' AS t, '{c}' AS c, {c} AS v FROM {t} WHERE {c} IS NOT NULL"
                             for t, columns in _ID_COLUMNS.items() for c in columns)
DISCOVER_REFERENCES_SQL = f"""
WITH v AS ({_VALUES}), n AS (SELECT t, c, count(*) AS n FROM v GROUP BY t, c)
SELECT a.t AS table_name, a.c AS column_name, k.t AS key_table, k.c AS key_column, n AS distinct_values,
       count(*) AS matched_values, count(*) / n AS share
FROM v a JOIN v k ON a.v = k.v AND (a.t, a.c) <> (k.t, k.c) JOIN n ON (n.t, n.c) = (a.t, a.c)
WHERE (k.t, k.c) IN ({", ".join(map(str, KEYS))})
GROUP BY a.t, a.c, k.t, k.c, n
"""


@releasing
def trace_missing_documents(spark: SparkSession, root: str) -> DataFrame:
    """For documents that other tables still name but the root table lacks: which purge removed them, and who asked."""
    tables = load_tables(spark, root, (*DOCUMENT_TABLES, *RUN_TABLES))
    return R.trace_missing_documents(tables["doc_master"], [(tables[name], column) for name, column in MENTIONS],
                                     tables["purge_attempts"], tables["purge_requests"])


_NAMED = " UNION ALL ".join(f"SELECT {column} AS doc_id FROM {name}" for name, column in MENTIONS)
TRACE_MISSING_DOCUMENTS_SQL = f"""
WITH m AS (SELECT doc_id, count(*) AS mentions FROM ({_NAMED})
           WHERE doc_id IS NOT NULL AND doc_id NOT IN (SELECT doc_id FROM doc_master) GROUP BY doc_id),
a AS (SELECT doc_id, attempt_id, request_id, ended_at
      FROM m JOIN purge_attempts ON doc_id BETWEEN min_doc_id AND max_doc_id AND error_message IS NULL AND ended_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ended_at, attempt_id) = 1)
SELECT m.doc_id, mentions, attempt_id, a.request_id, ended_at, ticket, requested_by
FROM m LEFT JOIN a USING (doc_id) LEFT JOIN purge_requests r ON r.request_id = a.request_id
"""
