"""Audit and usage jobs: referential checks, duplicates, statuses and diagnosis-code usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lethe.jobs.defaults import SAMPLE
from lethe.operators import audits as A
from lethe.operators import regression as R
from lethe.operators import usage as U
from lethe.operators.cache import releasing
from lethe.plans import purge as P
from lethe.session import new_run_dir
from lethe.sources.sinks import write_tables
from lethe.sources.tables import DOCUMENT_TABLES, load_tables, scan_table

LO, HI = SAMPLE["lo"], SAMPLE["hi"]

# Canonical code in SQL: trimmed, upper-cased, a dot after the third character if missing.
_T = "upper(regexp_replace(dx_code, '^\\s+|\\s+$', '', 'g'))"
CANONICAL_SQL = (f"CASE WHEN {_T} IS NULL OR {_T} = '' THEN NULL "
                 f"WHEN strpos({_T}, '.') = 0 AND length({_T}) > 3 "
                 f"THEN substr({_T}, 1, 3) || '.' || substr({_T}, 4) ELSE {_T} END")
CANONICAL_TABLE_SQL = CANONICAL_SQL.replace("dx_code", "diagnosis_code")


def _t(spark, root, name):
    return scan_table(spark, root, name)


@releasing
def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per document-keyed table: rows naming a missing document, and rows with no document."""
    tables = {name: (_t(spark, root, name), "doc_id")
              for name in ("doc_cpt", "doc_icd10", "doc_gsp", "audit_result", "archive_log")}
    tables["doc_gsp.gsp_group_id"] = (_t(spark, root, "doc_gsp"), "gsp_group_id")
    return A.orphan_rows(_t(spark, root, "doc_master"), tables)


def _orphan_part(table: str, col: str, name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN
                               (SELECT doc_id FROM doc_master WHERE doc_id IS NOT NULL))
            AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(DISTINCT {col}) FILTER (WHERE {col} NOT IN
                               (SELECT doc_id FROM doc_master WHERE doc_id IS NOT NULL))
            AS BIGINT) AS orphan_docs
FROM {table}"""


ORPHAN_ROWS_SQL = " UNION ALL ".join(
    [_orphan_part(t, "doc_id", t) for t in ("doc_cpt", "doc_icd10", "doc_gsp", "audit_result",
                                            "archive_log")]
    + [_orphan_part("doc_gsp", "gsp_group_id", "doc_gsp.gsp_group_id")])


@releasing
def dangling_code_links(spark: SparkSession, root: str) -> DataFrame:
    """Link rows whose procedure or diagnosis parent row does not exist."""
    return A.dangling_code_links(_t(spark, root, "doc_code_map"), _t(spark, root, "doc_cpt"),
                                 _t(spark, root, "doc_icd10"))


DANGLING_CODE_LINKS_SQL = """
SELECT cpt_row_id, icd_row_id, cpt_missing, icd_missing FROM (
  SELECT l.cpt_row_id, l.icd_row_id,
         NOT EXISTS (SELECT 1 FROM doc_cpt c WHERE c.cpt_row_id = l.cpt_row_id) AS cpt_missing,
         l.icd_row_id IS NOT NULL AND
         NOT EXISTS (SELECT 1 FROM doc_icd10 i WHERE i.icd_row_id = l.icd_row_id) AS icd_missing
  FROM doc_code_map l)
WHERE cpt_missing OR icd_missing
"""


@releasing
def cross_document_links(spark: SparkSession, root: str) -> DataFrame:
    """Link rows joining procedure and diagnosis rows of two different documents."""
    return A.cross_document_links(_t(spark, root, "doc_code_map"), _t(spark, root, "doc_cpt"),
                                  _t(spark, root, "doc_icd10"))


CROSS_DOCUMENT_LINKS_SQL = """
SELECT l.cpt_row_id, l.icd_row_id, c.doc_id AS cpt_doc_id, i.doc_id AS icd_doc_id
FROM doc_code_map l JOIN doc_cpt c ON c.cpt_row_id = l.cpt_row_id
JOIN doc_icd10 i ON i.icd_row_id = l.icd_row_id
WHERE c.doc_id IS NOT NULL AND i.doc_id IS NOT NULL AND c.doc_id <> i.doc_id
"""


@releasing
def interrupted_purges(spark: SparkSession, root: str) -> DataFrame:
    """Documents left marked by a stopped purge, with the dependent rows still present."""
    children = {"cpt_rows": _t(spark, root, "doc_cpt"), "icd_rows": _t(spark, root, "doc_icd10"),
                "gsp_rows": _t(spark, root, "doc_gsp")}
    return A.interrupted_purges(_t(spark, root, "doc_master"), children)


INTERRUPTED_PURGES_SQL = """
SELECT m.doc_id, CASE WHEN m.status = -28 THEN 'normal' ELSE 'archive' END AS mode,
       CAST((SELECT count(*) FROM doc_cpt c WHERE c.doc_id = m.doc_id) AS BIGINT) AS cpt_rows,
       CAST((SELECT count(*) FROM doc_icd10 i WHERE i.doc_id = m.doc_id) AS BIGINT) AS icd_rows,
       CAST((SELECT count(*) FROM doc_gsp g WHERE g.doc_id = m.doc_id) AS BIGINT) AS gsp_rows
FROM doc_master m WHERE m.status IN (-28, -25)
"""


@releasing
def archive_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Archive-log documents stamped yet present, or gone yet never stamped."""
    return A.archive_consistency(_t(spark, root, "archive_log"), _t(spark, root, "doc_master"))


ARCHIVE_CONSISTENCY_SQL = """
SELECT doc_id, issue, log_rows FROM (
  SELECT a.doc_id, CAST(count(*) AS BIGINT) AS log_rows,
         CASE WHEN bool_or(a.deleted_date IS NOT NULL)
                   AND EXISTS (SELECT 1 FROM doc_master m WHERE m.doc_id = a.doc_id)
              THEN 'stamped_but_present'
              WHEN NOT bool_or(a.deleted_date IS NOT NULL)
                   AND NOT EXISTS (SELECT 1 FROM doc_master m WHERE m.doc_id = a.doc_id)
              THEN 'gone_unstamped' END AS issue
  FROM archive_log a WHERE a.doc_id IS NOT NULL GROUP BY a.doc_id)
WHERE issue IS NOT NULL
"""

_DUPLICATE_TABLES = ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp",
                     "gsp_history", "audit_result", "archive_log", "purge_requests",
                     "purge_attempts", "dx_codes", "code_text")


@releasing
def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, distinct rows and extra copies of a row."""
    return A.duplicate_rows({n: _t(spark, root, n) for n in _DUPLICATE_TABLES})


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS total_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS BIGINT) AS extra_copies" for t in _DUPLICATE_TABLES)


@releasing
def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per workflow status, purge markers and unknown status included."""
    return A.status_counts(_t(spark, root, "doc_master"))


STATUS_COUNTS_SQL = "SELECT status, CAST(count(*) AS BIGINT) AS docs FROM doc_master GROUP BY status"


@releasing
def verify_purge(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """After a range purge: surviving rows per table that still refer to a purged document."""
    return P.verify_purge(load_tables(spark, root, DOCUMENT_TABLES), lo, hi)


VERIFY_PURGE_SQL = """
WITH k AS (SELECT doc_id FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi}),
g AS (SELECT gsp_id FROM doc_gsp
      WHERE doc_id IN (SELECT doc_id FROM k) OR gsp_group_id IN (SELECT doc_id FROM k)),
p AS (SELECT cpt_row_id FROM doc_cpt WHERE doc_id IN (SELECT doc_id FROM k)),
q AS (SELECT icd_row_id FROM doc_icd10 WHERE doc_id IN (SELECT doc_id FROM k)),
sg AS (SELECT * FROM doc_gsp WHERE gsp_id NOT IN (SELECT gsp_id FROM g) OR gsp_id IS NULL)
SELECT 'doc_master' AS table_name, CAST(0 AS BIGINT) AS residual_rows
UNION ALL SELECT 'doc_cpt', 0 UNION ALL SELECT 'doc_icd10', 0 UNION ALL SELECT 'doc_gsp', 0
UNION ALL
SELECT 'doc_code_map', CAST(count(*) AS BIGINT) FROM doc_code_map
WHERE (cpt_row_id IS NULL OR cpt_row_id NOT IN (SELECT cpt_row_id FROM p))
  AND icd_row_id IN (SELECT icd_row_id FROM q)
UNION ALL
SELECT 'gsp_history', CAST(count(*) AS BIGINT) FROM gsp_history h
WHERE h.gsp_id NOT IN (SELECT gsp_id FROM g)
  AND EXISTS (SELECT 1 FROM doc_gsp d WHERE d.gsp_id = h.gsp_id)
  AND NOT EXISTS (SELECT 1 FROM sg WHERE sg.gsp_id = h.gsp_id)
"""


@releasing
def normalize_dx_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every coded diagnosis row with its canonical code."""
    return U.normalize_dx_codes(_t(spark, root, "doc_icd10"))


NORMALIZE_DX_CODES_SQL = f"SELECT icd_row_id, dx_code, {CANONICAL_SQL} AS canonical FROM doc_icd10"


@releasing
def code_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical code: coded rows, documents, and whether the code table knows it."""
    return U.code_usage_counts(_t(spark, root, "doc_icd10"), _t(spark, root, "dx_codes"))


CODE_USAGE_COUNTS_SQL = f"""
WITH u AS (SELECT {CANONICAL_SQL} AS dx_code, doc_id FROM doc_icd10),
k AS (SELECT DISTINCT {CANONICAL_TABLE_SQL} AS code FROM dx_codes)
SELECT dx_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT doc_id) AS BIGINT) AS docs,
       dx_code IN (SELECT code FROM k WHERE code IS NOT NULL) AS known
FROM u WHERE dx_code IS NOT NULL GROUP BY dx_code
"""


@releasing
def top_dx_codes(spark: SparkSession, root: str, n=SAMPLE["top_n"]) -> DataFrame:
    """The most used canonical codes by coded rows, ranked."""
    return U.top_dx_codes(_t(spark, root, "doc_icd10"), n)


TOP_DX_CODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, dx_code) AS INTEGER) AS rank, dx_code, rows
FROM (SELECT {CANONICAL_SQL} AS dx_code, CAST(count(*) AS BIGINT) AS rows FROM doc_icd10
      GROUP BY 1 HAVING dx_code IS NOT NULL)
ORDER BY rows DESC, dx_code LIMIT {{top_n}}
"""


@releasing
def invalid_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Coded rows whose code is missing, unknown, or not currently valid."""
    return U.invalid_code_usage(_t(spark, root, "doc_icd10"), _t(spark, root, "dx_codes"))


INVALID_CODE_USAGE_SQL = f"""
WITH c AS (SELECT icd_row_id, doc_id, dx_code, {CANONICAL_SQL} AS canon FROM doc_icd10),
t AS (SELECT {CANONICAL_TABLE_SQL} AS code,
             max(CASE WHEN termination_date IS NULL AND invalid = 0 THEN 1 ELSE 0 END) AS v
      FROM dx_codes GROUP BY 1)
SELECT icd_row_id, doc_id, dx_code, reason FROM (
  SELECT c.icd_row_id, c.doc_id, c.dx_code,
         CASE WHEN c.canon IS NULL THEN 'missing' WHEN t.v IS NULL THEN 'unknown'
              WHEN t.v = 0 THEN 'not_valid' END AS reason
  FROM c LEFT JOIN t ON t.code = c.canon)
WHERE reason IS NOT NULL
"""


@releasing
def code_category_usage(spark: SparkSession, root: str) -> DataFrame:
    """Rows and documents per diagnosis category, with a grand total (category null)."""
    return U.code_category_usage(_t(spark, root, "doc_icd10"))


CODE_CATEGORY_USAGE_SQL = f"""
WITH u AS (SELECT substr({CANONICAL_SQL}, 1, 3) AS category, doc_id FROM doc_icd10
           WHERE {CANONICAL_SQL} IS NOT NULL)
SELECT category, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT doc_id) AS BIGINT) AS docs
FROM u GROUP BY category
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT), CAST(count(DISTINCT doc_id) AS BIGINT) FROM u
"""


@releasing
def dedupe_codings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per document, canonical code and position; removed duplicates written aside."""
    kept, removed = U.dedupe_codings(_t(spark, root, "doc_icd10"))
    write_tables(spark, {"duplicates_removed": removed}, out_dir or new_run_dir(spark, "dedupe"))
    return kept


DEDUPE_CODINGS_SQL = f"""
SELECT icd_row_id, doc_id, canon AS dx_code, seq, loaded_at FROM (
  SELECT *, {CANONICAL_SQL} AS canon,
         row_number() OVER (PARTITION BY doc_id, {CANONICAL_SQL}, seq
                            ORDER BY loaded_at, icd_row_id) AS rn
  FROM doc_icd10)
WHERE rn = 1
"""


@releasing
def doc_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per document: dependent rows a purge of it would touch, by table."""
    return U.doc_footprint(_t(spark, root, "doc_master"), _t(spark, root, "doc_cpt"),
                           _t(spark, root, "doc_icd10"), _t(spark, root, "doc_code_map"),
                           _t(spark, root, "doc_gsp"))


DOC_FOOTPRINT_SQL = """
SELECT doc_id, cpt_rows, icd_rows, link_rows, gsp_rows,
       cpt_rows + icd_rows + link_rows + gsp_rows AS total FROM (
  SELECT m.doc_id,
         CAST((SELECT count(*) FROM doc_cpt c WHERE c.doc_id = m.doc_id) AS BIGINT) AS cpt_rows,
         CAST((SELECT count(*) FROM doc_icd10 i WHERE i.doc_id = m.doc_id) AS BIGINT) AS icd_rows,
         CAST((SELECT count(*) FROM doc_code_map l JOIN doc_cpt c ON c.cpt_row_id = l.cpt_row_id
               WHERE c.doc_id = m.doc_id) AS BIGINT) AS link_rows,
         CAST((SELECT count(*) FROM doc_gsp g WHERE g.doc_id = m.doc_id) AS BIGINT) AS gsp_rows
  FROM doc_master m)
"""


@releasing
def coding_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per document set, how well the engine's diagnosis codes agree with the coders'."""
    return R.coding_agreement(_t(spark, root, "doc_master"), _t(spark, root, "doc_icd10"))


CODING_AGREEMENT_SQL = f"""
WITH c AS (SELECT DISTINCT doc_id, source, {CANONICAL_SQL} AS code FROM doc_icd10 WHERE source IN ('NLP', 'CODER')),
n AS (SELECT doc_id, code FROM c WHERE source = 'NLP' AND code IS NOT NULL),
h AS (SELECT doc_id, code FROM c WHERE source = 'CODER' AND code IS NOT NULL),
d AS (SELECT m.set_name, (SELECT count(*) FROM n WHERE n.doc_id = m.doc_id) AS a,
             (SELECT count(*) FROM h WHERE h.doc_id = m.doc_id) AS b,
             (SELECT count(*) FROM n JOIN h USING (doc_id, code) WHERE doc_id = m.doc_id) AS shared
      FROM doc_master m)
SELECT set_name, count(*) AS docs, CAST(sum(a) AS BIGINT) AS nlp_codes, CAST(sum(b) AS BIGINT) AS coder_codes,
       CAST(sum(shared) AS BIGINT) AS agreed, sum(shared) / sum(a) AS precision, sum(shared) / sum(b) AS recall
FROM d WHERE a > 0 AND b > 0 GROUP BY set_name
"""


@releasing
def redundant_cases(spark: SparkSession, root: str) -> DataFrame:
    """Documents with exactly the codes of another one in their set, so that the set can be thinned."""
    return R.redundant_cases(_t(spark, root, "doc_master"), _t(spark, root, "doc_icd10"), _t(spark, root, "doc_cpt"))


REDUNDANT_CASES_SQL = f"""
WITH c AS (SELECT doc_id, 'd' || {CANONICAL_SQL} AS code FROM doc_icd10 UNION ALL SELECT doc_id, 'p' || cpt_code FROM doc_cpt),
s AS (SELECT doc_id, list_sort(list(DISTINCT code)) AS codes FROM c WHERE code IS NOT NULL GROUP BY doc_id)
SELECT doc_id, set_name, kept_doc_id FROM (
  SELECT doc_id, set_name, min(doc_id) OVER (PARTITION BY set_name, codes) AS kept_doc_id
  FROM doc_master JOIN s USING (doc_id) WHERE set_name IS NOT NULL)
WHERE doc_id > kept_doc_id
"""
