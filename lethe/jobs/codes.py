"""Code-table jobs: valid sets, notice parsing, inserts and merges, description files, release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs.audits import CANONICAL_SQL, CANONICAL_TABLE_SQL
from lethe.jobs.defaults import SAMPLE
from lethe.operators import code_versions as V
from lethe.operators import codes as C
from lethe.operators.cache import releasing
from lethe.plans import release as R
from lethe.session import new_run_dir
from lethe.sources.sinks import write_tables, write_text_lines
from lethe.sources.tables import scan_table, table_path

START = SAMPLE["start_date"]

# Notice code lines parsed in SQL: one trailing CR and surrounding white space removed, then
# code, spaces or tabs, description.
_NOTICE_PATTERN = r"^([A-Za-z][0-9]{{2}}(\.[A-Za-z0-9]{{1,4}})?)[ \t]+(\S.*)$"
_CLEAN = r"regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g')"
PARSED_NOTICE_SQL = f"""
SELECT file_name, line_no, upper(regexp_extract(l, '{_NOTICE_PATTERN}', 1)) AS diagnosis_code,
       regexp_replace(regexp_extract(l, '{_NOTICE_PATTERN}', 3), '^\\s+|\\s+$', '', 'g')
           AS short_desc,
       regexp_replace(regexp_extract(l, '{_NOTICE_PATTERN}', 3), '^\\s+|\\s+$', '', 'g')
           AS long_desc,
       0 AS poa_exempt, 0 AS cc_type, {{start_date}} AS start_date,
       CAST(NULL AS DATE) AS termination_date, 0 AS invalid
FROM (SELECT file_name, line_no, {_CLEAN} AS l FROM code_text WHERE kind = 'notice')
WHERE regexp_matches(l, '{_NOTICE_PATTERN}')
"""
_CODE_COLS = ("diagnosis_code, short_desc, long_desc, poa_exempt, cc_type, start_date, "
              "termination_date, invalid")


def _notice_lines(spark, root) -> DataFrame:
    return scan_table(spark, root, "code_text").where(F.col("kind") == "notice")


def _notice(spark, root, start_date=START) -> DataFrame:
    return C.parse_code_notice(_notice_lines(spark, root), start_date)


@releasing
def valid_codes(spark: SparkSession, root: str) -> DataFrame:
    """Valid codes: no termination date and the invalid flag 0; rows as stored."""
    return C.valid_codes(scan_table(spark, root, "dx_codes"))


VALID_CODES_SQL = "SELECT * FROM dx_codes WHERE termination_date IS NULL AND invalid = 0"


@releasing
def valid_codes_as_of(spark: SparkSession, root: str, as_of=SAMPLE["as_of"]) -> DataFrame:
    """Codes in force on ``as_of``, honouring start and termination dates."""
    return C.valid_codes_as_of(scan_table(spark, root, "dx_codes"), as_of)


VALID_CODES_AS_OF_SQL = """
SELECT * FROM dx_codes
WHERE invalid = 0 AND start_date <= {as_of}
  AND (termination_date IS NULL OR termination_date > {as_of})
"""


@releasing
def parse_code_notice(spark: SparkSession, root: str, start_date=START,
                      quarantine: str | None = None) -> DataFrame:
    """Code lines of every release notice as code rows; bare codes go to a quarantine table."""
    lines = _notice_lines(spark, root)
    target = quarantine or new_run_dir(spark, "notice-quarantine")
    write_tables(spark, {"rejected_lines": C.notice_rejects(lines)}, target)
    return C.parse_code_notice(lines, start_date)


PARSE_CODE_NOTICE_SQL = PARSED_NOTICE_SQL


@releasing
def append_codes(spark: SparkSession, root: str, start_date=START,
                 out_dir: str | None = None) -> DataFrame:
    """The code table plus every parsed notice row, no duplicate check; written anew."""
    table = C.append_codes(scan_table(spark, root, "dx_codes"), _notice(spark, root, start_date))
    paths = write_tables(spark, {"dx_codes": table}, out_dir or new_run_dir(spark, "codes"))
    return spark.read.parquet(paths["dx_codes"])


APPEND_CODES_SQL = (f"SELECT {_CODE_COLS} FROM dx_codes UNION ALL SELECT {_CODE_COLS} FROM ("
                    + PARSED_NOTICE_SQL + ")")


@releasing
def upsert_codes(spark: SparkSession, root: str, start_date=START,
                 out_dir: str | None = None) -> DataFrame:
    """Notice rows merged into the code table (latest notice row per code wins); written anew."""
    table = C.upsert_codes(scan_table(spark, root, "dx_codes"), _notice(spark, root, start_date))
    paths = write_tables(spark, {"dx_codes": table}, out_dir or new_run_dir(spark, "codes"))
    return spark.read.parquet(paths["dx_codes"])


UPSERT_CODES_SQL = """
WITH n AS (""" + PARSED_NOTICE_SQL + """),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(diagnosis_code)
                                                  ORDER BY file_name DESC, line_no DESC) AS rn
                     FROM n) WHERE rn = 1),
d AS (SELECT *, upper(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g')) AS code FROM dx_codes)
SELECT d.diagnosis_code,
       CASE WHEN w.diagnosis_code IS NOT NULL AND d.termination_date IS NULL
            THEN w.short_desc ELSE d.short_desc END AS short_desc,
       CASE WHEN w.diagnosis_code IS NOT NULL AND d.termination_date IS NULL
            THEN w.long_desc ELSE d.long_desc END AS long_desc,
       d.poa_exempt, d.cc_type, d.start_date, d.termination_date, d.invalid
FROM d LEFT JOIN w ON w.diagnosis_code = d.code
UNION ALL
SELECT """ + _CODE_COLS + """ FROM w WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.code = w.diagnosis_code)
"""


@releasing
def export_code_descriptions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the description file of the valid codes as plain text; return its lines.

    Descriptions holding a line break would split a line, so such rows are written to a
    ``rejected`` table beside the file instead.
    """
    codes = scan_table(spark, root, "dx_codes")
    folder = out or new_run_dir(spark, "descriptions")
    rejected = C.line_break_rejects(codes)
    lines = C.description_lines(codes)
    write_text_lines(spark, lines.orderBy("value").coalesce(1), f"{folder}/descriptions.txt",
                     [table_path(root, "dx_codes")])
    write_tables(spark, {"rejected": rejected}, f"{folder}/rejected")
    return spark.read.text(f"{folder}/descriptions.txt", lineSep="\n")


EXPORT_CODE_DESCRIPTIONS_SQL = """
SELECT DISTINCT upper(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g')) || '|' ||
       upper(short_desc) AS value
FROM dx_codes WHERE termination_date IS NULL AND invalid = 0 AND short_desc IS NOT NULL
"""


def _desc_file(spark, root, file_name) -> DataFrame:
    return scan_table(spark, root, "code_text").where(
        (F.col("kind") == "desc") & (F.col("file_name") == file_name))


@releasing
def merge_code_descriptions(spark: SparkSession, root: str, file_name=SAMPLE["desc_file"],
                            start_date=START, out: str | None = None) -> DataFrame:
    """Description file with released codes replaced and new codes added; written anew."""
    merged = C.merge_code_descriptions(_desc_file(spark, root, file_name),
                                       _notice(spark, root, start_date))
    target = out or f"{new_run_dir(spark, 'descriptions')}/merged.txt"
    write_text_lines(spark, merged.orderBy("value").coalesce(1), target,
                     [table_path(root, "code_text")])
    return spark.read.text(target, lineSep="\n")


MERGE_CODE_DESCRIPTIONS_SQL = """
WITH n AS (""" + PARSED_NOTICE_SQL + """),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY diagnosis_code
                                                  ORDER BY file_name DESC, line_no DESC) AS rn
                     FROM n) WHERE rn = 1),
f AS (SELECT regexp_replace(line, '\r$', '') AS line FROM code_text
      WHERE kind = 'desc' AND file_name = {desc_file}),
e AS (SELECT line, upper(regexp_replace(split_part(line, '|', 1), '^\\s+|\\s+$', '', 'g')) AS code
      FROM f WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> '')
SELECT DISTINCT value FROM (
  SELECT line AS value FROM e WHERE code NOT IN (SELECT diagnosis_code FROM w)
  UNION ALL
  SELECT diagnosis_code || '|' || upper(short_desc) FROM w)
"""


@releasing
def release_codes(spark: SparkSession, root: str, start_date=START,
                  file_name=SAMPLE["desc_file"], out_dir: str | None = None) -> DataFrame:
    """Apply the release notices: new code table, merged description file, new valid set."""
    result = R.release_codes(spark, scan_table(spark, root, "dx_codes"),
                             _notice_lines(spark, root), _desc_file(spark, root, file_name),
                             start_date, out_dir or new_run_dir(spark, "release"),
                             inputs=[table_path(root, "dx_codes"), table_path(root, "code_text")])
    return result.valid


RELEASE_CODES_SQL = """
WITH n AS (""" + PARSED_NOTICE_SQL + """),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY diagnosis_code
                                                  ORDER BY file_name, line_no) AS rn
                     FROM n) WHERE rn = 1),
t AS (SELECT """ + _CODE_COLS + """ FROM dx_codes
      UNION ALL
      SELECT """ + _CODE_COLS + """ FROM f
      WHERE NOT EXISTS (SELECT 1 FROM dx_codes d
                        WHERE upper(regexp_replace(d.diagnosis_code, '^\\s+|\\s+$', '', 'g'))
                              = f.diagnosis_code))
SELECT * FROM t WHERE termination_date IS NULL AND invalid = 0
"""


@releasing
def current_code_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current version per code from a table holding older versions and repeated loads."""
    return C.current_code_versions(scan_table(spark, root, "dx_codes"))


CURRENT_CODE_VERSIONS_SQL = """
SELECT code AS diagnosis_code, short_desc, long_desc, poa_exempt, cc_type, start_date,
       termination_date, invalid
FROM (SELECT *, row_number() OVER (
        PARTITION BY code
        ORDER BY start_date DESC NULLS LAST, (termination_date IS NULL) DESC,
                 termination_date DESC NULLS LAST, short_desc ASC NULLS LAST,
                 long_desc ASC NULLS LAST, invalid ASC NULLS LAST, poa_exempt ASC NULLS LAST,
                 cc_type ASC NULLS LAST) AS rn
      FROM (SELECT DISTINCT *, upper(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g')) AS code
            FROM dx_codes))
WHERE rn = 1
"""


@releasing
def validate_code_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every rule each code row breaks; clean and quarantined rows written to separate tables."""
    checked = C.code_rule_checks(scan_table(spark, root, "dx_codes"))
    clean = checked.where(F.size("rules") == 0).drop("rules")
    quarantined = checked.where(F.size("rules") > 0)
    write_tables(spark, {"clean": clean, "quarantined": quarantined},
                 out_dir or new_run_dir(spark, "code-check"))
    return C.validate_code_table(scan_table(spark, root, "dx_codes"))


VALIDATE_CODE_TABLE_SQL = """
SELECT diagnosis_code, start_date, rule FROM (
  SELECT diagnosis_code, start_date, 'bad_code' AS rule FROM dx_codes
  WHERE NOT coalesce(regexp_matches(diagnosis_code, '^[A-Z][0-9]{{2}}(\\.[A-Z0-9]{{1,4}})?$'), false)
  UNION ALL
  SELECT diagnosis_code, start_date, 'missing_desc' FROM dx_codes WHERE short_desc IS NULL
  UNION ALL
  SELECT diagnosis_code, start_date, 'bad_char' FROM dx_codes
  WHERE coalesce(regexp_matches(short_desc, '[|\\r\\n]'), false)
     OR coalesce(regexp_matches(long_desc, '[|\\r\\n]'), false)
  UNION ALL
  SELECT diagnosis_code, start_date, 'bad_dates' FROM dx_codes WHERE termination_date < start_date
  UNION ALL
  SELECT diagnosis_code, start_date, 'null_flag' FROM dx_codes WHERE invalid IS NULL)
"""


@releasing
def description_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per description file: codes missing on either side and descriptions that differ."""
    lines = scan_table(spark, root, "code_text").where(F.col("kind") == "desc")
    names = [r["file_name"] for r in lines.select("file_name").distinct().collect()]
    return C.description_drift(lines, scan_table(spark, root, "dx_codes"), sorted(names))


DESCRIPTION_DRIFT_SQL = """
WITH fl AS (SELECT file_name, regexp_replace(line, '\r$', '') AS line FROM code_text
            WHERE kind = 'desc'),
fp AS (SELECT file_name,
              upper(regexp_replace(split_part(line, '|', 1), '^\\s+|\\s+$', '', 'g')) AS code,
              CASE WHEN strpos(line, '|') > 0 THEN substr(line, strpos(line, '|') + 1) END
                  AS description
       FROM fl WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''),
tb AS (SELECT DISTINCT upper(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g')) AS code,
              upper(short_desc) AS description
       FROM dx_codes WHERE termination_date IS NULL AND invalid = 0 AND short_desc IS NOT NULL),
files AS (SELECT DISTINCT file_name FROM fl),
fc AS (SELECT DISTINCT file_name, code FROM fp),
tc AS (SELECT DISTINCT code FROM tb)
SELECT file_name, code AS diagnosis_code, 'missing_in_table' AS issue FROM fc
WHERE code NOT IN (SELECT code FROM tc)
UNION ALL
SELECT fc.file_name, fc.code, 'differs' FROM fc
WHERE fc.code IN (SELECT code FROM tc)
  AND NOT EXISTS (SELECT 1 FROM fp JOIN tb ON fp.code = tb.code AND fp.description = tb.description
                  WHERE fp.file_name = fc.file_name AND fp.code = fc.code)
UNION ALL
SELECT files.file_name, tc.code, 'missing_in_file' FROM files, tc
WHERE NOT EXISTS (SELECT 1 FROM fc WHERE fc.file_name = files.file_name AND fc.code = tc.code)
"""


@releasing
def notice_conflicts(spark: SparkSession, root: str, start_date=START) -> DataFrame:
    """Notice code lines naming an existing code with a different description."""
    return C.notice_conflicts(_notice(spark, root, start_date), scan_table(spark, root, "dx_codes"))


NOTICE_CONFLICTS_SQL = """
WITH n AS (""" + PARSED_NOTICE_SQL + """)
SELECT n.file_name, n.line_no, n.diagnosis_code, n.short_desc AS notice_desc,
       d.short_desc AS table_desc
FROM n JOIN dx_codes d
  ON upper(regexp_replace(d.diagnosis_code, '^\\s+|\\s+$', '', 'g')) = n.diagnosis_code
WHERE d.short_desc IS NULL
   OR lower(regexp_replace(d.short_desc, '^\\s+|\\s+$', '', 'g')) <> lower(n.short_desc)
"""


@releasing
def code_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the next delivery of the code table adds, terminates and rewords."""
    return V.code_table_diff(scan_table(spark, root, "dx_codes"), scan_table(spark, root, "dx_codes_next"))


def _spoken_sql(table: str) -> str:
    return f"""
SELECT code, short_desc, long_desc FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY start_date DESC, short_desc NULLS LAST, long_desc NULLS LAST) AS rn
  FROM (SELECT *, {CANONICAL_TABLE_SQL} AS code FROM {table} WHERE termination_date IS NULL AND invalid = 0)
  WHERE code IS NOT NULL)
WHERE rn = 1"""


CODE_TABLE_DIFF_SQL = f"""
SELECT coalesce(o.code, n.code) AS diagnosis_code,
       CASE WHEN o.code IS NULL THEN 'added' WHEN n.code IS NULL THEN 'terminated' ELSE 'description_changed' END AS change,
       o.short_desc AS old_short_desc, n.short_desc AS new_short_desc, o.long_desc AS old_long_desc, n.long_desc AS new_long_desc
FROM ({_spoken_sql("dx_codes")}) o FULL JOIN ({_spoken_sql("dx_codes_next")}) n ON o.code = n.code
WHERE o.code IS NULL OR n.code IS NULL OR o.short_desc IS DISTINCT FROM n.short_desc OR o.long_desc IS DISTINCT FROM n.long_desc
"""


@releasing
def release_impact(spark: SparkSession, root: str) -> DataFrame:
    """Documents with coded rows whose code the next delivery changes, to check again before a release."""
    return V.release_impact(*(scan_table(spark, root, name) for name in ("doc_master", "doc_icd10", "dx_codes", "dx_codes_next")))


RELEASE_IMPACT_SQL = f"""
WITH d AS ({CODE_TABLE_DIFF_SQL})
SELECT doc_id, m.set_name, count(*) FILTER (WHERE change = 'terminated') AS terminated_rows,
       count(*) FILTER (WHERE change = 'added') AS added_rows, count(*) FILTER (WHERE change = 'description_changed') AS reworded_rows
FROM doc_master m JOIN (SELECT doc_id, {CANONICAL_SQL} AS code FROM doc_icd10) USING (doc_id) JOIN d ON code = diagnosis_code
GROUP BY doc_id, m.set_name
"""


@releasing
def apply_code_delivery(spark: SparkSession, root: str, release_date=SAMPLE["delivery_date"], out_dir: str | None = None) -> DataFrame:
    """Write the code table brought up to the next full delivery, with replaced versions kept as history."""
    rows = V.apply_code_delivery(scan_table(spark, root, "dx_codes"), scan_table(spark, root, "dx_codes_next"), release_date)
    paths = write_tables(spark, {"dx_codes": rows}, out_dir or new_run_dir(spark, "code-delivery"), [table_path(root, "dx_codes")])
    return spark.read.parquet(paths["dx_codes"])


APPLY_CODE_DELIVERY_SQL = f"""
WITH d AS ({CODE_TABLE_DIFF_SQL})
SELECT diagnosis_code, short_desc, long_desc, poa_exempt, cc_type, start_date,
       CASE WHEN termination_date IS NULL AND invalid = 0
                 AND {CANONICAL_TABLE_SQL} IN (SELECT diagnosis_code FROM d WHERE change <> 'added')
            THEN {{delivery_date}} ELSE termination_date END AS termination_date, invalid
FROM dx_codes
UNION ALL
SELECT code, short_desc, long_desc, poa_exempt, cc_type, {{delivery_date}}, NULL, 0 FROM (
  SELECT *, {CANONICAL_TABLE_SQL} AS code FROM dx_codes_next WHERE termination_date IS NULL AND invalid = 0)
WHERE code IN (SELECT diagnosis_code FROM d WHERE change <> 'terminated')
QUALIFY row_number() OVER (PARTITION BY code ORDER BY start_date DESC, short_desc NULLS LAST, long_desc NULLS LAST,
                                                      poa_exempt NULLS LAST, cc_type NULLS LAST) = 1
"""
