"""Jobs over group memberships and batch weights: closures, closure purges, balanced batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs.defaults import SAMPLE
from lethe.jobs.purge import purge_report_sql
from lethe.operators.cache import releasing
from lethe.operators.graph import group_closure as closure
from lethe.operators.joins import flag, key_set, semi
from lethe.operators.keys import range_keys, select_key_range
from lethe.operators.packing import greedy_batches
from lethe.operators.usage import doc_footprint
from lethe.plans import purge as P
from lethe.sources.tables import DOCUMENT_TABLES, load_tables, scan_table

LO, HI = SAMPLE["lo"], SAMPLE["hi"]


@releasing
def group_closure(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Ids connected to the range's documents through memberships, with the fewest hops."""
    master = scan_table(spark, root, "doc_master")
    reached = closure(scan_table(spark, root, "doc_gsp"), select_key_range(master, lo, hi))
    # The reached ids are looked up in the root table, so only those it holds are remembered.
    wanted = key_set(reached.select("doc_id"), "doc_id", distinct=False)
    ids = key_set(semi(master.select("doc_id"), wanted, "doc_id"), "doc_id")
    return flag(reached, ids, [("doc_id", "doc_id")], "in_master").select(
        "doc_id", "hops", "in_master")


# Breadth-first walk in SQL, bounded well above the longest chain of the test tables.
_WALK = """
WITH RECURSIVE e AS (
  SELECT doc_id AS src, gsp_group_id AS dst FROM doc_gsp
  WHERE doc_id IS NOT NULL AND gsp_group_id IS NOT NULL AND doc_id <> gsp_group_id
  UNION
  SELECT gsp_group_id, doc_id FROM doc_gsp
  WHERE doc_id IS NOT NULL AND gsp_group_id IS NOT NULL AND doc_id <> gsp_group_id),
walk(doc_id, hops) AS (
  SELECT doc_id, 0 FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi}
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.doc_id WHERE w.hops < 64),
best AS (SELECT doc_id, min(hops) AS hops FROM walk GROUP BY doc_id),"""

GROUP_CLOSURE_SQL = _WALK + """
x AS (SELECT 1)
SELECT doc_id, CAST(hops AS INTEGER) AS hops,
       doc_id IN (SELECT doc_id FROM doc_master WHERE doc_id IS NOT NULL) AS in_master
FROM best
"""


@releasing
def purge_group_closure(spark: SparkSession, root: str, lo=LO, hi=HI,
                        out_dir: str | None = None) -> DataFrame:
    """Purge the range plus every document reachable through memberships; per-table report."""
    tables = load_tables(spark, root, DOCUMENT_TABLES)
    master = tables["doc_master"]
    reached = closure(tables["doc_gsp"], select_key_range(master, lo, hi))
    members = key_set(reached.select("doc_id"), "doc_id", distinct=False)
    keys = key_set(semi(master.select("doc_id"), members, "doc_id"), "doc_id", distinct=False)
    return P.purge_range(spark, tables, None, None, keys=keys, out_dir=out_dir).report


PURGE_GROUP_CLOSURE_SQL = purge_report_sql(
    "SELECT doc_id FROM best WHERE doc_id IN (SELECT doc_id FROM doc_master)", audit=False,
    prefix=_WALK)


@releasing
def balanced_batches(spark: SparkSession, root: str, lo=LO, hi=HI,
                     budget=SAMPLE["budget"]) -> DataFrame:
    """Range ids in consecutive batches bounded by dependent-row weight instead of count."""
    t = load_tables(spark, root, ["doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp"])
    keys = range_keys(t["doc_master"], lo, hi)
    cpt = semi(t["doc_cpt"], keys, [("doc_id", "doc_id")])
    cpt_ids = key_set(cpt.select("cpt_row_id"), "cpt_row_id")
    links = semi(t["doc_code_map"], cpt_ids, "cpt_row_id")
    weights = doc_footprint(keys.df.select("doc_id"), cpt,
                            semi(t["doc_icd10"], keys, [("doc_id", "doc_id")]), links,
                            semi(t["doc_gsp"], keys, [("doc_id", "doc_id")]))
    return greedy_batches(weights.select("doc_id", F.col("total").alias("weight")), int(budget))


BALANCED_BATCHES_SQL = """
WITH RECURSIVE k AS (SELECT doc_id FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi}),
w AS (SELECT k.doc_id, row_number() OVER (ORDER BY k.doc_id) AS i,
             (SELECT count(*) FROM doc_cpt c WHERE c.doc_id = k.doc_id)
             + (SELECT count(*) FROM doc_icd10 d WHERE d.doc_id = k.doc_id)
             + (SELECT count(*) FROM doc_code_map l JOIN doc_cpt c ON c.cpt_row_id = l.cpt_row_id
                WHERE c.doc_id = k.doc_id)
             + (SELECT count(*) FROM doc_gsp g WHERE g.doc_id = k.doc_id) AS weight
      FROM k),
g(i, doc_id, cur, batch_no) AS (
  SELECT i, doc_id, weight, 0 FROM w WHERE i = 1
  UNION ALL
  SELECT w.i, w.doc_id,
         CASE WHEN g.cur + w.weight <= {budget} THEN g.cur + w.weight ELSE w.weight END,
         CASE WHEN g.cur + w.weight <= {budget} THEN g.batch_no ELSE g.batch_no + 1 END
  FROM g JOIN w ON w.i = g.i + 1)
SELECT doc_id, CAST(batch_no AS INTEGER) AS batch_no FROM g
"""
