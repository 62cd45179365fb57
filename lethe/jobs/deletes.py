"""One job per delete rule, each applied to the document tables it fits and returning survivors.

All rules read the key set ``K`` (root ids in the range) and their parents from the input
tables. Survivors keep every column unchanged and repeated rows as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lethe.jobs.defaults import SAMPLE
from lethe.operators import deletes as D
from lethe.operators.cache import releasing
from lethe.operators.keys import expand_group_keys, range_keys
from lethe.operators.joins import key_set
from lethe.sources.tables import scan_table

LO, HI = SAMPLE["lo"], SAMPLE["hi"]


def _keys(spark, root, lo, hi):
    return range_keys(scan_table(spark, root, "doc_master"), lo, hi)


@releasing
def delete_by_key(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Diagnosis rows whose own document is not purged."""
    return D.delete_by_key(scan_table(spark, root, "doc_icd10"), _keys(spark, root, lo, hi))


DELETE_BY_KEY_SQL = """
SELECT * FROM doc_icd10 t
WHERE NOT EXISTS (SELECT 1 FROM doc_master m
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND m.doc_id = t.doc_id)
"""


@releasing
def delete_via_parent(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Procedure-diagnosis links whose procedure row belongs to no purged document."""
    return D.delete_via_parent(scan_table(spark, root, "doc_code_map"),
                               scan_table(spark, root, "doc_cpt"),
                               _keys(spark, root, lo, hi), "cpt_row_id")


DELETE_VIA_PARENT_SQL = """
SELECT * FROM doc_code_map l
WHERE NOT EXISTS (SELECT 1 FROM doc_cpt c JOIN doc_master m ON m.doc_id = c.doc_id
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND c.cpt_row_id = l.cpt_row_id)
"""


@releasing
def delete_via_any_parent(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Links deleted when either the procedure or the diagnosis row is purged."""
    paths = [(scan_table(spark, root, "doc_cpt"), "cpt_row_id", "cpt_row_id"),
             (scan_table(spark, root, "doc_icd10"), "icd_row_id", "icd_row_id")]
    return D.delete_via_any_parent(scan_table(spark, root, "doc_code_map"), paths,
                                   _keys(spark, root, lo, hi))


DELETE_VIA_ANY_PARENT_SQL = """
SELECT * FROM doc_code_map l
WHERE NOT EXISTS (SELECT 1 FROM doc_cpt c JOIN doc_master m ON m.doc_id = c.doc_id
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND c.cpt_row_id = l.cpt_row_id)
  AND NOT EXISTS (SELECT 1 FROM doc_icd10 i JOIN doc_master m ON m.doc_id = i.doc_id
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND i.icd_row_id = l.icd_row_id)
"""


@releasing
def delete_via_parent_pair(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Links deleted only when both parent rows belong to the same purged document."""
    return D.delete_via_parent_pair(scan_table(spark, root, "doc_code_map"),
                                    scan_table(spark, root, "doc_cpt"),
                                    scan_table(spark, root, "doc_icd10"),
                                    _keys(spark, root, lo, hi), ("cpt_row_id", "icd_row_id"))


DELETE_VIA_PARENT_PAIR_SQL = """
SELECT * FROM doc_code_map l
WHERE NOT EXISTS (SELECT 1 FROM doc_cpt c JOIN doc_icd10 i ON i.doc_id = c.doc_id
                  JOIN doc_master m ON m.doc_id = c.doc_id
                  WHERE m.doc_id BETWEEN {lo} AND {hi}
                    AND c.cpt_row_id = l.cpt_row_id AND i.icd_row_id = l.icd_row_id)
"""


@releasing
def delete_if_parent_exists(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Memberships of purged documents, deleted only where the group head document exists."""
    return D.delete_if_parent_exists(scan_table(spark, root, "doc_gsp"),
                                     scan_table(spark, root, "doc_master"),
                                     _keys(spark, root, lo, hi), "gsp_group_id", "doc_id")


DELETE_IF_PARENT_EXISTS_SQL = """
SELECT * FROM doc_gsp g
WHERE NOT EXISTS (SELECT 1 FROM doc_master m
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND m.doc_id = g.doc_id
                    AND EXISTS (SELECT 1 FROM doc_master p WHERE p.doc_id = g.gsp_group_id))
"""


@releasing
def delete_if_siblings_exist(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Procedure rows of purged documents, deleted only if the document has diagnosis and
    audit rows too."""
    siblings = [scan_table(spark, root, "doc_icd10"), scan_table(spark, root, "audit_result")]
    return D.delete_if_siblings_exist(scan_table(spark, root, "doc_cpt"), siblings,
                                      _keys(spark, root, lo, hi))


DELETE_IF_SIBLINGS_EXIST_SQL = """
SELECT * FROM doc_cpt c
WHERE NOT EXISTS (SELECT 1 FROM doc_master m
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND m.doc_id = c.doc_id
                    AND EXISTS (SELECT 1 FROM doc_icd10 i WHERE i.doc_id = m.doc_id)
                    AND EXISTS (SELECT 1 FROM audit_result a WHERE a.doc_id = m.doc_id))
"""


@releasing
def delete_by_composite_key(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Diagnosis rows matching a purged procedure row on document and line together."""
    return D.delete_by_composite_key(scan_table(spark, root, "doc_icd10"),
                                     scan_table(spark, root, "doc_cpt"),
                                     _keys(spark, root, lo, hi),
                                     [("doc_id", "doc_id"), ("seq", "line_no")])


DELETE_BY_COMPOSITE_KEY_SQL = """
SELECT * FROM doc_icd10 i
WHERE NOT EXISTS (SELECT 1 FROM doc_cpt c JOIN doc_master m ON m.doc_id = c.doc_id
                  WHERE m.doc_id BETWEEN {lo} AND {hi}
                    AND c.doc_id = i.doc_id AND c.line_no = i.seq)
"""


@releasing
def delete_via_bridge(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Audit rows of every audit batch that a purged document belongs to."""
    audit = scan_table(spark, root, "audit_result")
    return D.delete_via_bridge(audit, audit, _keys(spark, root, lo, hi), "audit_id")


DELETE_VIA_BRIDGE_SQL = """
SELECT * FROM audit_result a
WHERE NOT EXISTS (SELECT 1 FROM audit_result b JOIN doc_master m ON m.doc_id = b.doc_id
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND b.audit_id = a.audit_id)
"""


@releasing
def delete_via_chain(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Audit rows reached from purged documents through audit batch, then batch parameters."""
    audit = scan_table(spark, root, "audit_result")
    hops = [(audit, "doc_id", "audit_id"), (audit, "audit_id", "params_id")]
    return D.delete_via_chain(audit, hops, _keys(spark, root, lo, hi), "params_id")


DELETE_VIA_CHAIN_SQL = """
SELECT * FROM audit_result a
WHERE NOT EXISTS (
    SELECT 1 FROM audit_result b
    WHERE b.params_id = a.params_id
      AND EXISTS (SELECT 1 FROM audit_result c JOIN doc_master m ON m.doc_id = c.doc_id
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND c.audit_id = b.audit_id))
"""


@releasing
def delete_by_derived_keys(spark: SparkSession, root: str, lo=LO, hi=HI) -> DataFrame:
    """Membership history rows of memberships derived from the purged documents and groups."""
    keys = _keys(spark, root, lo, hi)
    derived = key_set(expand_group_keys(scan_table(spark, root, "doc_gsp"), keys), "gsp_id",
                      distinct=False)
    return D.delete_by_derived_keys(scan_table(spark, root, "gsp_history"), derived, "gsp_id")


DELETE_BY_DERIVED_KEYS_SQL = """
SELECT * FROM gsp_history h
WHERE NOT EXISTS (SELECT 1 FROM doc_gsp g JOIN doc_master m
                    ON m.doc_id = g.doc_id OR m.doc_id = g.gsp_group_id
                  WHERE m.doc_id BETWEEN {lo} AND {hi} AND g.gsp_id = h.gsp_id)
"""
