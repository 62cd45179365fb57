"""Referential and consistency audits of the document tables, before or after a purge.

Audits compare whole tables with each other, so they are equi-joins and aggregations: semi and
anti joins find matches without multiplying rows, and counts are partially aggregated before
any shuffle, so a document with very many rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.frames import union_all
from lethe.operators.joins import KeySet, key_set, semi


def _one_row(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def _union(frames: list[DataFrame]) -> DataFrame:
    return union_all(frames)


def orphan_rows(master: DataFrame, tables: Mapping[str, tuple[DataFrame, str]],
                master_key: str = "doc_id") -> DataFrame:
    """Per (table, column): total rows, rows naming no root row, null rows, distinct orphans."""
    ids = master.select(F.col(master_key).alias("__id")).where(F.col("__id").isNotNull())
    parts = []
    for name, (table, col) in tables.items():
        values = table.select(F.col(col).alias("__d"))
        totals = values.agg(F.count(F.lit(1)).alias("total_rows"),
                            F.count(F.when(F.col("__d").isNull(), 1)).alias("null_rows"))
        orphans = values.where(F.col("__d").isNotNull()).join(ids, F.col("__d") == F.col("__id"),
                                                             "left_anti")
        counted = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                              F.countDistinct("__d").alias("orphan_docs"))
        parts.append(_one_row(totals, name).join(_one_row(counted, name), "table_name"))
    return _union(parts).select("table_name", F.col("total_rows").cast("long"),
                                F.col("orphan_rows").cast("long"), F.col("null_rows").cast("long"),
                                F.col("orphan_docs").cast("long"))


def _present_flag(table: DataFrame, col: str, parent_ids: DataFrame, out: str) -> DataFrame:
    """``table`` plus ``out``: does ``col`` occur among ``parent_ids`` (one column, distinct)?"""
    marked = parent_ids.select(F.col(parent_ids.columns[0]).alias("__pk"),
                               F.lit(True).alias("__hit"))
    joined = table.join(marked, table[col] == marked["__pk"], "left")
    return joined.select(*[table[c] for c in table.columns],
                         F.coalesce(F.col("__hit"), F.lit(False)).alias(out))


def dangling_code_links(links: DataFrame, cpt: DataFrame, icd: DataFrame) -> DataFrame:
    """Link rows whose procedure parent, or non-null diagnosis parent, does not exist."""
    cpt_ids = cpt.select("cpt_row_id").where(F.col("cpt_row_id").isNotNull()).distinct()
    icd_ids = icd.select("icd_row_id").where(F.col("icd_row_id").isNotNull()).distinct()
    flagged = _present_flag(links.select("cpt_row_id", "icd_row_id"), "cpt_row_id", cpt_ids,
                            "__cpt_ok")
    flagged = _present_flag(flagged, "icd_row_id", icd_ids, "__icd_ok")
    out = flagged.select("cpt_row_id", "icd_row_id", (~F.col("__cpt_ok")).alias("cpt_missing"),
                         (F.col("icd_row_id").isNotNull() & ~F.col("__icd_ok")).alias("icd_missing"))
    return out.where(F.col("cpt_missing") | F.col("icd_missing"))


def cross_document_links(links: DataFrame, cpt: DataFrame, icd: DataFrame) -> DataFrame:
    """Link rows whose procedure row and diagnosis row belong to two different documents."""
    c = cpt.select("cpt_row_id", F.col("doc_id").alias("cpt_doc_id"))
    i = icd.select("icd_row_id", F.col("doc_id").alias("icd_doc_id"))
    joined = links.select("cpt_row_id", "icd_row_id").join(c, "cpt_row_id").join(i, "icd_row_id")
    return joined.where(F.col("cpt_doc_id").isNotNull() & F.col("icd_doc_id").isNotNull()
                        & (F.col("cpt_doc_id") != F.col("icd_doc_id"))).select(
        "cpt_row_id", "icd_row_id", "cpt_doc_id", "icd_doc_id")


def rows_per_key(table: DataFrame, keys: KeySet, col: str, out: str) -> DataFrame:
    """Row counts of ``table`` per key of ``keys`` (keys without rows are absent)."""
    k = keys.columns[0]
    hits = semi(table.select(F.col(col).alias(k)), keys, [(k, k)])
    return hits.groupBy(k).agg(F.count(F.lit(1)).alias(out))


def interrupted_purges(master: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Documents still carrying a purge marker, with their remaining dependent rows.

    ``children`` maps an output column (such as ``cpt_rows``) to a table with ``doc_id``.
    """
    marked = master.where(F.col("status").isin(-28, -25)).select(
        "doc_id", F.when(F.col("status") == -28, "normal").otherwise("archive").alias("mode"))
    keys = key_set(marked, "doc_id")
    out = marked
    for column, table in children.items():
        counts = rows_per_key(table, keys, "doc_id", column)
        out = out.join(counts, "doc_id", "left")
    return out.select("doc_id", "mode", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                          for c in children])


def archive_consistency(log: DataFrame, master: DataFrame) -> DataFrame:
    """Archive-log documents stamped but still present, or gone but never stamped."""
    per_doc = log.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.max(F.col("deleted_date").isNotNull().cast("int")).alias("__stamped"))
    ids = master.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    flagged = _present_flag(per_doc, "doc_id", ids, "__present")
    issue = (F.when((F.col("__stamped") == 1) & F.col("__present"), "stamped_but_present")
             .when((F.col("__stamped") == 0) & ~F.col("__present"), "gone_unstamped"))
    out = flagged.where(F.col("doc_id").isNotNull()).select("doc_id", issue.alias("issue"),
                                                            F.col("log_rows").cast("long"))
    return out.where(F.col("issue").isNotNull())


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows over all columns, and the extra copies."""
    parts = []
    for name, table in tables.items():
        total = table.agg(F.count(F.lit(1)).alias("total_rows"))
        distinct = table.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(_one_row(total, name).join(_one_row(distinct, name), "table_name"))
    return _union(parts).select(
        "table_name", F.col("total_rows").cast("long"), F.col("distinct_rows").cast("long"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("extra_copies"))


def status_counts(master: DataFrame) -> DataFrame:
    """Documents per workflow status; null is its own group."""
    return master.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("docs"))
