"""Copying a document set under new ids and a new name, so that trials leave the original alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators.frames import union_all
from lethe.operators.joins import KeySet, key_set
from lethe.operators.ordered import rank_ascending
from lethe.operators.usage import doc_footprint
from lethe.sources.plans import input_folders
from lethe.sources.sinks import write_tables

# The columns that hold each kind of id.
ID_COLUMNS = {
    "doc_id": {"doc_master": ["doc_id"], "doc_cpt": ["doc_id"], "doc_icd10": ["doc_id"], "doc_gsp": ["doc_id", "gsp_group_id"],
               "audit_result": ["doc_id"], "archive_log": ["doc_id"]},
    "cpt_row_id": {"doc_cpt": ["cpt_row_id"], "doc_code_map": ["cpt_row_id"]},
    "icd_row_id": {"doc_icd10": ["icd_row_id"], "doc_code_map": ["icd_row_id"]},
    "gsp_id": {"doc_gsp": ["gsp_id"], "gsp_history": ["gsp_id"]},
}


def new_ids(tables: Mapping[str, DataFrame], rows: DataFrame, kind: str) -> KeySet:
    """``(old, new)`` for each id in ``rows``: the new ones follow the largest that any table uses, in the same order."""
    tops = [tables[name].agg(F.max(column).alias("top")) for name, columns in ID_COLUMNS[kind].items() for column in columns]
    top = union_all(tops).agg(F.max("top")).first()[0] or 0
    ranked = rank_ascending(rows.select(F.col(kind).alias("old")).where("old is not null").distinct(), ["old"], "place")
    ids = key_set(ranked.select("old", "place"), ["old", "place"], distinct=False)
    if top + ids.count >= 2 ** 63:
        raise ValueError(f"no {kind} values are left above {top}")
    return KeySet(ids.df.select("old", (F.col("place") + F.lit(top)).alias("new")), ("old", "new"), ids.count)


def with_new_ids(rows: DataFrame, column: str, ids: KeySet, how: str = "left") -> DataFrame:
    """``rows`` with copied ids in ``column`` replaced; others stay, or with ``how="inner"`` their rows go."""
    side = ids.renamed({"old": "__old", "new": "__new"})
    return rows.join(side, F.col(column) == F.col("__old"), how).select(
        *(F.coalesce("__new", c).alias(c) if c == column else F.col(c) for c in rows.columns))


def copy_document_set(spark: SparkSession, tables: Mapping[str, DataFrame], set_name: str, new_name: str, out_dir: str) -> DataFrame:
    """Write the document tables with a copy of ``set_name`` added to ``out_dir``; report each copied document.

    Dependent rows are copied too, repeated ones as often as they occur. References to copied rows
    lead to the copies, all others stay. A ``new_name`` in use is refused before anything is written.
    """
    master = tables["doc_master"]
    if not master.where(F.col("set_name") == F.lit(new_name)).isEmpty():
        raise ValueError(f"document set {new_name} exists already")
    chosen = master.where(F.col("set_name") == F.lit(set_name))
    docs = new_ids(tables, chosen, "doc_id")
    cpt, icd, gsp = (with_new_ids(tables[name], "doc_id", docs, "inner") for name in ("doc_cpt", "doc_icd10", "doc_gsp"))
    cpt_ids, icd_ids, gsp_ids = new_ids(tables, cpt, "cpt_row_id"), new_ids(tables, icd, "icd_row_id"), new_ids(tables, gsp, "gsp_id")
    links = with_new_ids(tables["doc_code_map"], "cpt_row_id", cpt_ids, "inner")
    copies = {
        "doc_master": with_new_ids(chosen, "doc_id", docs).withColumn("set_name", F.lit(new_name)),
        "doc_cpt": with_new_ids(cpt, "cpt_row_id", cpt_ids),
        "doc_icd10": with_new_ids(icd, "icd_row_id", icd_ids),
        "doc_code_map": with_new_ids(links, "icd_row_id", icd_ids),
        "doc_gsp": with_new_ids(with_new_ids(gsp, "gsp_group_id", docs), "gsp_id", gsp_ids),
        "gsp_history": with_new_ids(tables["gsp_history"], "gsp_id", gsp_ids, "inner"),
    }
    write_tables(spark, {name: tables[name].unionByName(rows) for name, rows in copies.items()}, out_dir,
                 [path for df in tables.values() for path in input_folders(df)])
    sizes = doc_footprint(*(copies[name] for name in ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp")))
    changes = copies["gsp_history"].groupBy("gsp_id").agg(F.count(F.lit(1)).alias("n"))
    changes = copies["doc_gsp"].select("gsp_id", "doc_id").join(changes, "gsp_id").groupBy("doc_id").agg(F.sum("n").alias("history_rows"))
    report = sizes.join(changes, "doc_id", "left").withColumnRenamed("doc_id", "new_doc_id")
    return report.join(docs.df.withColumnRenamed("old", "doc_id").withColumnRenamed("new", "new_doc_id"), "new_doc_id").select(
        "doc_id", "new_doc_id", "cpt_rows", "icd_rows", "gsp_rows", "link_rows", F.coalesce("history_rows", F.lit(0)).alias("history_rows"))
