"""How diagnosis codes are used by coded rows: canonical codes, counts, validity, footprints.

One code holds a large share of the coded rows, so every count here is a hash aggregation with
map-side partial aggregation (each task sends one partial count per code, not its rows), and
distinct-document counts are first grouped by (code, document), which spreads the hot code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.functions.codes import canonical_code, code_category
from lethe.operators.cache import cached
from lethe.operators.codes import valid_codes
from lethe.operators.joins import key_set


def normalize_dx_codes(icd: DataFrame) -> DataFrame:
    """Each coded row with its canonical code."""
    return icd.select("icd_row_id", "dx_code", canonical_code("dx_code").alias("canonical"))


def code_counts(icd: DataFrame) -> DataFrame:
    """Rows and distinct documents per non-null canonical code."""
    coded = icd.select(canonical_code("dx_code").alias("dx_code"), "doc_id").where(
        F.col("dx_code").isNotNull())
    return coded.groupBy("dx_code").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                        F.countDistinct("doc_id").cast("long").alias("docs"))


def code_usage_counts(icd: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows, documents and whether the code table knows each used canonical code."""
    known = key_set(codes.select(canonical_code("diagnosis_code").alias("dx_code")), "dx_code")
    counts = code_counts(icd)
    marked = known.side().select("dx_code", F.lit(True).alias("__known"))
    return counts.join(marked, "dx_code", "left").select(
        "dx_code", "rows", "docs", F.coalesce(F.col("__known"), F.lit(False)).alias("known"))


def top_dx_codes(icd: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most used canonical codes by rows, ties by code, ranked from 1."""
    counts = icd.select(canonical_code("dx_code").alias("dx_code")).where(
        F.col("dx_code").isNotNull()).groupBy("dx_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("dx_code").asc()).limit(int(n))
    # The window sees at most n rows: the top-n has already been taken.
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("dx_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "dx_code", "rows")


def code_status(codes: DataFrame) -> DataFrame:
    """Per canonical code of the table: whether some row of it is currently valid."""
    valid = valid_codes(codes).select(canonical_code("diagnosis_code").alias("__code"),
                                      F.lit(1).alias("__v"))
    allc = codes.select(canonical_code("diagnosis_code").alias("__code"), F.lit(0).alias("__v"))
    return allc.unionByName(valid).where(F.col("__code").isNotNull()).groupBy("__code").agg(
        F.max("__v").alias("__valid"))


def invalid_code_usage(icd: DataFrame, codes: DataFrame) -> DataFrame:
    """Coded rows whose code is missing, unknown to the code table, or not currently valid."""
    status = key_set(code_status(codes), ["__code", "__valid"], distinct=False)
    coded = icd.select("icd_row_id", "doc_id", "dx_code",
                       canonical_code("dx_code").alias("__canon"))
    joined = coded.join(status.side(), coded["__canon"] == F.col("__code"), "left")
    reason = (F.when(F.col("__canon").isNull(), "missing")
              .when(F.col("__valid").isNull(), "unknown")
              .when(F.col("__valid") == 0, "not_valid"))
    return joined.select("icd_row_id", "doc_id", "dx_code", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def code_category_usage(icd: DataFrame) -> DataFrame:
    """Rows and documents per category (first three characters), plus a grand-total row."""
    coded = icd.select(canonical_code("dx_code").alias("__c"), "doc_id").where(
        F.col("__c").isNotNull()).select(code_category(F.col("__c")).alias("category"), "doc_id")
    found = coded.rollup("category").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                         F.countDistinct("doc_id").cast("long").alias("docs"))
    # A table without codes has no group at all; its total is still a row.
    none = coded.agg(F.count(F.lit(1)).alias("rows")).where("rows = 0").select(
        F.lit(None).cast("string").alias("category"), "rows", F.lit(0).cast("long").alias("docs"))
    return found.unionByName(none)


def dedupe_codings(icd: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep one row per (document, canonical code, position): earliest load, then smallest id.

    Returns the kept rows and the removed duplicates (all original columns).
    """
    keyed = icd.select("doc_id", "seq", "loaded_at", "icd_row_id",
                       canonical_code("dx_code").alias("__canon"))
    # Kept rows feed both outputs, so they are computed once.
    best = cached(keyed.groupBy("doc_id", "__canon", "seq").agg(
        F.min(F.struct("loaded_at", "icd_row_id")).alias("__w")))
    kept = best.select(F.col("__w.icd_row_id").alias("icd_row_id"), "doc_id",
                       F.col("__canon").alias("dx_code"), "seq",
                       F.col("__w.loaded_at").alias("loaded_at"))
    removed = icd.join(kept.select("icd_row_id"), "icd_row_id", "left_anti")
    return kept, removed


def doc_footprint(master: DataFrame, cpt: DataFrame, icd: DataFrame, links: DataFrame,
                  gsp: DataFrame) -> DataFrame:
    """Per root document: dependent rows in each table a purge of it would touch."""
    cpt_n = cpt.groupBy("doc_id").agg(F.count(F.lit(1)).alias("cpt_rows"))
    icd_n = icd.groupBy("doc_id").agg(F.count(F.lit(1)).alias("icd_rows"))
    gsp_n = gsp.groupBy("doc_id").agg(F.count(F.lit(1)).alias("gsp_rows"))
    # Links per procedure row first (one partial count per row id), then per document.
    per_cpt = links.groupBy("cpt_row_id").agg(F.count(F.lit(1)).alias("__n"))
    link_n = per_cpt.join(cpt.select("cpt_row_id", "doc_id"), "cpt_row_id").groupBy("doc_id").agg(
        F.sum("__n").alias("link_rows"))
    out = master.select("doc_id").where(F.col("doc_id").isNotNull())
    for part in (cpt_n, icd_n, link_n, gsp_n):
        out = out.join(part, "doc_id", "left")
    cols = ["cpt_rows", "icd_rows", "link_rows", "gsp_rows"]
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0)).cast("long")
    return out.select("doc_id", *filled, total.alias("total"))
