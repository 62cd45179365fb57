"""Fast approximate summaries for dashboards and planning.

Distinct documents per code use mergeable HyperLogLog sketches (one small sketch per code per
task, merged in the shuffle) instead of shuffling every (code, document) pair. Quantiles use
Spark's approximate percentile (a bounded summary per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.codes import canonical_code
from lethe.operators.cache import cached

# HyperLogLog size: 2^12 registers, about 1.6% relative standard error on large counts.
HLL_LG_K = 12


def approx_code_doc_counts(icd: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``dx_code``, ``est_docs``: estimated distinct documents per canonical code.

    A sketch of few documents still lists them, so small counts come out exact."""
    coded = icd.select(canonical_code("dx_code").alias("dx_code"), "doc_id").where(
        F.col("dx_code").isNotNull())
    return coded.groupBy("dx_code").agg(F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", lg_k)), F.lit(0)).cast("double").alias("est_docs"))


def heavy_codes(icd: DataFrame, share: float = 0.01) -> DataFrame:
    """Canonical codes holding at least ``share`` of coded rows, with their row counts.

    Counting per code is combined inside each task before the shuffle, so the shuffle carries
    one partial count per code per task whatever the skew; the counts are therefore exact.
    """
    coded = icd.select(canonical_code("dx_code").alias("dx_code")).where(
        F.col("dx_code").isNotNull())
    counts = cached(coded.groupBy("dx_code").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "dx_code", F.col("n").cast("double").alias("est_rows"))


def rows_per_document_quantiles(master: DataFrame, icd: DataFrame,
                                qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``q``, ``value``: approximate quantiles of diagnosis rows per root document (0 if none)."""
    per_doc = icd.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    docs = master.select("doc_id").join(per_doc, "doc_id", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    est = docs.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("pos", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("pos") + 1).alias("q"),
        F.col("value").cast("long"))
