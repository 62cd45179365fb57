"""Regression document sets: how well engine and coders agree, and which cases repeat others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.codes import canonical_code


def coding_agreement(master: DataFrame, icd: DataFrame, engine: str = "NLP", coder: str = "CODER") -> DataFrame:
    """Per document set, the overlap of the codes from two sources, over documents coded by both.

    Rows first become one per document and code, with a flag for each source; only counts move on.
    """
    coded = icd.where(F.col("source").isin(engine, coder)).select(
        "doc_id", canonical_code("dx_code").alias("code"), (F.col("source") == engine).alias("a"), (F.col("source") == coder).alias("b"))
    codes = coded.where("code is not null").groupBy("doc_id", "code").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    docs = codes.groupBy("doc_id").agg(F.count_if("a").alias("nlp_codes"), F.count_if("b").alias("coder_codes"),
                                       F.count_if(F.col("a") & F.col("b")).alias("agreed")).where("nlp_codes > 0 and coder_codes > 0")
    sums = [F.sum(name).alias(name) for name in ("nlp_codes", "coder_codes", "agreed")]
    return master.select("doc_id", "set_name").join(docs, "doc_id").groupBy("set_name").agg(
        F.count(F.lit(1)).alias("docs"), *sums).select(
        "*", (F.col("agreed") / F.col("nlp_codes")).alias("precision"), (F.col("agreed") / F.col("coder_codes")).alias("recall"))


def redundant_cases(master: DataFrame, icd: DataFrame, cpt: DataFrame) -> DataFrame:
    """Documents whose diagnosis and procedure codes equal those of a smaller document id in their set.

    Documents are grouped by a digest of their codes that does not depend on the order and combines
    before the shuffle. Only where several share a digest are the codes themselves compared, each
    document's with those of the one that stays.
    """
    codes = icd.select("doc_id", F.concat(F.lit("d"), canonical_code("dx_code")).alias("code")).unionByName(
        cpt.select("doc_id", F.concat(F.lit("p"), F.col("cpt_code")).alias("code"))).where("code is not null").distinct()
    digests = codes.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("code")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit("second"), "code")).alias("y"))
    same = ["set_name", "n", "x", "y"]
    cases = master.where("set_name is not null").select("doc_id", "set_name").join(digests, "doc_id")
    groups = cases.groupBy(*same).agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last")).where("kept_doc_id < last")
    pairs = cases.join(groups, same).where("doc_id > kept_doc_id").select("doc_id", "set_name", "kept_doc_id")
    # Every code of a document is looked up among the codes of the one that stays.
    kept = codes.select(F.col("doc_id").alias("kept_doc_id"), "code", F.lit(True).alias("held"))
    differing = pairs.select("doc_id", "kept_doc_id").join(codes, "doc_id").join(kept, ["kept_doc_id", "code"], "left").where(
        "held is null").select("doc_id").distinct()
    return pairs.join(differing, "doc_id", "left_anti").select("doc_id", "set_name", "kept_doc_id")
