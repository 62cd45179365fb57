"""Differences between two deliveries of the code table, and the documents they concern."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.codes import canonical_code
from lethe.functions.timefmt import date_literal
from lethe.operators.cache import cached
from lethe.operators.codes import CODE_COLUMNS, valid_codes
from lethe.operators.joins import flag, key_set, semi


_SPOKEN = ("short_desc", "long_desc", "poa_exempt", "cc_type")


def speaking_rows(codes: DataFrame) -> DataFrame:
    """Per canonical code with a valid row: the descriptions and flags of the row that speaks for it.

    Of several valid rows it is the one with the latest start date, then the one with the smallest
    short and long description and flags, nulls last.
    """
    order = [F.col("start_date").isNull().alias("undated"), (-F.unix_date("start_date")).alias("age")]
    for name in _SPOKEN:
        order += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    rows = valid_codes(codes).withColumn("__code", canonical_code("diagnosis_code")).where("__code is not null")
    first = rows.groupBy(F.col("__code").alias("diagnosis_code")).agg(F.min(F.struct(*order)).alias("__row"))
    return first.select("diagnosis_code", *(F.col(f"__row.{name}").alias(name) for name in _SPOKEN))


def spoken_descriptions(codes: DataFrame, prefix: str) -> DataFrame:
    """``(diagnosis_code, <prefix>_short_desc, <prefix>_long_desc)`` per canonical code with a valid row."""
    return speaking_rows(codes).select("diagnosis_code", F.col("short_desc").alias(f"{prefix}_short_desc"),
                                       F.col("long_desc").alias(f"{prefix}_long_desc"), F.lit(True).alias(f"__{prefix}"))


def code_table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Canonical codes that only one version holds as valid, or that both describe differently."""
    both = spoken_descriptions(old, "old").join(spoken_descriptions(new, "new"), "diagnosis_code", "full")
    same = (F.col("old_short_desc").eqNullSafe(F.col("new_short_desc"))
            & F.col("old_long_desc").eqNullSafe(F.col("new_long_desc")))
    change = F.when(F.col("__old").isNull(), "added").when(F.col("__new").isNull(), "terminated").when(~same, "description_changed")
    return both.select("diagnosis_code", change.alias("change"), "old_short_desc", "new_short_desc", "old_long_desc",
                       "new_long_desc").where("change is not null")


def apply_code_delivery(codes: DataFrame, delivery: DataFrame, release_date: date | str) -> DataFrame:
    """``codes`` brought up to a full ``delivery``, with replaced versions closed and kept as history.

    Valid rows of a code that the delivery lacks or rewords end on ``release_date``; one row per
    new or reworded code starts then. All other rows stay as they are, repeated ones too, and
    applying the same delivery again changes nothing.
    """
    day = date_literal(release_date)
    changes = cached(code_table_diff(codes, delivery).select(F.col("diagnosis_code").alias("__code"), "change"))
    closed, opened = (key_set(changes.where(F.col("change") != other), "__code", distinct=False) for other in ("added", "terminated"))
    rows = flag(codes.withColumn("__code", canonical_code("diagnosis_code")), closed, "__code", "__closed")
    ends = F.col("__closed") & F.col("termination_date").isNull() & (F.col("invalid") == 0)
    kept = rows.withColumn("termination_date", F.when(ends, day).otherwise(F.col("termination_date")))
    added = semi(speaking_rows(delivery), opened, "diagnosis_code").select(
        "*", day.alias("start_date"), F.lit(None).cast("date").alias("termination_date"), F.lit(0).alias("invalid"))
    return kept.select(*CODE_COLUMNS).unionByName(added)


def release_impact(master: DataFrame, icd: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Per document with coded rows whose code the new version changes: how many, by kind of change."""
    changes = key_set(code_table_diff(old, new).select(F.col("diagnosis_code").alias("__code"), "change"),
                      ["__code", "change"], distinct=False)
    coded = icd.select("doc_id", canonical_code("dx_code").alias("__code")).join(changes.side(), "__code")
    kinds = {"terminated_rows": "terminated", "added_rows": "added", "reworded_rows": "description_changed"}
    counts = coded.groupBy("doc_id").agg(*(F.count(F.when(F.col("change") == kind, 1)).alias(name) for name, kind in kinds.items()))
    return master.select("doc_id", "set_name").join(counts, "doc_id").select("doc_id", "set_name", *kinds)
