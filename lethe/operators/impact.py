"""What each of many id ranges would delete, for all ranges at once and none paired with rows.

A row goes if any of its documents lies in the range. Rows are therefore points: a row whose
documents are d1 < d2 < ... counts once at each of them, and is taken back once for every two
neighbours that are both in the range. The first part is a difference of running totals. The
second asks how many intervals (d1, d2) lie inside a range: a count of points in two dimensions,
answered from running totals within dyadic blocks of range starts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.operators.cache import cached
from lethe.operators.frames import union_all
from lethe.operators.intervals import dyadic_nodes
from lethe.operators.joins import key_set, semi
from lethe.operators.ordered import prefix_scan, rank_ascending

_MIN = -(2 ** 63)


def _marked_totals(points: DataFrame, marks: DataFrame, place: list[str]) -> DataFrame:
    """``(lo, hi, table_name, n)``: running totals of ``weight`` over the points in the order ``place``,
    summed over the marks of each range with their ``sign``."""
    stream = points.select(*place, "weight", F.lit(None).cast("long").alias("lo"),
                           F.lit(None).cast("long").alias("hi"), F.lit(0).alias("sign")).unionByName(
        marks.select(*place, F.lit(0).cast("long").alias("weight"), "lo", "hi", "sign"))
    scanned = prefix_scan(stream, place, "weight", "run")
    return scanned.where("sign <> 0").groupBy("lo", "hi", "table_name").agg(F.sum(F.col("sign") * F.col("run")).alias("n"))


def _marks(ranges: DataFrame, tables: list[str], start, end) -> DataFrame:
    """A mark before and one after what a range covers, for every table."""
    named = ranges.withColumn("table_name", F.explode(F.array(*map(F.lit, tables))))
    both = named.withColumn("mark", F.explode(F.array(
        F.struct(start.alias("pos"), F.lit(0).alias("side"), F.lit(-1).alias("sign")),
        F.struct(end.alias("pos"), F.lit(2).alias("side"), F.lit(1).alias("sign")))))
    return both.select("*", "mark.*").drop("mark")


def weights_in_ranges(points: DataFrame, ranges: DataFrame, tables: list[str]) -> DataFrame:
    """``(lo, hi, table_name, n)``: weight of the points ``(table_name, doc_id, weight)`` in each range."""
    placed = points.select("table_name", F.col("doc_id").alias("pos"), F.lit(1).alias("side"), "weight")
    return _marked_totals(placed, _marks(ranges, tables, F.col("lo"), F.col("hi")), ["table_name", "pos", "side"])


def weights_inside_ranges(intervals: DataFrame, ranges: DataFrame, tables: list[str]) -> DataFrame:
    """``(lo, hi, table_name, n)``: weight of the intervals ``(table_name, first, doc_id, weight)``
    that lie wholly in each range."""
    starts = cached(rank_ascending(ranges.select("lo").distinct(), ["lo"], "start"))
    last = starts.count()
    levels = max(1, last.bit_length())
    # How many range starts lie at or before an interval's first end.
    stream = starts.select(F.col("lo").alias("pos"), F.lit(0).alias("side"), "start", F.lit(None).cast("string").alias("table_name"),
                           F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("weight")).unionByName(
        intervals.select(F.col("first").alias("pos"), F.lit(1).alias("side"), F.lit(0).cast("long").alias("start"),
                         "table_name", "doc_id", "weight"))
    ranked = prefix_scan(stream, ["pos", "side"], "start", "reached", "max").where("side = 1 and reached > 0")
    ranked = ranked.groupBy("table_name", "reached", "doc_id").agg(F.sum("weight").alias("weight"))
    blocks = ranked.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    blocks = blocks.select("table_name", "level", F.expr("shiftright(reached, level)").alias("block"),
                           F.col("doc_id").alias("pos"), F.lit(1).alias("side"), "weight")
    asked = ranges.join(starts, "lo").select("lo", "hi", F.explode(
        dyadic_nodes(F.col("start"), F.lit(last), levels)).alias("node")).select(
        "lo", "hi", F.col("node.l").alias("level"), F.col("node.j").alias("block"))
    marks = _marks(asked, tables, F.lit(_MIN), F.col("hi"))
    return _marked_totals(blocks, marks, ["table_name", "level", "block", "pos", "side"])


def purge_points(tables: Mapping[str, DataFrame], lo: int, hi: int) -> tuple[DataFrame, DataFrame]:
    """The rows that a purge of documents from ``lo`` to ``hi`` can reach, as points and intervals.

    The delete rules of the document schema: root, procedure, diagnosis and audit rows by their
    document, links by the documents of their procedure row, memberships and their history by
    document and group head. Only documents that the root table holds count.
    """
    def near(name: str, column: str = "doc_id") -> DataFrame:
        return tables[name].where(F.col(column).between(lo, hi))

    def counted(df: DataFrame, key: str, out: str = "weight") -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))

    root = key_set(near("doc_master").select("doc_id"), "doc_id")
    single = union_all([counted(near(name), "doc_id").select(F.lit(name).alias("table_name"), "doc_id", "weight")
                        for name in ("doc_master", "doc_cpt", "doc_icd10", "audit_result")])
    procedures = near("doc_cpt").select(F.col("cpt_row_id").alias("item"), "doc_id")
    members = near("doc_gsp").select(F.col("gsp_id").alias("item"), "doc_id").unionByName(
        near("doc_gsp", "gsp_group_id").select(F.col("gsp_id").alias("item"), F.col("gsp_group_id").alias("doc_id")))
    shared = []
    for name, items, key in (("doc_code_map", procedures, "cpt_row_id"), ("doc_gsp", members, "gsp_id"),
                             ("gsp_history", members, "gsp_id")):
        documents = semi(items.distinct(), root, "doc_id")
        shared.append(documents.join(counted(tables[name], key), F.col("item") == F.col(key)).select(
            F.lit(name).alias("table_name"), "item", "doc_id", "weight"))
    before = F.lag("doc_id").over(Window.partitionBy("table_name", "item").orderBy("doc_id"))
    shared = cached(union_all(shared).withColumn("first", before))
    points = semi(single, root, "doc_id").unionByName(shared.select("table_name", "doc_id", "weight"))
    return (points.groupBy("table_name", "doc_id").agg(F.sum("weight").alias("weight")),
            shared.where("first is not null").select("table_name", "first", "doc_id", "weight"))


def range_impact(tables: Mapping[str, DataFrame], ranges: DataFrame) -> DataFrame:
    """``(lo, hi, table_name, n)``: rows that a purge of each range ``(lo, hi)`` would delete from the
    document tables, each range taken alone. Ranges that delete nothing from a table may be missing."""
    names = ["doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp", "gsp_history", "audit_result"]
    ranges = cached(ranges.where("lo <= hi").select("lo", "hi").distinct())
    lo, hi = ranges.agg(F.min("lo"), F.max("hi")).first()
    if lo is None:
        return ranges.select("lo", "hi", F.lit("").alias("table_name"), F.lit(0).cast("long").alias("n")).limit(0)
    points, intervals = purge_points(tables, lo, hi)
    twice = weights_inside_ranges(intervals, ranges, names[3:6]).withColumn("n", -F.col("n"))
    return weights_in_ranges(points, ranges, names).unionByName(twice).groupBy("lo", "hi", "table_name").agg(F.sum("n").alias("n"))
