"""Id ranges: counting, merging and first-claim resolution without range joins.

A range join (``lo <= id <= hi``) between many ids and many ranges would either broadcast the
ranges or pair every id with every range. Instead, ids and range ends are merged into one
ordered stream and scanned with running totals (``prefix_scan``), and ranges are cut into
elementary segments between consecutive range ends, so everything else is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lethe.operators.cache import written
from lethe.operators.joins import flag, key_set
from lethe.operators.ordered import prefix_scan, rank_ascending

_MIN = -(2 ** 63)
BLOCK_BITS = 12  # ids in a block, as a power of two


def _placed(points: DataFrame, ranges: DataFrame, key: str, lo: str, hi: str) -> DataFrame:
    """``(key, __pos)`` of the non-null points: the id itself if a range ends in its block of ids,
    else the block's first id, as all ids of the block then lie in the same ranges."""
    def block(id_column: str) -> F.Column:
        return F.shiftright(id_column, BLOCK_BITS)

    limits = ranges.select(F.explode(F.array(F.col(lo).cast("long"), F.col(hi).cast("long"))).alias("__end"))
    near = key_set(limits.select(block("__end").alias("__block")), "__block")
    ids = points.select(F.col(key).cast("long").alias(key)).where(F.col(key).isNotNull())
    ids = flag(ids.withColumn("__block", block(key)), near, "__block", "__near")
    return ids.select(key, F.when(F.col("__near"), F.col(key)).otherwise(F.shiftleft("__block", BLOCK_BITS)).alias("__pos"))


def count_in_ranges(points: DataFrame, ranges: DataFrame, key: str = "doc_id",
                    rid: str = "request_id", lo: str = "min_doc_id",
                    hi: str = "max_doc_id") -> DataFrame:
    """For each range with ``lo <= hi``: how many points lie in it (``rid``, ``n``).

    The running count of points just before ``lo`` is subtracted from the running count at
    ``hi``; ranges are never joined to points. Only points near a range end are put in order one
    by one: a block of ids in which no range ends counts as one point.
    """
    good = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    pts = _placed(points, good, key, lo, hi).groupBy("__pos").agg(F.count(F.lit(1)).alias("__w"))
    pts = pts.select("__pos", F.lit(1).alias("__kind"), "__w",
                     F.lit(None).cast(ranges.schema[rid].dataType).alias("__rid"), F.lit(0).cast("long").alias("__sign"))
    starts = good.select(F.col(lo).cast("long").alias("__pos"), F.lit(0).alias("__kind"),
                         F.lit(0).cast("long").alias("__w"), F.col(rid).alias("__rid"),
                         F.lit(-1).cast("long").alias("__sign"))
    ends = good.select(F.col(hi).cast("long").alias("__pos"), F.lit(2).alias("__kind"),
                       F.lit(0).cast("long").alias("__w"), F.col(rid).alias("__rid"),
                       F.lit(1).cast("long").alias("__sign"))
    stream = pts.unionByName(starts).unionByName(ends)
    scanned = prefix_scan(stream, ["__pos", "__kind"], "__w", "__run", "sum")
    marks = scanned.where(F.col("__sign") != 0)
    return marks.groupBy(F.col("__rid").alias(rid)).agg(
        F.sum(F.col("__sign") * F.col("__run")).cast("long").alias("n"))


def merge_ranges(ranges: DataFrame, lo: str = "min_doc_id", hi: str = "max_doc_id") -> DataFrame:
    """Merge overlapping or touching inclusive ranges: ``lo``, ``hi``, ``requests`` per interval.

    A range starts a new interval when its start lies beyond every earlier end plus one; the
    interval number is the running count of such starts.
    """
    good = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    r = good.select(F.col(lo).cast("long").alias("__lo"), F.col(hi).cast("long").alias("__hi"))
    reach = prefix_scan(r, ["__lo", "__hi"], "__hi", "__before", "max", inclusive=False)
    starts = reach.withColumn(
        "__start", ((F.col("__before") == F.lit(_MIN))
                    | F.coalesce(F.col("__lo") > F.try_add("__before", F.lit(1)), F.lit(False))).cast("long"))
    numbered = prefix_scan(starts, ["__lo", "__hi"], "__start", "__island", "sum")
    return numbered.groupBy("__island").agg(
        F.min("__lo").alias("lo"), F.max("__hi").alias("hi"),
        F.count(F.lit(1)).cast("long").alias("requests")).drop("__island")


_NODE = StructType([StructField("l", IntegerType()), StructField("j", LongType())])


def dyadic_nodes(a: F.Column, b: F.Column, levels: int) -> F.Column:
    """Canonical dyadic blocks ``(level, index)`` exactly covering segment indices ``[a, b]``.

    Bottom-up segment-tree decomposition, at most two blocks per level, computed with Spark's
    ``aggregate`` over the level numbers so it stays a JVM expression.
    """
    init = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"),
                    F.lit(True).alias("live"),
                    F.array().cast(ArrayType(_NODE)).alias("out"))

    def step(acc, level):
        live = acc["live"] & (acc["a"] <= acc["b"])
        take_a = live & ((acc["a"] % 2) == 1)
        a1 = F.when(take_a, acc["a"] + 1).otherwise(acc["a"])
        take_b = live & (a1 <= acc["b"]) & ((acc["b"] % 2) == 0)
        b1 = F.when(take_b, acc["b"] - 1).otherwise(acc["b"])
        out = F.concat(
            acc["out"],
            F.when(take_a, F.array(F.struct(level.cast("int").alias("l"), acc["a"].alias("j"))))
             .otherwise(F.array().cast(ArrayType(_NODE))),
            F.when(take_b, F.array(F.struct(level.cast("int").alias("l"), acc["b"].alias("j"))))
             .otherwise(F.array().cast(ArrayType(_NODE))))
        return F.struct(F.shiftright(a1, 1).alias("a"), F.shiftright(b1, 1).alias("b"),
                        live.alias("live"), out.alias("out"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(levels)), init, step, lambda acc: acc["out"])


def first_cover(points: DataFrame, ranges: DataFrame, key: str = "doc_id",
                rid: str = "request_id", prio: str = "prio", lo: str = "min_doc_id",
                hi: str = "max_doc_id") -> DataFrame:
    """For each point inside at least one range: the covering range with the smallest ``prio``.

    Range ends cut the id line into elementary segments (at most two per range). Each range
    covers a run of segments, decomposed into dyadic blocks; each segment's first claimant is
    the minimum over its block ancestors; each point finds its segment through a running
    maximum over the merged stream of segment starts and points. Points in a block of ids where no
    range ends find it together. Returns ``key``, ``rid``.
    """
    good = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    # Ranges and ranked bounds are read many times below, so they are written rather than cached.
    r = written(good.select(F.col(rid), F.col(prio).cast("long").alias("__p"),
                            F.col(lo).cast("long").alias("__lo"), F.col(hi).cast("long").alias("__hi")))
    # A start lies just before its id (side 0), an end just after it (side 2), and the ids
    # themselves between the two: so no bound is moved, and the largest id can be one.
    bounds = r.select(F.col("__lo").alias("__b"), F.lit(0).alias("__side")).unionByName(
        r.select(F.col("__hi").alias("__b"), F.lit(2).alias("__side"))).distinct()
    ranked = written(rank_ascending(bounds, ["__b", "__side"], "__rank").select(
        "__b", "__side", (F.col("__rank") - 1).alias("__idx")))
    n_bounds = ranked.count()
    if n_bounds == 0:
        return points.select(F.col(key), F.lit(None).cast(ranges.schema[rid].dataType).alias(rid)
                             ).where(F.lit(False))
    levels = max(1, int(n_bounds).bit_length())
    starts = ranked.where("__side = 0").select(F.col("__b").alias("__lo"), F.col("__idx").alias("__a"))
    ends = ranked.where("__side = 2").select(F.col("__b").alias("__hi"), (F.col("__idx") - 1).alias("__z"))
    spans = r.join(starts, "__lo").join(ends, "__hi")
    nodes = spans.select("__p", F.explode(dyadic_nodes(F.col("__a"), F.col("__z"), levels))
                         .alias("__n")).select(F.col("__n.l").alias("__l"),
                                               F.col("__n.j").alias("__j"), "__p")
    node_min = nodes.groupBy("__l", "__j").agg(F.min("__p").alias("__p"))
    segs = ranked.where(F.col("__idx") < n_bounds - 1).select(F.col("__idx").alias("__s"))
    anc = segs.select("__s", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("__l")).select(
        "__s", F.col("__l").cast("int").alias("__l"),
        F.expr("shiftright(__s, CAST(__l AS INT))").alias("__j"))
    # Merged: Spark takes the segments' ancestors for no more than the segments and would broadcast them.
    seg_first = anc.hint("merge").join(node_min, ["__l", "__j"]).groupBy("__s").agg(F.min("__p").alias("__p"))
    placed = _placed(points, r, key, "__lo", "__hi")
    stream = ranked.select(F.col("__b").alias("__pos"), F.col("__side").alias("__kind"),
                           F.col("__idx").alias("__v")).unionByName(
        placed.select("__pos").distinct().select("__pos", F.lit(1).alias("__kind"), F.lit(_MIN).cast("long").alias("__v")))
    located = prefix_scan(stream, ["__pos", "__kind"], "__v", "__s", "max").where(
        (F.col("__kind") == 1) & (F.col("__s") >= 0))
    claimed = located.join(seg_first, "__s").join(r.select(rid, "__p"), "__p")
    claimed = key_set(claimed.select("__pos", rid), ["__pos", rid], distinct=False)
    return placed.join(claimed.side(), "__pos").select(key, rid)
