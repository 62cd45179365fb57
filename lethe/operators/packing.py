"""Batches bounded by weight: greedy packing of ids in ascending order, computed in parallel.

Greedy packing adds each next id to the current batch while the batch weight stays within the
budget, and otherwise starts a new batch. Done row by row this is a single sequential pass. It
is computed here without that pass:

1. running weight totals ``S`` over the ids in order (an ordered scan);
2. for every position ``i``, ``next(i)``: where a batch starting at ``i`` would end, found by
   scanning the merged stream of totals and thresholds ``S(i-1) + budget`` (no join on ranges);
3. the batch starts are the positions reached from the first position by following ``next``,
   found by pointer doubling: ``log2(n)`` rounds of equi-joins, each doubling the path known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.ordered import prefix_scan, rank_ascending
from lethe.session import work_dir


def greedy_batches(weighted: DataFrame, budget: int, key: str = "doc_id",
                   weight: str = "weight") -> DataFrame:
    """``key``, ``batch_no``: greedy batches of at most ``budget`` weight (heavier ids alone)."""
    spark = weighted.sparkSession
    work_dir(spark)
    ranked = rank_ascending(weighted.select(key, F.col(weight).cast("long").alias("__w")),
                            [key], "__i")
    # Checkpointed rather than cached: every later query of the job embeds this table's plan,
    # and a file scan keeps those plans (and what the session retains of them) small.
    totals = prefix_scan(ranked, ["__i"], "__w", "__s", "sum").checkpoint(eager=True)
    n = totals.count()
    if n == 0:
        return weighted.select(key, F.lit(0).alias("batch_no")).where(F.lit(False))
    # Thresholds: a batch starting at i ends before the first j with S(j) > S(i-1) + budget.
    queries = totals.select((F.col("__s") - F.col("__w") + F.lit(budget)).alias("__v"),
                            F.lit(0).alias("__kind"), F.col("__i").alias("__q"),
                            F.lit(-(2 ** 63)).cast("long").alias("__negj"))
    points = totals.select(F.col("__s").alias("__v"), F.lit(1).alias("__kind"),
                           F.lit(None).cast("long").alias("__q"),
                           (-F.col("__i")).alias("__negj"))
    # Descending by value (queries before equal totals), running max of -j = running min of j.
    stream = queries.unionByName(points).withColumn("__nv", -F.col("__v"))
    scanned = prefix_scan(stream, ["__nv", "__kind"], "__negj", "__m", "max")
    nxt = scanned.where(F.col("__kind") == 0).select(
        F.col("__q").alias("i"),
        F.greatest(F.col("__q") + 1,
                   F.when(F.col("__m") == F.lit(-(2 ** 63)), F.lit(n + 1)).otherwise(-F.col("__m")))
        .alias("j"))
    nxt = nxt.checkpoint(eager=True)
    # Pointer doubling: path holds next^m(1) for m < 2^k; jump holds next^(2^k).
    jump = nxt
    path = spark.createDataFrame([(1,)], "i long")
    k = 0
    while (1 << k) < n + 1:
        reached = path.join(jump, "i").select(F.col("j").alias("i")).where(F.col("i") <= n)
        # Both tables feed themselves, so each round is checkpointed to keep plans flat.
        path = path.unionByName(reached).distinct().checkpoint(eager=True)
        doubled = jump.alias("a").join(jump.alias("b"), F.col("a.j") == F.col("b.i"), "left")
        jump = doubled.select(F.col("a.i").alias("i"),
                              F.coalesce(F.col("b.j"), F.lit(n + 1)).alias("j")
                              ).checkpoint(eager=True)
        k += 1
    starts = path.select("i", F.lit(1).cast("long").alias("__start"))
    marked = totals.join(starts, totals["__i"] == starts["i"], "left").select(
        key, "__i", F.coalesce(F.col("__start"), F.lit(0)).cast("long").alias("__start"))
    numbered = prefix_scan(marked, ["__i"], "__start", "__b", "sum")
    return numbered.select(key, (F.col("__b") - 1).cast("int").alias("batch_no"))
