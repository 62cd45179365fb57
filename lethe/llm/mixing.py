"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a fixed random order. A document's virtual finish time is
the number of words its source has sent by then, over the source's target. Served in order of
finish time until the budget is spent, every source reaches its target at the same time. A
source whose target exceeds its size queues its documents again.

Running totals, per source and then over all documents, come from totals per slot of the
order, so neither a large source nor the whole corpus passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLOT = 4096


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
            repeats: int = 2) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in order (null last) weigh ``weights``, repeated, and share ``budget`` times all
    words. No target exceeds ``repeats`` times its source; the others share the excess by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    each = each.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.row_number().over(order) - 1, len(weights)) + 1).cast("int")))
    # Sources reach their limit in order of limit per weight. The share per weight is what the
    # full ones leave, over the weight of the rest, at the first source that stays under its limit.
    limit = F.col("source_size") * repeats
    ranked = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    rest = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * budget
    share = (total - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    each = each.withColumn("share", F.when(share * F.col("weight") <= limit, share))
    level = F.max("share").over(Window.partitionBy())
    return each.select("source", "source_size", F.least(
        limit.cast("double"), F.coalesce(level * F.col("weight"), limit.cast("double"))).alias("target"))


def _running(rows: DataFrame, group: list[str], slot: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add the running total of ``value`` within ``group``, in order of ``slot`` and ``order``."""
    earlier = Window.partitionBy(*group).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy(*group, slot).agg(F.sum(value).alias("__sum")).withColumn(
        "__before", F.coalesce(F.sum("__sum").over(earlier), F.lit(0))).drop("__sum")
    names = [*group, slot]
    slots = slots.select(*(F.col(c).alias(f"__{c}") for c in names), "__before")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in names]
    within = Window.partitionBy(*names).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(out, F.sum(value).over(within)).join(slots, same).withColumn(
        out, F.col(out) + F.col("__before")).drop("__before", *(f"__{c}" for c in names))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, repeats: int = 2,
        seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(key, size, source_size, target, taken)`` for every document.

    ``taken`` is the number of words the mix takes of it: its size times how often it is used,
    0 to ``repeats``. Documents without words are never taken. The result depends on the keys,
    sources and word counts only, so reruns agree; each of several rows with one key counts alone.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    goal = targets(rows, weights, budget, repeats)
    count = max(1, rows.count() // ROWS_PER_SLOT)
    # The order within a source: a seeded hash of the key, cut into slots of equal width.
    rows = rows.withColumn("at", F.xxhash64(F.lit(seed), F.col("key").cast("string"), F.lit("order")))
    slot = F.floor((F.col("at") / F.lit(2.0 ** 64) + 0.5) * count).cast("long")
    sent = _running(rows.withColumn("slot", slot), ["source"], "slot", ["at", "key", "size", "row"], "size", "sent")
    sent = sent.join(goal.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    uses = sent.where("size > 0").withColumn("use", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    uses = uses.withColumn("finish", (F.col("sent") + F.col("use") * F.col("source_size")) / F.col("target"))
    # At time 1 every source has sent its target; later documents only fill what rounding leaves.
    uses = uses.select("row", "key", "size", "finish", "at", "use", F.floor(F.col("finish") * count).cast("long").alias("slot"))
    served = _running(uses, [], "slot", ["finish", "at", "key", "size", "row", "use"], "size", "served")
    total = rows.agg((F.sum("size") * budget).alias("budget")).first()[0] or 0
    taken = served.where(F.col("served") <= F.lit(float(total))).groupBy("row").agg(F.sum("size").alias("taken"))
    out = sent.join(taken, "row", "left")
    return out.select(F.col("key").alias(key), "size", "source_size", "target",
                      F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each as often as the mix uses it.

    Rows with one key are used alike, as often as the one that the mix uses most.
    """
    plan = mix(docs, key=key, **options).where("taken > 0").groupBy(F.col(key).alias("__key")).agg(
        F.max(F.expr("int(taken / size)")).alias("__uses"))
    return docs.join(plan, F.col(key).eqNullSafe(F.col("__key"))).withColumn(
        "__use", F.explode(F.sequence(F.lit(1), F.col("__uses")))).select(docs.columns)
