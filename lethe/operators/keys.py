"""Key sets of a purge run: which documents, in which batches, and what is left to do.

The key set ``K`` holds the root-table ids inside an inclusive range. It always comes from the
root table, so a child row whose id is in range but has no root row is never purged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.timefmt import console_datetime_text, ts_literal
from lethe.operators.joins import KeySet, key_set, semi
from lethe.operators.ordered import prefix_scan, rank_ascending


def _valid_bounds(lo, hi) -> bool:
    return lo is not None and hi is not None and lo <= hi


def select_key_range(root: DataFrame, lo: int | None, hi: int | None,
                     key: str = "doc_id") -> DataFrame:
    """Ids of root rows with ``lo <= id <= hi``; null or reversed bounds give no ids.

    The range filter is pushed into the Parquet scan, and only the key column is read.
    """
    if not _valid_bounds(lo, hi):
        return root.select(key).where(F.lit(False))
    return root.select(key).where(F.col(key).between(F.lit(lo), F.lit(hi)))


def range_keys(root: DataFrame, lo: int | None, hi: int | None, key: str = "doc_id") -> KeySet:
    """``select_key_range`` materialised as a counted, persisted key set with its bounds."""
    ks = key_set(select_key_range(root, lo, hi, key), key)
    if _valid_bounds(lo, hi):
        ks.lo, ks.hi = lo, hi
    return ks


def count_keys(keys: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """One row: the bounds as text, how many documents are to be deleted, and the message."""
    lo_text = F.lit(None if lo is None else str(int(lo))).cast("string")
    hi_text = F.lit(None if hi is None else str(int(hi))).cast("string")
    total = keys.agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        lo_text.alias("min_text"), hi_text.alias("max_text"), F.col("total").cast("long"),
        F.concat(F.lit("Total number of documents in range ("), lo_text, F.lit(" - "), hi_text,
                 F.lit(") to delete:   "), F.col("total").cast("string"), F.lit(" ")
                 ).alias("message"))


def check_batch_size(size) -> int:
    if size is None or int(size) < 1:
        raise ValueError(f"batch size must be at least 1, got {size}")
    return int(size)


def assign_batches(keys: DataFrame, size: int = 100, key: str = "doc_id") -> DataFrame:
    """Split unique keys, ascending, into consecutive batches of ``size`` numbered from 0.

    Batches follow rank, not id value, so gaps in the ids do not shrink them; only the last
    batch may be short.
    """
    size = check_batch_size(size)
    ranked = rank_ascending(keys.select(key), [key], "__rank")
    return ranked.select(key, F.floor((F.col("__rank") - 1) / size).cast("int").alias("batch_no"))


def batch_bounds(batched: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per batch: how many keys it holds and its lowest and highest key."""
    return batched.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("doc_count"), F.min(key).alias("min_doc_id"),
        F.max(key).alias("max_doc_id"))


def purge_progress(bounds: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Per batch, documents cleaned so far against the total, with the console message."""
    running = prefix_scan(bounds.select("batch_no", F.col("doc_count").cast("long")),
                          ["batch_no"], "doc_count", "done")
    total = bounds.agg(F.sum("doc_count").cast("long")).first()[0] or 0
    started = console_datetime_text(ts_literal(run_ts))
    return running.select(
        "batch_no", "done", F.lit(total).cast("long").alias("total"),
        F.concat(F.lit("CLEANED "), F.col("done").cast("string"), F.lit(" out of "),
                 F.col("total").cast("string"), F.lit(" document(s) StartTime= "), started
                 ).alias("message"))


def next_batch(keys: DataFrame, n: int = 100, key: str = "doc_id") -> DataFrame:
    """The ``n`` smallest pending keys (a distributed top-n, not a full sort)."""
    return keys.select(key).orderBy(key).limit(int(n))


def covered_by_ranges(points: DataFrame, ranges: DataFrame, key: str = "doc_id",
                      lo: str = "min_doc_id", hi: str = "max_doc_id",
                      out: str = "covered") -> DataFrame:
    """Flag each point id that lies in at least one inclusive ``[lo, hi]`` range.

    A point ``d`` is covered exactly when the largest ``hi`` among ranges starting at or before
    ``d`` reaches ``d``; that running maximum is computed over the merged, ordered stream of
    range starts and points, so no range is joined to every point.
    """
    starts = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    events = starts.select(F.col(lo).cast("long").alias("__pos"), F.lit(0).alias("__kind"),
                           F.col(hi).cast("long").alias("__reach"),
                           F.lit(None).cast("long").alias(key))
    pts = points.select(F.col(key).cast("long").alias("__pos"), F.lit(1).alias("__kind"),
                        F.lit(-(2 ** 63)).cast("long").alias("__reach"), F.col(key))
    scanned = prefix_scan(events.unionByName(pts), ["__pos", "__kind"], "__reach", "__max", "max")
    return (scanned.where(F.col("__kind") == 1)
            .select(F.col(key), (F.col("__max") >= F.col("__pos")).alias(out)))


def remaining_keys(keys: DataFrame, attempts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keys not covered by any successful earlier batch (no error, and an end time)."""
    done = attempts.where(F.col("error_message").isNull() & F.col("ended_at").isNotNull())
    flagged = covered_by_ranges(keys.select(key), done, key)
    return flagged.where(~F.col("covered")).select(key)


def expand_group_keys(members: DataFrame, keys: KeySet, member_key: str = "gsp_id",
                      doc_col: str = "doc_id", group_col: str = "gsp_group_id") -> DataFrame:
    """Distinct membership ids whose document or whose group head is in ``keys``; one hop.

    Written as two equi-joins and a union rather than one join on an OR condition, which Spark
    could only run as a nested loop.
    """
    by_doc = semi(members.select(member_key, doc_col), keys, [(doc_col, keys.columns[0])])
    by_group = semi(members.select(member_key, group_col), keys, [(group_col, keys.columns[0])])
    return by_doc.select(member_key).unionByName(by_group.select(member_key)).distinct()
