"""Near-duplicate join: documents whose word shingles have a high Jaccard similarity.

1. Each document becomes a set of hashed shingles, named by a digest of the set, so equal texts
   are one set from the start.
2. Shingles are dealt by hash range. Only shingles found in a second set can count for an
   overlap, and each comes back with the number of sets that hold it.
3. A set that shares too few shingles with all others together is out. Of the others, two
   similar sets must have a common shingle among the rarest few of each. Sets that have such a
   rare shingle in common meet in a group named by the smallest set holding it.
4. In each group a signature tree finds the linked sets. Groups are cut into blocks of bounded
   size; sets that a block could not tie to the group's first set are compared with all the
   other blocks too, so no link is lost and no pair is made for a group of alike texts.
5. The links of all groups are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.components import components
from lethe.llm.signature_tree import SetTree, connect
from lethe.llm.text import WordHashes, dealt, gathered, portions, shingle_set
from lethe.session import work_dir
from lethe.sources.plans import input_bytes

# Shingle hashes in one block of a group: bounds the memory of a tree.
BLOCK_HASHES = 2_000_000
TEXT_BYTES_PER_RANGE = 16 << 20


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def shingle_sizes(docs: DataFrame, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, set_id)``: the size and digest of each document's shingle set.

    A document without words has size 0 and a null ``set_id``.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets = (shingle_set(t.as_py(), size, known) for t in batch.column(1))
            rows = [(len(s), _set_id(s) if len(s) else None) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.int64())], ["key", "n_shingles", "set_id"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        measure, f"key {kind}, n_shingles long, set_id long").withColumnRenamed("key", key)


def _deal(docs: DataFrame, size: int, text: str, ranges: int) -> DataFrame:
    """Shingle hashes by range, packed: one row for each batch of documents and range."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, done = WordHashes(), set()
        for batch in portions(batches):
            sets, owners = [], []
            for value in batch.column(0):
                found = shingle_set(value.as_py(), size, known)
                if len(found) and (name := _set_id(found)) not in done:
                    done.add(name)
                    sets.append(found)
                    owners.append(name)
            if not sets:
                continue
            hashes = np.concatenate(sets)
            owner = np.repeat(np.array(owners, np.int64), [len(s) for s in sets])
            yield dealt(hashes, ranges, owners=owner)

    return docs.select(text).mapInArrow(pack, "part int, hashes binary, owners binary")


def _shared(table: pa.Table) -> pa.Table:
    """The shingles of one range that several sets hold: set, shingle, number of sets."""
    hashes, owners = gathered(table, owners=np.int64)
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)  # one set can come from several tasks
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    held = count[place]
    keep = held > 1
    return pa.table({"set_id": owners[keep], "shingle": hashes[keep], "held": held[keep]})


def _link(table: pa.Table, percent: int) -> pa.Table:
    """Connect the sets of one block; ``side`` tells two blocks apart, if there are two."""
    table = table.sort_by([("side", "ascending"), ("set_id", "ascending")])
    ids, sides = table["set_id"].to_numpy(), table["side"].to_numpy()
    sets = [np.asarray(x, np.int64).view(np.uint64) for x in table["shingles"].to_numpy()]
    sizes, first = table["n_shingles"].to_numpy(), int((sides == 0).sum())
    if first == len(ids):
        roots = connect(SetTree(sets, sizes), None, percent)
    elif first:
        roots = connect(SetTree(sets[:first], sizes[:first]), SetTree(sets[first:], sizes[first:]), percent)
    else:
        roots = np.arange(len(ids))
    return pa.table({"hub": table["hub"], "set_id": ids, "root": ids[roots]})


def similar_sets(docs: DataFrame, sizes: DataFrame, size: int = 5, percent: int = 80,
                 text: str = "text") -> DataFrame:
    """``(node, root)``: shingle sets linked to another one, with the smallest set they reach."""
    spark = docs.sparkSession
    work_dir(spark)
    read = input_bytes(docs)
    ranges = min(1 << 20, max(int(spark.conf.get("spark.sql.shuffle.partitions")), read // TEXT_BYTES_PER_RANGE))
    shared = _deal(docs, size, text, ranges).groupBy("part").applyInArrow(
        _shared, "set_id long, shingle long, held long")
    sets = sizes.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"))
    least = F.ceil(F.col("n_shingles") * percent / 100)
    # A similar set misses at most n - least shingles of this one. Those that no other set has
    # are missed by all, and come first in the order of rarity.
    rare = F.col("n_shingles") - least + 1 - (F.col("n_shingles") - F.size("by_rarity"))
    found = (shared.groupBy("set_id")
             .agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("by_rarity"))
             .join(sets, "set_id").where(F.size("by_rarity") >= least)
             .select("set_id", "n_shingles", F.slice("by_rarity.shingle", 1, rare.cast("int")).alias("rare"),
                     F.array_sort("by_rarity.shingle").alias("shingles")).checkpoint())

    keys = found.select("set_id", F.explode("rare").alias("shingle"))
    hubs = keys.groupBy("shingle").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    member = keys.join(hubs, "shingle").select("hub", "set_id").distinct()
    member = member.join(found.drop("rare"), "set_id").withColumn("side", F.lit(0)).checkpoint()

    blocks = member.groupBy("hub").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_HASHES).cast("int").alias("blocks"))
    # Only groups of several blocks are looked up, so that the rows of a large one need not meet.
    cut = blocks.where("blocks > 1").checkpoint()
    placed = member.join(cut, "hub", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    # The hub's own set takes part in every block of its group.
    everywhere = F.when(F.col("set_id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.withColumn("block", F.explode(F.coalesce(everywhere, F.array("block"))))

    def link(table: pa.Table) -> pa.Table:
        return _link(table, percent)

    columns = ["hub", "set_id", "n_shingles", "shingles", "side"]
    ties = placed.repartition("hub", "block").groupBy("hub", "block").applyInArrow(
        lambda table: link(table.select(columns)), "hub long, set_id long, root long").checkpoint()

    # Sets of a cut group that their own block did not tie to the hub.
    loose = (ties.join(cut, "hub").where("root <> hub").select("hub", "set_id", "blocks")
             .join(found.drop("rare"), "set_id"))
    slices = loose.groupBy("hub").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_HASHES).cast("int").alias("slices"))
    left = (loose.join(slices, "hub").withColumn("side", F.lit(0))
            .withColumn("slice", F.pmod(F.xxhash64("set_id"), "slices").cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    right = (placed.join(slices, "hub").withColumn("side", F.lit(1))
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
    across = left.select(*columns, "slice", "block").unionByName(right.select(*columns, "slice", "block"))
    more = across.repartition("hub", "slice", "block").groupBy("hub", "slice", "block").applyInArrow(
        lambda table: link(table.select(columns)), "hub long, set_id long, root long")
    return components(ties.unionByName(more).select("set_id", "root"), "set_id", "root")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest key reachable over links; two documents are linked when
    their shingle sets' Jaccard similarity is at least ``percent`` / 100. A null text, or one
    without words, has no shingles and is linked with nothing; a text of fewer than ``size``
    words is one shingle. Repeated rows give repeated results.
    """
    work_dir(docs.sparkSession)
    sizes = shingle_sizes(docs, size, key, text).checkpoint()
    linked = similar_sets(docs, sizes, size, percent, text)
    # Smallest key of each set, then of each component: both combine before the shuffle.
    first = sizes.where("set_id is not null").groupBy("set_id").agg(F.min(key).alias("first"))
    classes = first.join(linked, first.set_id == linked.node, "left").select(
        "set_id", "first", F.coalesce("root", "set_id").alias("root"))
    named = classes.join(classes.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return sizes.join(named.select("set_id", "component_id"), "set_id", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest key stays.

    Rows with one key stay or go together; rows without a key stay.
    """
    copies = near_duplicates(docs, size, percent, key).where(F.col("component_id") != F.col(key))
    return docs.join(copies.select(key), key, "left_anti").select(docs.columns)
