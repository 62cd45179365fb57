"""Group memberships as a graph: which documents are connected to a set of documents.

Each membership row with both a document and a group head links the two ids, in both
directions. A breadth-first search expands the frontier one hop per round with a join against
the edge list; the visited set is checkpointed to the session's checkpoint folder every
round, so long chains neither grow the plan without bound nor depend on lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.cache import cached
from lethe.operators.joins import anti, key_set, semi
from lethe.session import work_dir


def membership_edges(members: DataFrame, doc_col: str = "doc_id",
                     group_col: str = "gsp_group_id") -> DataFrame:
    """Undirected edges ``(src, dst)`` between documents and their group heads; self-loops and
    repeats removed."""
    pairs = members.select(F.col(doc_col).alias("src"), F.col(group_col).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def group_closure(members: DataFrame, start: DataFrame, key: str = "doc_id",
                  doc_col: str = "doc_id", group_col: str = "gsp_group_id",
                  max_rounds: int | None = None) -> DataFrame:
    """Every id reachable from ``start`` through memberships, with the fewest hops (``hops``).

    ``start`` ids have hops 0. Rounds continue until no new id is found (or ``max_rounds``).
    """
    work_dir(members.sparkSession)
    edges = cached(membership_edges(members, doc_col, group_col))
    frontier = key_set(start.select(F.col(key).alias("id")), "id")
    visited = frontier.df.select("id", F.lit(0).alias("hops"))
    hop = 0
    while not frontier.empty and (max_rounds is None or hop < max_rounds):
        hop += 1
        reached = semi(edges, frontier, [("src", "id")]).select(F.col("dst").alias("id"))
        seen = key_set(visited.select("id"), "id", distinct=False)
        fresh = anti(reached.distinct(), seen, "id")
        frontier = key_set(fresh, "id", distinct=False)
        # Each round reads the previous visited set twice, so the plan would double per round;
        # a checkpoint in the shared checkpoint folder cuts it back to a file scan.
        visited = visited.unionByName(
            frontier.df.select("id", F.lit(hop).alias("hops"))).checkpoint(eager=True)
    return visited.select(F.col("id").alias(key), F.col("hops").cast("int"))
