"""What a DataFrame reads, from its plan: no file is listed or opened for it."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Taken as the size of one partition of checkpointed or parallelised rows, whose size is unknown.
PARTITION_BYTES = 16 << 20


def _leaves(plan) -> list:
    """Leaves of a logical plan, with those of cached plans in place of the caches."""
    found, leaves = [], plan.collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        cached = leaf.getClass().getSimpleName() == "InMemoryRelation"
        found += _leaves(leaf.cacheBuilder().logicalPlan()) if cached else [leaf]
    return found


def _file_relation(leaf):
    """The files behind a leaf, or None."""
    if leaf.getClass().getSimpleName() == "LogicalRelation":
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            return relation
    return None


def input_bytes(df: DataFrame) -> int:
    """Roughly how many bytes ``df`` reads.

    Unlike the plan's own estimate, this does not multiply sizes at every join."""
    total = 0
    for leaf in _leaves(df._jdf.queryExecution().optimizedPlan()):
        if relation := _file_relation(leaf):
            total += int(relation.sizeInBytes())
        elif leaf.getClass().getSimpleName() == "LogicalRDD":
            total += leaf.rdd().getNumPartitions() * PARTITION_BYTES
    return total


def input_folders(df: DataFrame) -> list[str]:
    """The files or folders that ``df`` was read from, as they were named."""
    found = []
    for leaf in _leaves(df._jdf.queryExecution().optimizedPlan()):
        if relation := _file_relation(leaf):
            paths = relation.location().rootPaths()
            found += [paths.apply(i).toString() for i in range(paths.size())]
    return found
