"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames with identical columns as a balanced tree.

    A left-deep chain of ``n`` unions is analysed again at every step, costing time quadratic
    in ``n`` before any job runs; pairing them keeps plan construction near-linear.
    """
    if not frames:
        raise ValueError("nothing to union")
    columns = frames[0].columns
    level = [f.select(*columns) for f in frames]
    while len(level) > 1:
        paired = [level[i].union(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]
