"""Running totals and ranks over a global order, without a single-partition window.

``Window.orderBy(...)`` with no partitioning moves every row into one task. Here the rows are
range-partitioned on the order columns instead, each partition computes its local running
value with NumPy (vectorised, inside the task), and a join adds what all earlier partitions
contribute. That offset table has one row per partition, so it is small by construction and is
broadcast; the running sum over it is the only single-task step, over at most as many rows as
there are partitions.

Everything stays in one plan: both branches read the same range-partitioning exchange, so they
agree on which row is in which partition even when the result is recomputed later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lethe.operators.cache import cached
from lethe.sources.plans import input_bytes

_PID = "__pid"
# Target input bytes per range partition when the partition count is chosen from plan size;
# the session setting below overrides it.
BYTES_PER_PARTITION = 128 * 1024 * 1024
BYTES_CONF = "lethe.ordered.bytesPerPartition"


def _partition_count(df: DataFrame) -> int:
    """Range partitions for ``df``, in proportion to what it reads; a fixed count keeps partition
    ids identical for every reader."""
    target = int(df.sparkSession.conf.get(BYTES_CONF, None) or BYTES_PER_PARTITION)
    return max(1, -(-input_bytes(df) // max(1, target)))


def prefix_scan(df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str,
                op: str = "sum", inclusive: bool = True, parts: int | None = None) -> DataFrame:
    """Add ``out_col``: the running ``op`` ("sum" or "max") of ``value_col`` in ``order_cols`` order.

    ``value_col`` must be a non-null long column. With ``inclusive=False`` each row gets the
    value over the rows strictly before it (0 for a sum, the smallest long for a max).
    Rows with equal order columns are ordered arbitrarily but consistently.
    """
    if op not in ("sum", "max"):
        raise ValueError(f"unsupported running operation {op}")
    identity = 0 if op == "sum" else -(2 ** 63)
    n = parts or _partition_count(df)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    schema = StructType(list(df.schema.fields) + [StructField(out_col, LongType(), False),
                                                  StructField(_PID, LongType(), False)])

    names, value_at = schema.names, df.columns.index(value_col)

    def local(batches):
        from pyspark import TaskContext

        import numpy as np
        import pyarrow as pa
        pid = TaskContext.get().partitionId()
        carry = identity
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(value_at).to_numpy(zero_copy_only=False)
            if op == "sum":
                run = np.cumsum(values) + carry
                before = run - values
            else:
                run = np.maximum.accumulate(np.maximum(values, carry))
                before = np.concatenate(([carry], run[:-1]))
            carry = int(run[-1])
            # The other columns pass through as they are: pandas would turn integers with nulls
            # into floating point, which cannot hold every 64-bit id.
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(run if inclusive else before, pa.int64()),
                 pa.array(np.full(len(run), pid), pa.int64())], names)

    # Totals come from the scan's own output: the Python step cannot be pruned through, so both
    # branches read one range exchange and agree on the partition of every row. (A branch
    # reading a narrower projection would get an exchange of its own, with its own sampled
    # range bounds.) Cached, so the Python pass runs once.
    scanned = cached(ranged.mapInArrow(local, schema))
    agg = F.sum if op == "sum" else F.max
    totals = scanned.groupBy(_PID).agg(agg(value_col).alias("__t"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, F.coalesce(agg("__t").over(earlier), F.lit(identity))
                            .cast("long").alias("__off"))
    joined = scanned.join(F.broadcast(offsets), _PID, "left")
    off = F.coalesce(F.col("__off"), F.lit(identity))
    combined = (F.col(out_col) + off if op == "sum" else F.greatest(F.col(out_col), off))
    return joined.withColumn(out_col, combined.cast("long")).drop(_PID, "__off")


def rank_ascending(df: DataFrame, order_cols: Sequence[str], out_col: str = "rank",
                   parts: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... in ascending ``order_cols`` order (ties broken arbitrarily)."""
    ones = df.withColumn("__one", F.lit(1).cast("long"))
    return prefix_scan(ones, order_cols, "__one", out_col, "sum", parts=parts).drop("__one")
