"""Size-checked semi and anti joins against key sets.

A purge compares many tables with a set of keys (documents, procedure rows, memberships). When
the key set is small, broadcasting it turns every comparison into a map-side hash lookup and
the large table is never shuffled. When it is large, broadcasting would exhaust executor memory,
so the join shuffles instead, and adaptive execution splits skewed partitions.

The choice is made from a counted, persisted key set (``KeySet``), never from file-size
estimates, so what is broadcast always has a measured size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from lethe.operators.cache import cached

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)

# Bytes a key set may take on Spark's driver while it is broadcast. Above this the join shuffles.
# Override with the session setting below.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# What a row takes there, measured: the hash relation and the copy that is sent out.
ROW_BYTES = 140
COLUMN_BYTES = 40
BROADCAST_CONF = "lethe.join.broadcastBytes"


def _broadcast_limit(df: DataFrame) -> int:
    try:
        value = df.sparkSession.conf.get(BROADCAST_CONF, None)
    except Exception:
        value = None
    return int(value) if value else DEFAULT_BROADCAST_BYTES


@dataclass
class KeySet:
    """A distinct set of key tuples, persisted, with its counted size.

    ``lo``/``hi`` optionally bound a single key column; rows of a table outside the bounds can
    never match, which lets an anti join skip shuffling them.
    """

    df: DataFrame
    columns: tuple[str, ...]
    count: int
    lo: int | None = None
    hi: int | None = None
    _sides: dict = field(default_factory=dict, repr=False)

    @property
    def broadcastable(self) -> bool:
        return self.count * (ROW_BYTES + COLUMN_BYTES * len(self.columns)) <= _broadcast_limit(self.df)

    @property
    def empty(self) -> bool:
        return self.count == 0

    def side(self) -> DataFrame:
        """The key set as a join side, hinted for broadcast when its size allows."""
        return F.broadcast(self.df) if self.broadcastable else self.df

    def renamed(self, mapping: dict[str, str], marker: str | None = None) -> DataFrame:
        """The key set with columns renamed (and an optional true ``marker`` column), hinted
        for broadcast when small. Built once per shape and reused by every join."""
        shape = (tuple(sorted(mapping.items())), marker)
        if shape not in self._sides:
            cols = [F.col(c).alias(mapping.get(c, c)) for c in self.columns]
            if marker:
                cols.append(F.lit(True).alias(marker))
            df = self.df.select(*cols)
            self._sides[shape] = F.broadcast(df) if self.broadcastable else df
        return self._sides[shape]

    def release(self) -> None:
        self.df.unpersist()


def key_set(df: DataFrame, columns: Sequence[str] | str, distinct: bool = True,
            lo: int | None = None, hi: int | None = None) -> KeySet:
    """Materialise ``df``'s key columns as a ``KeySet`` (distinct, non-null, persisted, counted).

    Null keys are dropped: in a join a null key matches nothing, so keeping them would only
    inflate the count.
    """
    cols = (columns,) if isinstance(columns, str) else tuple(columns)
    keys = df.select(*cols).dropna(how="any")
    if distinct:
        keys = keys.distinct()
    keys = cached(keys)
    numeric = len(cols) == 1 and isinstance(keys.schema[cols[0]].dataType, _INTEGRAL)
    if numeric:
        # One pass gives the size and the bounds, which later let joins prune by range.
        row = keys.agg(F.count(F.lit(1)), F.min(cols[0]), F.max(cols[0])).first()
        count, kmin, kmax = int(row[0]), row[1], row[2]
        if count:
            lo = kmin if lo is None else max(lo, kmin)
            hi = kmax if hi is None else min(hi, kmax)
        return KeySet(keys, cols, count, lo, hi)
    return KeySet(keys, cols, keys.count(), lo, hi)


def _cond(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in on:
        c = left[lcol] == right[rcol]
        cond = c if cond is None else cond & c
    return cond


def _pairs(on, keys: KeySet) -> list[tuple[str, str]]:
    """Normalise ``on`` to (table column, key column) pairs."""
    if isinstance(on, str):
        on = [on]
    pairs = []
    for i, item in enumerate(on):
        if isinstance(item, tuple):
            pairs.append(item)
        else:
            pairs.append((item, keys.columns[i]))
    return pairs


def _prefixed(keys: KeySet, pairs, marker: str | None = None):
    mapping = {kcol: f"__k_{i}" for i, (_, kcol) in enumerate(pairs)}
    side = keys.renamed(mapping, marker)
    return side, [(tcol, mapping[kcol]) for tcol, kcol in pairs]


def semi(table: DataFrame, keys: KeySet, on) -> DataFrame:
    """Rows of ``table`` whose ``on`` columns equal some key tuple (each row at most once)."""
    pairs = _pairs(on, keys)
    if keys.empty:
        return table.where(F.lit(False))
    if len(pairs) == 1 and keys.lo is not None and keys.hi is not None:
        # Only rows inside the key bounds can match; the filter reaches the Parquet scan.
        table = table.where(F.col(pairs[0][0]).between(F.lit(keys.lo), F.lit(keys.hi)))
    side, pairs = _prefixed(keys, pairs)
    return table.join(side, _cond(table, side, pairs), "left_semi")


def anti(table: DataFrame, keys: KeySet, on) -> DataFrame:
    """Rows of ``table`` whose ``on`` columns equal no key tuple; null keys always survive.

    Large single-column key sets with known bounds only shuffle the table's rows inside the
    bounds; all other rows pass straight through.
    """
    pairs = _pairs(on, keys)
    if keys.empty:
        return table
    side, kpairs = _prefixed(keys, pairs)
    if keys.broadcastable or len(pairs) != 1 or keys.lo is None or keys.hi is None:
        return table.join(side, _cond(table, side, kpairs), "left_anti")
    col = F.col(pairs[0][0])
    inside = col.between(F.lit(keys.lo), F.lit(keys.hi))
    passthrough = table.where(col.isNull() | ~inside)
    candidates = table.where(inside)
    return passthrough.unionByName(
        candidates.join(side, _cond(candidates, side, kpairs), "left_anti"))


def flag(table: DataFrame, keys: KeySet, on, name: str) -> DataFrame:
    """``table`` with a boolean column ``name``: does the row match a key tuple?"""
    pairs = _pairs(on, keys)
    if keys.empty:
        return table.withColumn(name, F.lit(False))
    side, kpairs = _prefixed(keys, pairs, "__hit")
    if keys.broadcastable or len(pairs) != 1 or keys.lo is None or keys.hi is None:
        joined = table.join(side, _cond(table, side, kpairs), "left")
        return joined.select(*[table[c] for c in table.columns],
                             F.coalesce(F.col("__hit"), F.lit(False)).alias(name))
    # A large key set: only rows inside its bounds can match, so only they are shuffled.
    col = F.col(pairs[0][0])
    inside = col.between(F.lit(keys.lo), F.lit(keys.hi))
    outside = table.where(col.isNull() | ~inside).withColumn(name, F.lit(False))
    candidates = table.where(inside)
    joined = candidates.join(side, _cond(candidates, side, kpairs), "left")
    return outside.unionByName(joined.select(
        *[candidates[c] for c in table.columns],
        F.coalesce(F.col("__hit"), F.lit(False)).alias(name)))


def present(table: DataFrame, keys: KeySet, table_col: str) -> DataFrame:
    """Distinct key values that occur in ``table_col`` of a (large) table.

    The table is scanned with the key set as the broadcast side when it is small, so the large
    table never shuffles; only the matching, de-duplicated key values do.
    """
    kcol = keys.columns[0]
    hits = semi(table.select(F.col(table_col).alias(kcol)), keys, [(kcol, kcol)])
    return hits.distinct()
