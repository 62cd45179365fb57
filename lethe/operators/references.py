"""Which columns hold the keys of which tables, and what became of documents that are named but gone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lethe.operators.cache import cached
from lethe.operators.frames import union_all
from lethe.operators.intervals import first_cover
from lethe.operators.ordered import rank_ascending

_FLAGS = 62


def discover_references(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Every 64-bit column that shares values with a key column, and how many of its values the key holds.

    ``keys`` lists ``(table, column)`` pairs. All columns are compared at once: each value gets one
    flag per column that holds it, combined before the only large shuffle, and what is left are
    counts per combination of flags. Nulls and repeated values make no difference.
    """
    columns = [(name, field.name) for name, df in tables.items() for field in df.schema if isinstance(field.dataType, LongType)]
    unknown = set(keys) - set(columns)
    if unknown:
        raise ValueError(f"not 64-bit columns of these tables: {sorted(unknown)}")
    words = [f"flags_{i}" for i in range(-(-len(columns) // _FLAGS))]

    def flagged(place: int, column: str) -> Column:
        word, bit = divmod(place, _FLAGS)
        return F.struct(F.col(column).alias("value"), *(
            F.lit(1 << bit if i == word else 0).cast("long").alias(name) for i, name in enumerate(words)))

    def held(place: int) -> Column:
        word, bit = divmod(place, _FLAGS)
        return F.col(words[word]).bitwiseAND(F.lit(1 << bit).cast("long")) != 0

    values = union_all([df.select(F.inline(F.array(*(flagged(i, c) for i, (t, c) in enumerate(columns) if t == name))))
                        for name, df in tables.items() if any(t == name for t, _ in columns)])
    values = values.where("value is not null").groupBy("value").agg(*(F.bit_or(w).alias(w) for w in words))
    alike = values.groupBy(*words).agg(F.count(F.lit(1)).alias("n"))
    holders = alike.select("*", F.explode(F.array(*(
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), held(i).alias("held"))
        for i, (t, c) in enumerate(columns)))).alias("holder")).where("holder.held")
    counts = holders.groupBy("holder.table_name", "holder.column_name").agg(
        F.sum("n").alias("distinct_values"),
        *(F.sum(F.when(held(columns.index(key)), F.col("n")).otherwise(0)).alias(f"key_{i}") for i, key in enumerate(keys)))
    pairs = counts.select("table_name", "column_name", "distinct_values", F.inline(F.array(*(
        F.struct(F.lit(t).alias("key_table"), F.lit(c).alias("key_column"), F.col(f"key_{i}").alias("matched_values"))
        for i, (t, c) in enumerate(keys)))))
    other = (F.col("table_name") != F.col("key_table")) | (F.col("column_name") != F.col("key_column"))
    return pairs.where(other & (F.col("matched_values") > 0)).select(
        "table_name", "column_name", "key_table", "key_column", "distinct_values", "matched_values",
        (F.col("matched_values") / F.col("distinct_values")).alias("share"))


def trace_missing_documents(master: DataFrame, mentions: Sequence[tuple[DataFrame, str]], attempts: DataFrame,
                            requests: DataFrame) -> DataFrame:
    """Documents that ``mentions`` (tables and columns) name but the root table lacks, and who removed them.

    The successful purge attempt over the document's id that ended first removed it: later ones no
    longer found it. Ties go to the smallest attempt id. A document that no successful attempt
    covers is listed with nulls. Attempt and request ids are unique.
    """
    named = union_all([df.select(F.col(column).alias("doc_id")) for df, column in mentions]).where("doc_id is not null")
    missing = cached(named.groupBy("doc_id").agg(F.count(F.lit(1)).alias("mentions"))
                     .join(master.select("doc_id"), "doc_id", "left_anti"))
    done = attempts.where("error_message is null and ended_at is not null")
    ranked = rank_ascending(done.select("attempt_id", "min_doc_id", "max_doc_id", "ended_at"), ["ended_at", "attempt_id"], "prio")
    removed = first_cover(missing.select("doc_id"), ranked, rid="attempt_id")
    asked = requests.select("request_id", "ticket", "requested_by")
    removed = removed.join(done.select("attempt_id", "request_id", "ended_at"), "attempt_id").join(asked, "request_id", "left")
    return missing.join(removed, "doc_id", "left").select(
        "doc_id", "mentions", "attempt_id", "request_id", "ended_at", "ticket", "requested_by")
