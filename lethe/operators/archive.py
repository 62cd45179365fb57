"""Documents to archive, their whole records, and what restoring such records brings back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.timefmt import ts_literal
from lethe.operators.joins import KeySet, anti, flag, key_set, semi
from lethe.operators.usage import doc_footprint

# The lists of an archive record and the tables whose rows they hold.
RECORD_LISTS = {"procedures": "doc_cpt", "diagnoses": "doc_icd10", "links": "doc_code_map",
                "memberships": "doc_gsp", "history": "gsp_history"}


def closed_documents(master: DataFrame, statuses: Sequence[int], before: datetime | str) -> DataFrame:
    """Root rows in one of ``statuses`` whose last change (else their creation) is before ``before``."""
    changed = F.coalesce("modified_at", "created_at")
    return master.where(F.col("status").isin(*statuses) & (changed < ts_literal(before)))


def archive_candidates(tables: Mapping[str, DataFrame], statuses: Sequence[int], before: datetime | str) -> DataFrame:
    """Closed documents with their footprint, and whether the archive log names them already."""
    closed = closed_documents(tables["doc_master"], statuses, before).select("doc_id")
    keys = key_set(closed, "doc_id")
    cpt = semi(tables["doc_cpt"], keys, "doc_id")
    rows = key_set(cpt.select("cpt_row_id"), "cpt_row_id")
    sizes = doc_footprint(closed, cpt, semi(tables["doc_icd10"], keys, "doc_id"),
                          semi(tables["doc_code_map"], rows, "cpt_row_id"), semi(tables["doc_gsp"], keys, "doc_id"))
    logged = key_set(semi(tables["archive_log"], keys, "doc_id").select("doc_id"), "doc_id")
    return flag(sizes, logged, "doc_id", "archived").select("doc_id", "archived", "cpt_rows", "icd_rows", "link_rows", "gsp_rows", "total")


def archive_records(tables: Mapping[str, DataFrame], keys: KeySet) -> DataFrame:
    """One record per document of ``keys``: its root row and a sorted list of its rows in each table.

    Links belong to the documents of their procedure row, memberships to their document and to the
    group head, and history to both of these. Repeated rows stay. A record holds one document's
    rows, so it is as large as the document.
    """
    def lists(name: str, owned: DataFrame) -> DataFrame:
        """``owned`` has the record's ``owner`` and the columns of the table."""
        row = F.struct(*tables[RECORD_LISTS[name]].columns)
        return owned.groupBy("owner").agg(F.sort_array(F.collect_list(row)).alias(name))

    owner = F.col("doc_id").alias("owner")
    cpt, icd = semi(tables["doc_cpt"], keys, "doc_id"), semi(tables["doc_icd10"], keys, "doc_id")
    links = cpt.select(owner, "cpt_row_id").distinct().join(tables["doc_code_map"], "cpt_row_id")
    gsp = tables["doc_gsp"].withColumn("owner", F.explode(F.array_distinct(F.array("doc_id", "gsp_group_id"))))
    gsp = semi(gsp, keys, [("owner", "doc_id")])
    history = gsp.select("owner", "gsp_id").distinct().join(tables["gsp_history"], "gsp_id")
    parts = {"procedures": cpt.select("*", owner), "diagnoses": icd.select("*", owner), "links": links,
             "memberships": gsp, "history": history}
    records = semi(tables["doc_master"], keys, "doc_id")
    for name, owned in parts.items():
        made = lists(name, owned)
        joined = records.join(made, records["doc_id"] == made["owner"], "left").drop("owner")
        records = joined.withColumn(name, F.coalesce(name, F.array().cast(made.schema[name].dataType)))
    return records


def with_missing_log_rows(log: DataFrame, keys: KeySet, run_ts: datetime | str, archive_set: str) -> DataFrame:
    """The archive log with a new row for each document of ``keys`` that it does not name yet."""
    known = key_set(semi(log, keys, "doc_id").select("doc_id"), "doc_id")
    values = {"doc_id": F.col("doc_id"), "archived_at": ts_literal(run_ts), "archive_set": F.lit(archive_set)}
    fresh = anti(keys.df.select("doc_id"), known, "doc_id").select(
        *(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in log.schema.fields))
    return log.unionByName(fresh)


def returning_rows(records: DataFrame, name: str, surviving: DataFrame) -> DataFrame:
    """Rows of table ``name`` that restoring ``records`` adds to its ``surviving`` rows.

    All copies of a row are deleted together, and each record that holds a row holds all of them.
    So a row returns as often as one record has it, less the copies that are there already.
    """
    if name == "doc_master":
        held = records.select("doc_id", F.struct(*surviving.columns).alias("row"))
    else:
        column = next(lists for lists, table in RECORD_LISTS.items() if table == name)
        held = records.select("doc_id", F.explode(column).alias("row"))
    wanted = held.groupBy("doc_id", "row").agg(F.count(F.lit(1)).alias("n")).groupBy("row").agg(F.max("n").alias("n"))
    key = surviving.columns[0]
    ids = key_set(wanted.select(F.col("row")[key].alias(key)), key)
    there = semi(surviving, ids, key).select(F.struct(*surviving.columns).alias("row"), F.lit(-1).cast("long").alias("n"))
    missing = wanted.unionByName(there).groupBy("row").agg(F.sum("n").alias("n")).where("n > 0")
    return missing.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select("row.*")
