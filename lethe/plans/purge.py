"""Range purges of the document database: dry runs, writes, audit and archive modes.

The document schema's delete rules:

* ``doc_master`` (root), ``doc_cpt``, ``doc_icd10``: rows of a purged document
* ``doc_code_map``: links whose procedure row (``cpt_row_id``) belongs to a purged document
* ``doc_gsp``, ``gsp_history``: memberships whose document or group head is purged, one hop
* ``audit_result``: rows of a purged document, only when audit rows are purged too

A run selects the key set once (a pruned range scan of the root), resolves every rule against
the input tables, and writes each changed table once under a new folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators.frames import union_all
from lethe.operators.joins import KeySet, anti, flag, key_set, semi
from lethe.operators.keys import check_batch_size, expand_group_keys, range_keys
from lethe.operators.updates import mode_spec, stamp_deleted_date
from lethe.plans.cascade import Cascade, Edge, build_cascade, edge, run_cascade
from lethe.session import new_run_dir, work_dir
from lethe.sources.plans import input_folders
from lethe.sources.sinks import check_output_path

DOCUMENT_EDGES: tuple[Edge, ...] = (
    edge("doc_cpt", "by_key"),
    edge("doc_icd10", "by_key"),
    edge("doc_code_map", "via_parent", parent="doc_cpt", fk="cpt_row_id"),
    edge("gsp_history", "by_group_members", members="doc_gsp", on="gsp_id"),
    edge("doc_gsp", "by_group_members", members="doc_gsp", on="gsp_id"),
    edge("audit_result", "by_key", audit=True),
    # Kept for reference, off: would also delete audit rows of surviving documents that share
    # an audit batch with a purged one.
    edge("audit_result", "via_bridge", audit=True, enabled=False, bridge="audit_result",
         fk="audit_id"),
    edge("doc_master", "by_key"),
)

REPORTED_TABLES = ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp",
                   "gsp_history", "audit_result")
SURVIVOR_TABLES = ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp", "gsp_history")

PURGE_ATTRIBUTES = ("facility_code", "client_code", "set_name")


@dataclass
class PurgeResult:
    """Where a purge wrote its tables, and its per-table report read back from the files."""

    out_dir: str
    paths: dict[str, str]
    report: DataFrame


def default_failure_log(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/failure_log"


def plan_purge(tables: Mapping[str, DataFrame], lo, hi, audit: bool = False,
               edges: Sequence[Edge] = DOCUMENT_EDGES, keys: KeySet | None = None,
               report_tables: Sequence[str] | None = None) -> Cascade:
    """Key set and doomed rows of a range purge, nothing computed beyond the key sets.

    The report has every table with a delete rule, unless ``report_tables`` names others."""
    keys = keys if keys is not None else range_keys(tables["doc_master"], lo, hi)
    reported = [t for t in report_tables or dict.fromkeys(e.target for e in edges) if t in tables]
    return build_cascade(tables, edges, keys, audit=audit, report_tables=reported)


def purge_impact(tables: Mapping[str, DataFrame], lo, hi, audit: bool = False,
                 edges: Sequence[Edge] = DOCUMENT_EDGES) -> DataFrame:
    """Dry run: rows each table would lose, with nothing written."""
    return plan_purge(tables, lo, hi, audit, edges).report()


def written_report(spark: SparkSession, tables: Mapping[str, DataFrame], paths: Mapping[str, str],
                   names: Sequence[str]) -> DataFrame:
    """Per table: input rows, rows deleted and rows after, the latter read from written files."""
    parts = []
    for name in names:
        source = spark.read.parquet(paths[name]) if name in paths else tables[name]
        for df, before in ((tables[name], 1), (source, 0)):
            parts.append(df.agg(F.lit(name).alias("table_name"), F.lit(before).alias("__before"),
                                F.count(F.lit(1)).alias("__n")))
    sums = union_all(parts).groupBy("table_name").agg(
        F.sum(F.when(F.col("__before") == 1, F.col("__n"))).cast("long").alias("rows_before"),
        F.sum(F.when(F.col("__before") == 0, F.col("__n"))).cast("long").alias("rows_after"))
    return sums.select("table_name", "rows_before",
                       (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
                       "rows_after")


def purge_range(spark: SparkSession, tables: Mapping[str, DataFrame], lo, hi,
                batch_size: int = 100, audit: bool = False, mode: str = "normal",
                run_ts: datetime | None = None, out_dir: str | None = None,
                failure_log: str | None = None, edges: Sequence[Edge] = DOCUMENT_EDGES,
                keys: KeySet | None = None) -> PurgeResult:
    """Purge ``[lo, hi]``, or the documents in ``keys``, and all dependent rows.

    Every table that has a delete rule is written under ``out_dir``, changed or not, so that a
    caller can switch to the new folder as a whole. Before that, ``pending_markers`` gets the
    documents' root rows with the mode's purge status: a run that stops half-way shows what it
    was purging.

    ``batch_size`` (at least 1) only shapes the failure log: the deletes are one set-based pass,
    so the result is the same for every batch size. In archive mode the archive log is stamped
    with ``run_ts`` for every purged document.
    """
    spec = mode_spec(mode)
    batch_size = check_batch_size(batch_size)
    run_ts = run_ts or datetime.now(timezone.utc).replace(tzinfo=None).replace(microsecond=0)
    out_dir = out_dir or new_run_dir(spark, "purge")
    inputs = [path for df in tables.values() for path in input_folders(df)]
    check_output_path(spark, out_dir, inputs)
    failure_log = failure_log or default_failure_log(spark)
    cascade = plan_purge(tables, lo, hi, audit, edges, keys)
    extra = {"pending_markers": purge_markers(tables["doc_master"], cascade.keys, mode)}
    if mode == "archive" and "archive_log" in tables:
        extra["archive_log"] = stamp_deleted_date(tables["archive_log"], cascade.keys, run_ts)
    paths = run_cascade(spark, cascade, out_dir, failure_log, spec["name"], run_ts, batch_size,
                        extra=extra, first=["pending_markers"])
    report = written_report(spark, tables, paths, cascade.report_tables)
    return PurgeResult(out_dir, paths, report)


def purge_markers(root: DataFrame, keys: KeySet, mode: str) -> DataFrame:
    """The root rows of the documents in ``keys`` with the purge status of ``mode``."""
    return semi(root, keys, [("doc_id", keys.columns[0])]).withColumn(
        "status", F.lit(mode_spec(mode)["status"]).cast("int"))


def purge_by_attribute(spark: SparkSession, tables: Mapping[str, DataFrame], attribute: str, value: str,
                       **options) -> PurgeResult:
    """The cascade for every document whose ``attribute`` equals ``value`` exactly."""
    if attribute not in PURGE_ATTRIBUTES:
        raise ValueError(f"cannot purge by {attribute!r}; expected one of {PURGE_ATTRIBUTES}")
    chosen = tables["doc_master"].where(F.col(attribute) == F.lit(value)).select("doc_id")
    return purge_range(spark, tables, None, None, keys=key_set(chosen, "doc_id"), **options)


def purge_document(spark: SparkSession, tables: Mapping[str, DataFrame], doc_id: int,
                   **options) -> PurgeResult:
    """The cascade for one document; an id the root table lacks changes nothing."""
    return purge_range(spark, tables, doc_id, doc_id, **options)


def purge_with_audit(spark: SparkSession, tables: Mapping[str, DataFrame], lo, hi,
                     **options) -> PurgeResult:
    """The cascade plus the purged documents' audit rows."""
    return purge_range(spark, tables, lo, hi, audit=True, **options)


def purge_archived(spark: SparkSession, tables: Mapping[str, DataFrame], lo, hi,
                   run_ts: datetime, **options) -> PurgeResult:
    """Archive mode: the cascade, status -25 while pending, and the archive log stamped."""
    return purge_range(spark, tables, lo, hi, batch_size=1, mode="archive", run_ts=run_ts,
                       **options)


def write_survivors(spark: SparkSession, tables: Mapping[str, DataFrame], lo, hi,
                    out_dir: str | None = None,
                    names: Sequence[str] = SURVIVOR_TABLES) -> DataFrame:
    """Write every listed table's survivors whole and report what the files hold."""
    out_dir = out_dir or new_run_dir(spark, "survivors")
    cascade = plan_purge(tables, lo, hi)
    paths = cascade.write(spark, out_dir, names)
    rows = None
    for name in names:
        back = spark.read.parquet(paths[name])
        row = back.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), F.col("rows_written").cast("long"),
            F.lit(len(back.columns)).cast("int").alias("columns_written"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def estimate_purge_impact(tables: Mapping[str, DataFrame], lo, hi) -> DataFrame:
    """Quick estimate of rows each document table would lose, without the exact cascade.

    Child rows are pruned by their own id range, which Parquet statistics support, and counted
    if their document exists; link and history rows are counted through their parents' ids. A
    range without any root document estimates zero everywhere.
    """
    spark = tables["doc_master"].sparkSession
    names = ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp", "gsp_history")
    valid = lo is not None and hi is not None and lo <= hi
    in_range = (lambda c: F.col(c).between(F.lit(lo), F.lit(hi))) if valid else (lambda c: F.lit(False))
    keys = range_keys(tables["doc_master"], lo, hi)
    roots = tables["doc_master"].where(in_range("doc_id")).count() if valid else 0
    if roots == 0:
        return spark.createDataFrame([(n, 0.0) for n in names],
                                     "table_name string, est_deleted double")
    cpt = semi(tables["doc_cpt"].where(in_range("doc_id")), keys, "doc_id")
    near = tables["doc_gsp"].where(in_range("doc_id") | in_range("gsp_group_id"))
    gsp = near.join(expand_group_keys(near, keys), "gsp_id", "left_semi")
    parents = key_set(cpt.select("cpt_row_id"), "cpt_row_id")
    members = key_set(gsp.select("gsp_id"), "gsp_id")
    counts = {
        "doc_cpt": cpt,
        "doc_icd10": semi(tables["doc_icd10"].where(in_range("doc_id")), keys, "doc_id"),
        "doc_code_map": semi(tables["doc_code_map"], parents, "cpt_row_id"),
        "doc_gsp": gsp,
        "gsp_history": semi(tables["gsp_history"], members, "gsp_id"),
    }
    out = spark.createDataFrame([("doc_master", float(roots))],
                                "table_name string, est_deleted double")
    for name, df in counts.items():
        out = out.unionByName(df.agg(F.count(F.lit(1)).cast("double").alias("est_deleted"))
                              .select(F.lit(name).alias("table_name"), "est_deleted"))
    return out


def verify_purge(tables: Mapping[str, DataFrame], lo, hi) -> DataFrame:
    """Surviving rows that still refer to a purged document, per table: gaps in the cascade.

    Root, procedure, diagnosis and membership rows cannot refer to a purged document by
    construction; diagnosis links (which the cascade follows only through procedure rows) and
    history rows of removed memberships show what the rules leave behind.
    """
    cascade = plan_purge(tables, lo, hi)
    keys = cascade.keys
    k = keys.columns[0]

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("residual_rows")).select(
            F.lit(name).alias("table_name"), "residual_rows")

    parts = [count(semi(cascade.survivors(t), keys, [("doc_id", k)]), t)
             for t in ("doc_master", "doc_cpt", "doc_icd10")]
    gsp = flag(flag(cascade.survivors("doc_gsp"), keys, [("doc_id", k)], "__a"), keys,
               [("gsp_group_id", k)], "__b")
    parts.append(count(gsp.where(F.col("__a") | F.col("__b")), "doc_gsp"))
    purged_icd = key_set(semi(tables["doc_icd10"], keys, [("doc_id", k)]).select("icd_row_id"),
                         "icd_row_id")
    parts.append(count(semi(cascade.survivors("doc_code_map"), purged_icd, "icd_row_id"),
                       "doc_code_map"))
    surviving = key_set(cascade.survivors("doc_gsp").select("gsp_id"), "gsp_id")
    lost = key_set(anti(tables["doc_gsp"].select("gsp_id"), surviving, "gsp_id"), "gsp_id")
    parts.append(count(semi(cascade.survivors("gsp_history"), lost, "gsp_id"), "gsp_history"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

