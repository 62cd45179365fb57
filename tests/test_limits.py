"""Ids and ranges at the limits of 64 bits, safe output folders, line ends, and runs that fail."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lethe.jobs import codes as code_jobs
from lethe.jobs import streams
from lethe.operators import codes, intervals, joins, keys, usage
from lethe.plans import cascade, purge, requests
from lethe.sources.tables import DOCUMENT_TABLES, load_tables
from tests.conftest import sf_dir

TOP = 2 ** 63 - 1
BIG = [2 ** 53 + i for i in range(8)] + [TOP - 1, TOP]


@pytest.fixture(params=[None, "300"])
def partitions(spark, request):
    """One partition, or many: bytes for each partition of an ordered scan."""
    if request.param:
        spark.conf.set("lethe.ordered.bytesPerPartition", request.param)
    yield
    spark.conf.unset("lethe.ordered.bytesPerPartition")


def test_remaining_keys_keep_large_ids(spark, partitions):
    ids = spark.createDataFrame([(i,) for i in BIG], "doc_id long")
    done = spark.createDataFrame([(BIG[2], BIG[3], None, datetime(2022, 1, 1))],
                                 "min_doc_id long, max_doc_id long, error_message string, ended_at timestamp")
    assert sorted(r.doc_id for r in keys.remaining_keys(ids, done).collect()) == BIG[:2] + BIG[4:]


def test_open_ended_ranges(spark, partitions):
    ranges = spark.createDataFrame([(1, 2, BIG[1], BIG[4]), (2, 1, BIG[3], TOP), (3, 3, -(2 ** 63), 5)],
                                   "request_id long, prio long, min_doc_id long, max_doc_id long")
    merged = {(r.lo, r.hi, r.requests) for r in intervals.merge_ranges(ranges).collect()}
    assert merged == {(-(2 ** 63), 5, 1), (BIG[1], TOP, 2)}
    points = spark.createDataFrame([(i,) for i in [*BIG, 5, 6]], "doc_id long")
    first = {r.doc_id: r.request_id for r in intervals.first_cover(points, ranges).collect()}
    assert first == {5: 3, BIG[1]: 1, BIG[2]: 1} | {i: 2 for i in BIG[3:]}


def test_large_key_sets_are_not_broadcast(spark):
    keys = spark.range(1).withColumnRenamed("id", "doc_id")
    # A row takes some 140 bytes of the driver's memory, and 64 MB may be taken.
    assert joins.KeySet(keys, ("doc_id",), 300_000).broadcastable
    assert not joins.KeySet(keys, ("doc_id",), 3_000_000).broadcastable


def test_ancestors_of_range_segments_are_not_broadcast(spark):
    ranges = spark.range(500).selectExpr("id AS request_id", "id AS prio", "id * 10 AS min_doc_id", "id * 10 + 15 AS max_doc_id")
    first = intervals.first_cover(spark.range(5000).withColumnRenamed("id", "doc_id"), ranges)
    plan = first._jdf.queryExecution().toString()
    assert "SortMergeJoin [__l#" in plan and "BroadcastHashJoin [__l#" not in plan
    assert {r.doc_id: r.request_id for r in first.collect()} == {i: max(0, -(-(i - 15) // 10)) for i in range(5000)}


def test_plans_of_purge_requests_stay_small(spark, scratch, monkeypatch):
    columns = {"doc_master": "id AS doc_id", "doc_cpt": "id AS cpt_row_id, id AS doc_id", "doc_icd10": "id AS icd_row_id, id AS doc_id",
               "doc_code_map": "id AS cpt_row_id, id AS icd_row_id", "doc_gsp": "id AS gsp_id, id AS doc_id, id + 1 AS gsp_group_id",
               "gsp_history": "id AS gsp_id", "audit_result": "id AS doc_id, id AS audit_id",
               "archive_log": "id AS doc_id, CAST(NULL AS TIMESTAMP) AS deleted_date",
               "purge_requests": "id AS request_id, id * 2 AS min_doc_id, id * 2 + 2 AS max_doc_id, 1 + id % 2 AS script, 10 AS batch_size, "
                                 "1 AS delete_audit, timestamp_seconds(id) AS requested_at"}
    for name, made in columns.items():
        spark.range(10 if name == "purge_requests" else 40).selectExpr(*made.split(", ")).write.parquet(f"{scratch}/in/{name}.parquet")
    sizes, write = {}, cascade.write_tables

    def measured(spark, tables, *args, **kwargs):
        sizes.update({name: len(df._jdf.queryExecution().toString()) for name, df in tables.items()})
        return write(spark, tables, *args, **kwargs)

    monkeypatch.setattr(cascade, "write_tables", measured)
    done = streams.stream_purge_requests(spark, f"{scratch}/in", state=f"{scratch}/state")
    assert {r.request_id: r.docs_deleted for r in done.collect()} == {0: 3} | {i: 2 for i in range(1, 10)}
    # Spark keeps the text of every plan in the driver's memory, several times while the plan runs.
    assert len(sizes) == 10 and max(sizes.values()) < 200_000, sizes


def _copy(spark, target: str) -> dict:
    for name in DOCUMENT_TABLES:
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return load_tables(spark, target, list(DOCUMENT_TABLES))


def test_output_inside_an_input_is_refused_whatever_its_name(spark, scratch):
    tables = _copy(spark, f"{scratch}/my tables é%20")
    for out in ("doc_cpt.parquet/new", "new", "doc_cpt.parquet"):
        with pytest.raises((ValueError, FileExistsError)):
            purge.purge_range(spark, tables, 0, 10, out_dir=f"{scratch}/my tables é%20/{out}")


def test_every_table_with_a_rule_is_written(spark, scratch):
    tables = load_tables(spark, sf_dir("sf0.001"), list(DOCUMENT_TABLES))
    more = {f"copy_{i}": tables["doc_cpt"] for i in range(3)}
    edges = purge.DOCUMENT_EDGES + tuple(purge.edge(name, "by_key") for name in more)
    ids = [r.doc_id for r in tables["doc_master"].orderBy("doc_id").limit(20).collect()]
    done = purge.purge_range(spark, tables | more, ids[0], ids[-1], edges=edges, out_dir=f"{scratch}/out")
    assert set(done.paths) == {"pending_markers", *(e.target for e in edges)}
    assert "audit_result" in done.paths and os.path.exists(f"{scratch}/out/_COMPLETE")
    for name in more:
        assert spark.read.parquet(done.paths[name]).where(F.col("doc_id").isin(ids)).count() == 0


def test_markers_stay_when_a_purge_fails(spark, scratch):
    tables = load_tables(spark, sf_dir("sf0.001"), list(DOCUMENT_TABLES) + ["archive_log"])
    ids = [r.doc_id for r in tables["doc_master"].orderBy("doc_id").limit(3).collect()]
    tables["doc_icd10"] = tables["doc_icd10"].withColumn("seq", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        purge.purge_archived(spark, tables, ids[0], ids[-1], run_ts=datetime(2022, 1, 1), out_dir=f"{scratch}/out",
                             failure_log=f"{scratch}/log")
    marked = spark.read.parquet(f"{scratch}/out/pending_markers")
    assert {(r.doc_id, r.status) for r in marked.collect()} == {(i, -25) for i in ids}
    assert not os.path.exists(f"{scratch}/out/_COMPLETE")
    assert spark.read.parquet(f"{scratch}/log").count() == 3


def test_unknown_attribute_is_refused(spark):
    with pytest.raises(ValueError):
        purge.purge_by_attribute(spark, {}, "status", "1")


def test_request_batches_follow_their_request(spark):
    claims = spark.createDataFrame([(i, 1 + (i > 4), 1 + (i > 4), False) for i in range(8)],
                                   "doc_id long, request_id long, script short, audit boolean")
    sizes = spark.createDataFrame([(1, 1, 2), (2, 2, 50)], "request_id long, script short, batch_size int")
    rows = requests.request_batches(claims, sizes).collect()
    assert sorted((r.script_name[:7], r.doc_count, r.min_doc_id) for r in rows) == [
        ("Normal", 1, 4), ("Normal", 2, 0), ("Normal", 2, 2), ("spArchi", 1, 5), ("spArchi", 1, 6), ("spArchi", 1, 7)]


def test_line_ends(spark, scratch):
    columns = ("diagnosis_code string, short_desc string, long_desc string, poa_exempt int, cc_type int, "
               "start_date date, termination_date date, invalid int")
    day = datetime(2020, 1, 1).date()
    rows = [("A01", "fine", "x", 0, 0, day, None, 0), ("A02", "two\nlines", "x", 0, 0, day, None, 0),
            ("A03\r", "end", "x", 0, 0, day, None, 0), ("A04", None, "x", 0, 0, day, None, 0)]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/t/dx_codes.parquet")
    lines = code_jobs.export_code_descriptions(spark, f"{scratch}/t", out=f"{scratch}/out")
    assert {r.value for r in lines.collect()} == {"A01|FINE", "A03|END"}
    table = spark.read.parquet(f"{scratch}/t/dx_codes.parquet")
    bad = table.where(~F.col("diagnosis_code").rlike(codes.STRICT_CODE_PATTERN))
    assert [r.diagnosis_code for r in bad.collect()] == ["A03\r"]
    one = spark.createDataFrame([("x\r\r",), ("x\r",), ("x",)], "line string").select(codes.strip_line_end("line").alias("v"))
    assert [r.v for r in one.collect()] == ["x\r", "x", "x"]


def test_estimate_leaves_orphans_out(spark, scratch):
    tables = load_tables(spark, sf_dir("sf0.001"), list(DOCUMENT_TABLES))
    ids = [r.doc_id for r in tables["doc_master"].orderBy("doc_id").limit(50).collect()]
    orphan = tables["doc_cpt"].limit(1).withColumn("doc_id", F.lit(next(i for i in range(ids[0], ids[-1]) if i not in ids)))
    exact = {r.table_name: r.rows_deleted for r in purge.purge_impact(tables, ids[0], ids[-1]).collect()}
    tables["doc_cpt"] = tables["doc_cpt"].unionByName(orphan.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("n"))
    guess = {r.table_name: r.est_deleted for r in purge.estimate_purge_impact(tables, ids[0], ids[-1]).collect()}
    assert guess["doc_cpt"] == exact["doc_cpt"]


def test_total_of_no_codes(spark):
    none = spark.createDataFrame([], "dx_code string, doc_id long")
    assert [tuple(r) for r in usage.code_category_usage(none).collect()] == [(None, 0, 0)]
