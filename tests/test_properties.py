"""Properties of purges (multiset laws, idempotence, order), safe writes, and plan shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lethe.operators.keys import range_keys
from lethe.plans.cascade import build_cascade, run_cascade
from lethe.plans.purge import DOCUMENT_EDGES, REPORTED_TABLES, plan_purge, purge_range
from lethe.sources.sinks import write_tables
from lethe.sources.tables import DOCUMENT_TABLES, load_tables
from tests.conftest import sf_dir

LO, HI = 600000100, 600001099


def _explain(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_survivors_plus_deleted_equal_input(spark, folder):
    tables = load_tables(spark, sf_dir(folder), DOCUMENT_TABLES)
    cascade = plan_purge(tables, LO, HI, audit=True)
    for name in REPORTED_TABLES:
        table = tables[name]
        survivors = cascade.survivors(name)
        deleted = table.exceptAll(survivors)
        assert survivors.exceptAll(table).count() == 0, name
        assert survivors.count() + deleted.count() == table.count(), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_purge_changes_nothing(spark, folder, scratch):
    tables = load_tables(spark, sf_dir(folder), DOCUMENT_TABLES)
    first = purge_range(spark, tables, LO, HI, audit=True, out_dir=f"{scratch}/first")
    written = {n: spark.read.parquet(p) for n, p in first.paths.items()}
    again = plan_purge({**tables, **written}, LO, HI, audit=True).report().collect()
    assert all(r.rows_deleted == 0 for r in again)


def test_edge_order_and_batch_size_do_not_matter(spark, scratch):
    tables = load_tables(spark, sf_dir("sf0.001"), DOCUMENT_TABLES)
    keys = range_keys(tables["doc_master"], LO, HI)
    forward = build_cascade(tables, DOCUMENT_EDGES, keys, True, REPORTED_TABLES).report()
    backward = build_cascade(tables, DOCUMENT_EDGES[::-1], keys, True, REPORTED_TABLES).report()
    assert sorted(forward.collect()) == sorted(backward.collect())
    one = purge_range(spark, tables, LO, HI, batch_size=1, out_dir=f"{scratch}/a").report
    hundred = purge_range(spark, tables, LO, HI, batch_size=100, out_dir=f"{scratch}/b").report
    assert sorted(one.collect()) == sorted(hundred.collect())
    with pytest.raises(ValueError):
        purge_range(spark, tables, LO, HI, batch_size=0, out_dir=f"{scratch}/c")
    assert not os.path.exists(f"{scratch}/c")


def test_inputs_untouched_and_outputs_guarded(spark, scratch):
    root = sf_dir("sf0.001")
    before = {n: os.stat(os.path.join(root, n)).st_mtime_ns for n in os.listdir(root)}
    tables = load_tables(spark, root, DOCUMENT_TABLES)
    result = purge_range(spark, tables, LO, HI, out_dir=f"{scratch}/run")
    assert os.path.exists(f"{scratch}/run/_COMPLETE")
    assert before == {n: os.stat(os.path.join(root, n)).st_mtime_ns for n in os.listdir(root)}
    with pytest.raises(FileExistsError):
        purge_range(spark, tables, LO, HI, out_dir=f"{scratch}/run")
    assert spark.read.parquet(result.paths["doc_master"]).count() > 0
    with pytest.raises(ValueError):
        purge_range(spark, tables, LO, HI, out_dir=os.path.join(root, "new-folder"))
    with pytest.raises(ValueError):
        write_tables(spark, {"x": tables["doc_master"]}, os.path.dirname(root))


def test_failed_write_logs_pending_batches_and_raises(spark, scratch):
    tables = load_tables(spark, sf_dir("sf0.001"), DOCUMENT_TABLES)
    cascade = plan_purge(tables, LO, HI)
    # A made-up output that fails while being written, standing in for a lost file system.
    broken = tables["doc_master"].select(F.raise_error(F.lit("disk full")).alias("x"))
    log = f"{scratch}/failure_log"
    with pytest.raises(Exception):
        run_cascade(spark, cascade, f"{scratch}/out", log, "Normal",
                    __import__("datetime").datetime(2022, 1, 25, 2, 44, 14), 100,
                    extra={"zz_broken": broken})
    rows = spark.read.parquet(log).collect()
    keys = cascade.keys.count
    assert len(rows) == -(-keys // 100)
    assert sum(r.document_count for r in rows) == keys
    assert all("disk full" in r.info_message and r.script_name == "Normal" for r in rows)


def test_plans_have_no_nested_loops_or_row_python(spark):
    tables = load_tables(spark, sf_dir("sf0.001"), DOCUMENT_TABLES)
    cascade = plan_purge(tables, LO, HI, audit=True)
    plans = [_explain(cascade.report())] + [_explain(cascade.survivors(n)) for n in REPORTED_TABLES]
    for plan in plans:
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
            assert bad not in plan
    keys_plan = _explain(cascade.keys.df)
    assert "InMemoryTableScan" in keys_plan or "PushedFilters" in keys_plan


def test_range_filter_reaches_child_scans(spark):
    tables = load_tables(spark, sf_dir("sf0.001"), DOCUMENT_TABLES)
    cascade = plan_purge(tables, LO, HI)
    doom = cascade.dooms["doc_icd10"][0]
    plan = doom.matching(tables["doc_icd10"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(doc_id), GreaterThanOrEqual(doc_id," in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_unknown_document_changes_nothing(spark, scratch):
    from lethe.plans.purge import purge_document
    tables = load_tables(spark, sf_dir("sf0.001"), DOCUMENT_TABLES)
    # An id below every document id: its child rows, if any, must stay.
    result = purge_document(spark, tables, 1, out_dir=f"{scratch}/none")
    assert all(r.rows_deleted == 0 for r in result.report.collect())
