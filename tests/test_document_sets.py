"""Copies of document sets: same contents under ids that nothing used before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lethe.jobs import document_sets, render_sql
from lethe.jobs.defaults import SAMPLE
from lethe.plans.document_sets import ID_COLUMNS, copy_document_set
from lethe.sources.tables import DOCUMENT_TABLES, load_tables
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

SET, COPY = SAMPLE["copied_set"], SAMPLE["copy_name"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, folder):
    assert_same_rows(document_sets.copy_document_set(spark, sf_dir(folder)), render_sql(document_sets.COPY_DOCUMENT_SET_SQL), sf_dir(folder))


def renamed(rows, columns, ids):
    """Rows as tuples, repeated ones kept, with the ids of ``columns`` looked up in ``ids`` where they are in it."""
    return sorted((tuple(ids[columns[c]].get(v, v) if c in columns else v for c, v in r.asDict().items()) for r in rows), key=repr)


def test_copies_equal_their_originals_but_for_ids(spark, tmp_path):
    tables = load_tables(spark, sf_dir("odd"), (*DOCUMENT_TABLES, "archive_log"))
    report = copy_document_set(spark, tables, SET, COPY, str(tmp_path / "run")).collect()
    before = {name: df.collect() for name, df in tables.items()}
    after = {name: spark.read.parquet(f"{tmp_path}/run/{name}") for name in DOCUMENT_TABLES if name != "audit_result"}
    added = {name: df.exceptAll(tables[name]).collect() for name, df in after.items()}
    assert all(tables[name].exceptAll(df).isEmpty() for name, df in after.items())

    docs = {r.doc_id: r.new_doc_id for r in report}
    assert set(docs) == {r.doc_id for r in before["doc_master"] if r.set_name == SET} and len(set(docs.values())) == len(docs)
    old = {"doc_master": [r for r in before["doc_master"] if r.doc_id in docs],
           **{name: [r for r in before[name] if r.doc_id in docs] for name in ("doc_cpt", "doc_icd10", "doc_gsp")}}
    ids = {"doc_id": docs}
    for name, kind in (("doc_cpt", "cpt_row_id"), ("doc_icd10", "icd_row_id"), ("doc_gsp", "gsp_id")):
        ids[kind] = dict(zip(sorted({r[kind] for r in old[name]}), sorted({r[kind] for r in added[name]}), strict=True))
    old["doc_code_map"] = [r for r in before["doc_code_map"] if r.cpt_row_id in ids["cpt_row_id"]]
    old["gsp_history"] = [r for r in before["gsp_history"] if r.gsp_id in ids["gsp_id"]]
    for kind, columns in ID_COLUMNS.items():
        used = {r[c] for name, places in columns.items() for c in places for r in before[name]}
        assert ids[kind] and not used & set(ids[kind].values())
    for name in after:
        columns = {c: kind for kind, places in ID_COLUMNS.items() for c in places.get(name, ())}
        same = {c: {} for c in ID_COLUMNS}
        copies = [r for r in added[name]]
        if name == "doc_master":
            assert {r.set_name for r in copies} == {COPY}
            copies = spark.createDataFrame(copies, after[name].schema).withColumn("set_name", F.lit(SET)).collect()
        assert old[name] and renamed(old[name], columns, ids) == renamed(copies, columns, same), name


def test_names_in_use_and_missing_sets(spark, tmp_path):
    tables = load_tables(spark, sf_dir("sf0.001"), (*DOCUMENT_TABLES, "archive_log"))
    with pytest.raises(ValueError, match="exists already"):
        copy_document_set(spark, tables, SET, SET, str(tmp_path / "a"))
    assert not (tmp_path / "a").exists()
    with pytest.raises(ValueError, match="overlaps"):
        copy_document_set(spark, tables, SET, COPY, sf_dir("sf0.001") + "/copy")
    assert copy_document_set(spark, tables, "no such set", COPY, str(tmp_path / "b")).collect() == []
