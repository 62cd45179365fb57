"""Archive runs: candidates, whole-document records, and what a restore brings back."""

from __future__ import annotations

import pytest

from lethe.jobs import archive, render_sql
from lethe.jobs.defaults import SAMPLE
from lethe.plans.archive import RESTORED_TABLES, archive_documents, restore_documents
from lethe.sources.tables import load_tables
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

RUN = (SAMPLE["closed_statuses"], SAMPLE["closed_before"], SAMPLE["run_ts"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_match_sql(spark, folder):
    assert_same_rows(archive.archive_candidates(spark, sf_dir(folder)), render_sql(archive.ARCHIVE_CANDIDATES_SQL), sf_dir(folder))


def test_restore_matches_sql(spark):
    root = sf_dir("sf0.01")
    assert_same_rows(archive.restore_documents(spark, root), render_sql(archive.RESTORE_DOCUMENTS_SQL), root)


def ordered(rows: list) -> list:
    """Rows by their columns from left to right, nulls first."""
    return sorted(rows, key=lambda row: [(v is not None, v.encode() if isinstance(v, str) else v) if v is not None else (False, 0) for v in row])


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = load_tables(spark, sf_dir("sf0.001"), archive.TABLES)
    return tables, archive_documents(spark, tables, *RUN, str(tmp_path_factory.mktemp("archive") / "run"))


def test_records_hold_whole_documents(run):
    tables, done = run
    rows = {name: df.collect() for name, df in tables.items()}
    closed = {r.doc_id: r for r in rows["doc_master"]
              if r.status in RUN[0] and (r.modified_at or r.created_at) < RUN[1]}
    records = done.archive.collect()
    assert closed and sorted(r.doc_id for r in records) == sorted(closed)
    for record in records:
        doc = record.doc_id
        cpt = [r for r in rows["doc_cpt"] if r.doc_id == doc]
        gsp = [r for r in rows["doc_gsp"] if doc in (r.doc_id, r.gsp_group_id)]
        expected = {"procedures": cpt, "diagnoses": [r for r in rows["doc_icd10"] if r.doc_id == doc],
                    "links": [r for r in rows["doc_code_map"] if r.cpt_row_id in {c.cpt_row_id for c in cpt}], "memberships": gsp,
                    "history": [r for r in rows["gsp_history"] if r.gsp_id in {g.gsp_id for g in gsp}]}
        assert tuple(record)[:len(closed[doc])] == tuple(closed[doc])
        for name, held in expected.items():
            assert [tuple(r) for r in record[name]] == [tuple(r) for r in ordered(held)], (doc, name)


def test_log_has_a_stamped_row_for_each_archived_document(spark, run):
    tables, done = run
    log, archived = spark.read.parquet(done.purge.paths["archive_log"]).collect(), {r.doc_id for r in done.archive.collect()}
    assert {r.doc_id for r in log if r.deleted_date == SAMPLE["run_ts"]} >= archived
    assert len(log) == tables["archive_log"].count() + len(archived - {r.doc_id for r in tables["archive_log"].collect()})
    assert {r.status for r in spark.read.parquet(done.purge.paths["pending_markers"]).collect()} == {-25}


def same(a, b) -> bool:
    return not a.exceptAll(b).count() and not b.exceptAll(a).count()


def test_restoring_everything_gives_back_the_tables_once(spark, run, tmp_path):
    tables, done = run
    left = {name: spark.read.parquet(done.purge.paths[name]) for name in RESTORED_TABLES}
    first = restore_documents(spark, done.archive, left, str(tmp_path / "first" / "run")).collect()
    assert sum(r.rows_restored for r in first) > 0
    back = {name: spark.read.parquet(str(tmp_path / "first" / "run" / name)) for name in RESTORED_TABLES}
    assert all(same(back[name], tables[name]) for name in RESTORED_TABLES)
    again = restore_documents(spark, done.archive, back, str(tmp_path / "second" / "run")).collect()
    assert [r.rows_restored for r in again] == [0] * len(RESTORED_TABLES)
