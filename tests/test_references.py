"""Finding references between tables, and tracing documents that are named but gone."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lethe.jobs import references, render_sql
from lethe.operators.references import discover_references, trace_missing_documents
from lethe.sources.tables import DOCUMENT_TABLES, RUN_TABLES, load_tables
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(references.discover_references, references.DISCOVER_REFERENCES_SQL),
                                     (references.trace_missing_documents, references.TRACE_MISSING_DOCUMENTS_SQL)])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, sf_dir(folder)), render_sql(sql), sf_dir(folder))


def test_more_columns_than_one_word_of_flags(spark):
    """Seventy columns: column ``i`` holds ``i`` and the key's first value."""
    wide = spark.createDataFrame([tuple(range(70)), (0,) * 70], ", ".join(f"c{i} long" for i in range(70)))
    keys = spark.createDataFrame([(0,), (69,), (None,), (69,)], "id long")
    found = {r.column_name: (r.distinct_values, r.matched_values) for r in
             discover_references({"wide": wide, "keys": keys, "none": keys.select(F.lit("x").alias("t"))}, [("keys", "id")]).collect()}
    assert found == {"c0": (1, 1), "c69": (2, 2), **{f"c{i}": (2, 1) for i in range(1, 69)}}
    with pytest.raises(ValueError, match="not 64-bit"):
        discover_references({"keys": keys}, [("keys", "other")])


def test_empty_tables_refer_to_nothing(spark):
    none = {name: df.limit(0) for name, df in load_tables(spark, sf_dir("sf0.001"), (*DOCUMENT_TABLES, *RUN_TABLES)).items()}
    assert discover_references(none, references.KEYS).collect() == []
    assert trace_missing_documents(none["doc_master"], [(none["doc_cpt"], "doc_id")], none["purge_attempts"],
                                   none["purge_requests"]).collect() == []


def test_first_successful_attempt_removed_the_document(spark):
    """Made-up attempts over ids 1 to 9: a failed and a stopped one, two that end together, a later one."""
    def at(hour):
        return datetime(2022, 1, 1, hour)

    attempts = spark.createDataFrame(
        [(1, 10, 1, 9, at(1), "lock"), (2, 10, 1, 9, None, None), (4, 11, 2, 5, at(3), None), (3, 12, 5, 6, at(3), None),
         (5, 13, 1, 8, at(4), None)],
        "attempt_id long, request_id long, min_doc_id long, max_doc_id long, ended_at timestamp_ntz, error_message string")
    requests = spark.createDataFrame([(11, "T-11", "kim"), (13, "T-13", "lee")], "request_id long, ticket string, requested_by string")
    master = spark.createDataFrame([(3,)], "doc_id long")
    named = spark.createDataFrame([(1,), (2,), (2,), (3,), (5,), (9,), (None,)], "id long")
    found = trace_missing_documents(master, [(named, "id"), (named.where("id = 1"), "id")], attempts, requests)
    assert sorted(tuple(r) for r in found.drop("ended_at").collect()) == [
        (1, 2, 5, 13, "T-13", "lee"), (2, 2, 4, 11, "T-11", "kim"), (5, 1, 3, 12, None, None), (9, 1, None, None, None, None)]
