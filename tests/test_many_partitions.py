"""Jobs built on ordered scans give the same rows when the scans use many range partitions."""

from __future__ import annotations

import pytest

from lethe.jobs import graph, keys, render_sql, requests
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    ("assign_batches", keys.assign_batches, keys.ASSIGN_BATCHES_SQL),
    ("purge_progress", keys.purge_progress, keys.PURGE_PROGRESS_SQL),
    ("remaining_keys", keys.remaining_keys, keys.REMAINING_KEYS_SQL),
    ("validate_purge_requests", requests.validate_purge_requests,
     requests.VALIDATE_PURGE_REQUESTS_SQL),
    ("merge_request_ranges", requests.merge_request_ranges, requests.MERGE_REQUEST_RANGES_SQL),
    ("run_purge_requests", requests.run_purge_requests, requests.RUN_PURGE_REQUESTS_SQL),
    ("balanced_batches", graph.balanced_batches, graph.BALANCED_BATCHES_SQL),
]


@pytest.fixture()
def small_partitions(spark):
    spark.conf.set("lethe.ordered.bytesPerPartition", "2048")
    yield
    spark.conf.unset("lethe.ordered.bytesPerPartition")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_with_many_partitions(spark, small_partitions, name, job, sql):
    root = sf_dir("sf0.01")
    assert_same_rows(job(spark, root), render_sql(sql), root)
