"""Purge-request jobs against SQL written independently for DuckDB."""

from __future__ import annotations

import pytest

from lethe.jobs import render_sql, requests
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    ("validate_purge_requests", requests.validate_purge_requests,
     requests.VALIDATE_PURGE_REQUESTS_SQL),
    ("request_impact", requests.request_impact, requests.REQUEST_IMPACT_SQL),
    ("merge_request_ranges", requests.merge_request_ranges, requests.MERGE_REQUEST_RANGES_SQL),
    ("pending_failed_ranges", requests.pending_failed_ranges, requests.PENDING_FAILED_RANGES_SQL),
    ("failure_summary", requests.failure_summary, requests.FAILURE_SUMMARY_SQL),
    ("run_purge_requests", requests.run_purge_requests, requests.RUN_PURGE_REQUESTS_SQL),
    ("resume_purge", requests.resume_purge, requests.RESUME_PURGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), render_sql(sql), root)
