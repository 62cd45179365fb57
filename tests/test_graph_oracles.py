"""Membership-graph and weighted-batch jobs against SQL written independently for DuckDB."""

from __future__ import annotations

import pytest

from lethe.jobs import graph, render_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    ("group_closure", graph.group_closure, graph.GROUP_CLOSURE_SQL),
    ("purge_group_closure", graph.purge_group_closure, graph.PURGE_GROUP_CLOSURE_SQL),
    ("balanced_batches", graph.balanced_batches, graph.BALANCED_BATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), render_sql(sql), root)
