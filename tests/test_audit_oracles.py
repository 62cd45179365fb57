"""Audit and code-usage jobs against SQL written independently for DuckDB."""

from __future__ import annotations

import pytest

from lethe.jobs import audits, render_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    ("orphan_rows", audits.orphan_rows, audits.ORPHAN_ROWS_SQL),
    ("dangling_code_links", audits.dangling_code_links, audits.DANGLING_CODE_LINKS_SQL),
    ("cross_document_links", audits.cross_document_links, audits.CROSS_DOCUMENT_LINKS_SQL),
    ("interrupted_purges", audits.interrupted_purges, audits.INTERRUPTED_PURGES_SQL),
    ("archive_consistency", audits.archive_consistency, audits.ARCHIVE_CONSISTENCY_SQL),
    ("duplicate_rows_report", audits.duplicate_rows_report, audits.DUPLICATE_ROWS_REPORT_SQL),
    ("status_counts", audits.status_counts, audits.STATUS_COUNTS_SQL),
    ("verify_purge", audits.verify_purge, audits.VERIFY_PURGE_SQL),
    ("normalize_dx_codes", audits.normalize_dx_codes, audits.NORMALIZE_DX_CODES_SQL),
    ("code_usage_counts", audits.code_usage_counts, audits.CODE_USAGE_COUNTS_SQL),
    ("top_dx_codes", audits.top_dx_codes, audits.TOP_DX_CODES_SQL),
    ("invalid_code_usage", audits.invalid_code_usage, audits.INVALID_CODE_USAGE_SQL),
    ("code_category_usage", audits.code_category_usage, audits.CODE_CATEGORY_USAGE_SQL),
    ("dedupe_codings", audits.dedupe_codings, audits.DEDUPE_CODINGS_SQL),
    ("coding_agreement", audits.coding_agreement, audits.CODING_AGREEMENT_SQL),
    ("redundant_cases", audits.redundant_cases, audits.REDUNDANT_CASES_SQL),
    ("doc_footprint", audits.doc_footprint, audits.DOC_FOOTPRINT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), render_sql(sql), root)
