"""Key, delete and purge jobs against SQL written independently for DuckDB."""

from __future__ import annotations

import pytest

from lethe.jobs import deletes, keys, purge, render_sql, tables
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    ("scan_table", tables.scan_table, tables.SCAN_TABLE_SQL),
    ("select_key_range", keys.select_key_range, keys.SELECT_KEY_RANGE_SQL),
    ("count_keys", keys.count_keys, keys.COUNT_KEYS_SQL),
    ("assign_batches", keys.assign_batches, keys.ASSIGN_BATCHES_SQL),
    ("batch_bounds", keys.batch_bounds, keys.BATCH_BOUNDS_SQL),
    ("purge_progress", keys.purge_progress, keys.PURGE_PROGRESS_SQL),
    ("next_batch", keys.next_batch, keys.NEXT_BATCH_SQL),
    ("remaining_keys", keys.remaining_keys, keys.REMAINING_KEYS_SQL),
    ("expand_group_keys", keys.expand_group_keys, keys.EXPAND_GROUP_KEYS_SQL),
    ("log_failed_batches", keys.log_failed_batches, keys.LOG_FAILED_BATCHES_SQL),
    ("delete_by_key", deletes.delete_by_key, deletes.DELETE_BY_KEY_SQL),
    ("delete_via_parent", deletes.delete_via_parent, deletes.DELETE_VIA_PARENT_SQL),
    ("delete_via_any_parent", deletes.delete_via_any_parent, deletes.DELETE_VIA_ANY_PARENT_SQL),
    ("delete_via_parent_pair", deletes.delete_via_parent_pair, deletes.DELETE_VIA_PARENT_PAIR_SQL),
    ("delete_if_parent_exists", deletes.delete_if_parent_exists,
     deletes.DELETE_IF_PARENT_EXISTS_SQL),
    ("delete_if_siblings_exist", deletes.delete_if_siblings_exist,
     deletes.DELETE_IF_SIBLINGS_EXIST_SQL),
    ("delete_by_composite_key", deletes.delete_by_composite_key,
     deletes.DELETE_BY_COMPOSITE_KEY_SQL),
    ("delete_via_bridge", deletes.delete_via_bridge, deletes.DELETE_VIA_BRIDGE_SQL),
    ("delete_via_chain", deletes.delete_via_chain, deletes.DELETE_VIA_CHAIN_SQL),
    ("delete_by_derived_keys", deletes.delete_by_derived_keys, deletes.DELETE_BY_DERIVED_KEYS_SQL),
    ("mark_status", purge.mark_status, purge.MARK_STATUS_SQL),
    ("stamp_deleted_date", purge.stamp_deleted_date, purge.STAMP_DELETED_DATE_SQL),
    ("purge_impact", purge.purge_impact, purge.PURGE_IMPACT_SQL),
    ("purge_range", purge.purge_range, purge.PURGE_RANGE_SQL),
    ("purge_with_audit", purge.purge_with_audit, purge.PURGE_WITH_AUDIT_SQL),
    ("purge_document", purge.purge_document, purge.PURGE_DOCUMENT_SQL),
    ("purge_archived", purge.purge_archived, purge.PURGE_ARCHIVED_SQL),
    ("write_survivors", purge.write_survivors, purge.WRITE_SURVIVORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), render_sql(sql), root)
