"""Streaming jobs: the caught-up result equals SQL over the whole table, whatever the arrival."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from lethe.jobs import render_sql, streams
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    ("stream_failed_batches", streams.stream_failed_batches, streams.STREAM_FAILED_BATCHES_SQL),
    ("stream_code_usage", streams.stream_code_usage, streams.STREAM_CODE_USAGE_SQL),
    ("stream_code_releases", streams.stream_code_releases, streams.STREAM_CODE_RELEASES_SQL),
    ("stream_purge_requests", streams.stream_purge_requests, streams.STREAM_PURGE_REQUESTS_SQL),
]
TABLE = {"stream_failed_batches": "purge_attempts", "stream_code_usage": "doc_icd10",
         "stream_code_releases": "code_text", "stream_purge_requests": "purge_requests"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), render_sql(sql), root)


def _shuffled_copy(src_root: str, dst_root: str, table: str, parts: int, seed: int) -> None:
    """A copy of the tables where ``table`` arrives as shuffled parts, one part sent twice."""
    os.makedirs(dst_root)
    for name in os.listdir(src_root):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            os.symlink(os.path.join(src_root, name), os.path.join(dst_root, name))
    rows = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    folder = os.path.join(dst_root, f"{table}.parquet")
    os.makedirs(folder)
    step = max(1, len(order) // parts)
    chunks = [order[i:i + step] for i in range(0, len(order), step)]
    chunks.append(chunks[0])
    for i, chunk in enumerate(chunks):
        pq.write_table(rows.take(chunk), os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_ignores_arrival_order_and_repeats(spark, tmp_path, name, job, sql):
    root = sf_dir("sf0.01")
    copy = str(tmp_path / "tables")
    _shuffled_copy(root, copy, TABLE[name], parts=4, seed=11)
    result = job(spark, copy, max_files_per_trigger=1)
    assert_same_rows(result, render_sql(sql), root)
