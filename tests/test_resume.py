"""Re-running jobs: streams resume from their checkpoint, merges and resumes are repeatable."""

from __future__ import annotations

from lethe.jobs import codes, render_sql, requests, streams
from lethe.operators import codes as C
from lethe.sources.tables import scan_table
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows


def test_failure_log_stream_resumes_without_repeats(spark, scratch):
    root = sf_dir("sf0.01")
    first = streams.stream_failed_batches(spark, root, state=scratch).count()
    again = streams.stream_failed_batches(spark, root, state=scratch)
    assert again.count() == first
    assert_same_rows(again, render_sql(streams.STREAM_FAILED_BATCHES_SQL), root)


def test_code_usage_stream_resumes_without_double_counting(spark, scratch):
    root = sf_dir("sf0.01")
    streams.stream_code_usage(spark, root, state=scratch).count()
    again = streams.stream_code_usage(spark, root, state=scratch)
    assert_same_rows(again, render_sql(streams.STREAM_CODE_USAGE_SQL), root)


def test_upsert_twice_gives_the_same_table(spark):
    root = sf_dir("odd")
    notice = C.parse_code_notice(scan_table(spark, root, "code_text").where("kind = 'notice'"),
                                 "2022-01-21")
    once = C.upsert_codes(scan_table(spark, root, "dx_codes"), notice)
    twice = C.upsert_codes(once, notice)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_resume_is_repeatable(spark):
    root = sf_dir("sf0.01")
    first = sorted(requests.resume_purge(spark, root).collect())
    assert first == sorted(requests.resume_purge(spark, root).collect())


def test_release_refuses_output_inside_inputs(spark):
    import pytest
    with pytest.raises(ValueError):
        codes.release_codes(spark, sf_dir("sf0.01"), out_dir=sf_dir("sf0.01") + "/release")


def test_description_file_is_one_sorted_text_file(spark, scratch):
    import glob
    import os
    codes.export_code_descriptions(spark, sf_dir("sf0.01"), out=f"{scratch}/desc").count()
    parts = glob.glob(os.path.join(scratch, "desc", "descriptions.txt", "part-*"))
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    assert lines == sorted(lines) and len(lines) == len(set(lines)) > 0
    # Written as plain text: no line is wrapped in quotes the way a CSV writer would.
    assert not any(line.startswith('"') for line in lines)
