"""Code-table jobs against SQL written independently for DuckDB."""

from __future__ import annotations

import pytest

from lethe.jobs import codes, render_sql
from lethe.operators.code_versions import apply_code_delivery, code_table_diff
from lethe.operators.codes import parse_code_notice, valid_codes_as_of
from lethe.sources.tables import scan_table
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    ("valid_codes", codes.valid_codes, codes.VALID_CODES_SQL),
    ("valid_codes_as_of", codes.valid_codes_as_of, codes.VALID_CODES_AS_OF_SQL),
    ("parse_code_notice", codes.parse_code_notice, codes.PARSE_CODE_NOTICE_SQL),
    ("append_codes", codes.append_codes, codes.APPEND_CODES_SQL),
    ("upsert_codes", codes.upsert_codes, codes.UPSERT_CODES_SQL),
    ("export_code_descriptions", codes.export_code_descriptions,
     codes.EXPORT_CODE_DESCRIPTIONS_SQL),
    ("merge_code_descriptions", codes.merge_code_descriptions, codes.MERGE_CODE_DESCRIPTIONS_SQL),
    ("release_codes", codes.release_codes, codes.RELEASE_CODES_SQL),
    ("current_code_versions", codes.current_code_versions, codes.CURRENT_CODE_VERSIONS_SQL),
    ("validate_code_table", codes.validate_code_table, codes.VALIDATE_CODE_TABLE_SQL),
    ("description_drift", codes.description_drift, codes.DESCRIPTION_DRIFT_SQL),
    ("code_table_diff", codes.code_table_diff, codes.CODE_TABLE_DIFF_SQL),
    ("apply_code_delivery", codes.apply_code_delivery, codes.APPLY_CODE_DELIVERY_SQL),
    ("release_impact", codes.release_impact, codes.RELEASE_IMPACT_SQL),
    ("notice_conflicts", codes.notice_conflicts, codes.NOTICE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), render_sql(sql), root)


def test_swapped_versions_swap_added_and_terminated(spark):
    old, new = (scan_table(spark, sf_dir("sf0.01"), name) for name in ("dx_codes", "dx_codes_next"))
    there = {r[0]: r[1] for r in code_table_diff(old, new).collect()}
    back = {r[0]: r[1] for r in code_table_diff(new, old).collect()}
    swap = {"added": "terminated", "terminated": "added", "description_changed": "description_changed"}
    assert there and {code: swap[change] for code, change in there.items()} == back
    assert code_table_diff(old, old).collect() == []


def test_delivery_applies_once_and_keeps_history(spark):
    old, new = (scan_table(spark, sf_dir("odd"), name) for name in ("dx_codes", "dx_codes_next"))
    once = apply_code_delivery(old, new, "2022-10-01").cache()
    assert once.count() > old.count()
    assert code_table_diff(once, new).isEmpty()
    again = apply_code_delivery(once, new, "2022-10-02")
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()
    for day in ("2020-06-01", "2022-09-30"):
        then, now = (valid_codes_as_of(codes, day).drop("termination_date") for codes in (old, once))
        assert not then.isEmpty() and then.exceptAll(now).isEmpty() and now.exceptAll(then).isEmpty()


def test_descriptions_may_hold_any_character(spark):
    """Made-up code lines whose descriptions hold characters that some readers take for line ends."""
    texts = ["one\rtwo", "one\x85two", "one\u2028two"]
    lines = spark.createDataFrame([("n", i, f"Z0{i}.1 {t}\r") for i, t in enumerate(texts)], "file_name string, line_no int, line string")
    parsed = parse_code_notice(lines, "2022-01-21")
    assert [r["short_desc"] for r in parsed.orderBy("line_no").collect()] == texts


def test_merged_file_keeps_lines_with_an_inner_carriage_return(spark, tmp_path):
    """The kept line of a made-up description file comes back as one line."""
    rows = [("desc/a.txt", 1, "A00.0|FIRST\rSECOND", "desc"), ("notices/a.txt", 1, "B00.0 New code", "notice")]
    spark.createDataFrame(rows, "file_name string, line_no int, line string, kind string").write.parquet(f"{tmp_path}/in/code_text.parquet")
    merged = codes.merge_code_descriptions(spark, f"{tmp_path}/in", file_name="desc/a.txt", out=f"{tmp_path}/out/merged.txt")
    assert sorted(r[0] for r in merged.collect()) == ["A00.0|FIRST\rSECOND", "B00.0|NEW CODE"]
