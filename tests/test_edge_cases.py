"""Edge cases of keys, deletes, updates, batches and code text, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lethe.functions.codes import canonical_code
from lethe.functions.timefmt import console_datetime_text, seconds_crossed, ts_literal
from lethe.operators import deletes as D
from lethe.operators.codes import (description_lines, merge_code_descriptions, parse_code_notice,
                                   valid_codes)
from lethe.operators.intervals import count_in_ranges, first_cover, merge_ranges
from lethe.operators.joins import key_set
from lethe.operators.keys import (assign_batches, count_keys, purge_progress, batch_bounds,
                                  range_keys, select_key_range, expand_group_keys)
from lethe.operators.ordered import prefix_scan
from lethe.operators.packing import greedy_batches
from lethe.operators.updates import log_failed_batches, mark_status

BIG = 2 ** 40  # ids beyond 32 bits must work


@pytest.fixture()
def master(spark):
    rows = [(BIG + i, 1) for i in (1, 2, 3, 5, 8, 13)] + [(BIG + 100, None)]
    return spark.createDataFrame(rows, "doc_id long, status int")


def ids(df, col="doc_id"):
    return sorted(r[col] for r in df.collect())


def test_key_range_reads_root_only_and_handles_bounds(spark, master):
    assert ids(select_key_range(master, BIG + 2, BIG + 8)) == [BIG + 2, BIG + 3, BIG + 5, BIG + 8]
    assert ids(select_key_range(master, BIG + 8, BIG + 2)) == []
    assert ids(select_key_range(master, None, BIG + 8)) == []
    assert ids(select_key_range(master, BIG + 5, BIG + 5)) == [BIG + 5]
    assert ids(select_key_range(master, BIG + 4, BIG + 4)) == []


def test_delete_by_key_keeps_orphans_nulls_and_repeats(spark, master):
    child = spark.createDataFrame(
        [(BIG + 2, "a"), (BIG + 2, "a"), (BIG + 4, "orphan in range"), (None, "null"),
         (BIG + 50, "outside")], "doc_id long, v string")
    keys = range_keys(master, BIG + 1, BIG + 10)
    survivors = D.delete_by_key(child, keys).collect()
    assert sorted(r.v for r in survivors) == ["null", "orphan in range", "outside"]
    deleted = D.doomed_by_key(keys).matching(child).count()
    assert deleted + len(survivors) == child.count()
    assert D.delete_by_key(D.delete_by_key(child, keys), keys).count() == len(survivors)


def test_large_key_sets_take_the_shuffled_path(spark, master):
    spark.conf.set("lethe.join.broadcastBytes", "1")
    try:
        child = spark.createDataFrame([(BIG + i % 20, i) for i in range(200)] + [(None, -1)],
                                      "doc_id long, v int")
        keys = range_keys(master, BIG + 1, BIG + 10)
        assert not keys.broadcastable
        survivors = D.delete_by_key(child, keys)
        expected = [r for r in child.collect()
                    if r.doc_id is None or r.doc_id - BIG not in (1, 2, 3, 5, 8)]
        assert sorted(r.v for r in survivors.collect()) == sorted(r.v for r in expected)
    finally:
        spark.conf.unset("lethe.join.broadcastBytes")


def test_pair_rule_needs_one_document_for_both_parents(spark, master):
    keys = range_keys(master, BIG + 1, BIG + 10)
    a = spark.createDataFrame([(10, BIG + 1), (11, BIG + 2), (12, BIG + 50)],
                              "cpt_row_id long, doc_id long")
    b = spark.createDataFrame([(20, BIG + 1), (21, BIG + 3), (22, BIG + 50)],
                              "icd_row_id long, doc_id long")
    links = spark.createDataFrame(
        [(10, 20, "same purged doc"), (10, 20, "same purged doc"), (11, 21, "two purged docs"),
         (12, 22, "same kept doc"), (10, None, "no diagnosis"), (99, 20, "missing parent")],
        "cpt_row_id long, icd_row_id long, note string")
    out = D.delete_via_parent_pair(links, a, b, keys, ("cpt_row_id", "icd_row_id"))
    assert sorted(r.note for r in out.collect()) == [
        "missing parent", "no diagnosis", "same kept doc", "two purged docs"]


def test_parent_exists_and_siblings_rules(spark, master):
    keys = range_keys(master, BIG + 1, BIG + 10)
    gsp = spark.createDataFrame(
        [(1, BIG + 1, BIG + 50), (2, BIG + 1, BIG + 13), (3, BIG + 2, None), (4, BIG + 3, BIG + 77)],
        "gsp_id long, doc_id long, gsp_group_id long")
    out = D.delete_if_parent_exists(gsp, master, keys, "gsp_group_id", "doc_id")
    # Head outside the range but existing: deleted; null head or missing head: kept.
    assert ids(out, "gsp_id") == [1, 3, 4]
    cpt = spark.createDataFrame([(BIG + 1, 1), (BIG + 2, 2), (BIG + 3, 3)], "doc_id long, n int")
    icd = spark.createDataFrame([(BIG + 1,), (BIG + 2,)], "doc_id long")
    audit = spark.createDataFrame([(BIG + 1,), (BIG + 3,)], "doc_id long")
    kept = D.delete_if_siblings_exist(cpt, [icd, audit], keys)
    assert sorted(r.n for r in kept.collect()) == [2, 3]


def test_group_expansion_is_one_hop(spark, master):
    keys = range_keys(master, BIG + 1, BIG + 1)
    gsp = spark.createDataFrame(
        [(1, BIG + 1, None), (2, BIG + 200, BIG + 1), (3, BIG + 300, BIG + 200), (2, BIG + 1, None)],
        "gsp_id long, doc_id long, gsp_group_id long")
    assert ids(expand_group_keys(gsp, keys), "gsp_id") == [1, 2]


def test_composite_key_needs_both_columns(spark, master):
    keys = range_keys(master, BIG + 1, BIG + 10)
    parent = spark.createDataFrame([(BIG + 1, 1), (BIG + 2, None)], "doc_id long, line_no int")
    icd = spark.createDataFrame([(BIG + 1, 1, "a"), (BIG + 1, 2, "b"), (BIG + 2, None, "c")],
                                "doc_id long, seq int, v string")
    out = D.delete_by_composite_key(icd, parent, keys, [("doc_id", "doc_id"), ("seq", "line_no")])
    assert sorted(r.v for r in out.collect()) == ["b", "c"]


def test_mark_status_soft_delete(spark, master):
    marked = mark_status(master, BIG + 1, BIG + 3, "archive")
    got = {r.doc_id: r.status for r in marked.collect()}
    assert got[BIG + 1] == got[BIG + 3] == -25 and got[BIG + 5] == 1 and got[BIG + 100] is None
    assert sorted(mark_status(marked, BIG + 1, BIG + 3, "archive").collect()) == sorted(marked.collect())
    with pytest.raises(ValueError):
        mark_status(master, 1, 2, "other")


def test_batches_follow_rank_not_id_gaps(spark, master):
    batched = assign_batches(select_key_range(master, BIG, BIG + 100), 2)
    assert [r.batch_no for r in batched.orderBy("doc_id").collect()] == [0, 0, 1, 1, 2, 2, 3]
    with pytest.raises(ValueError):
        assign_batches(master.select("doc_id"), 0)
    bounds = batch_bounds(batched)
    run_ts = dt.datetime(2022, 1, 25, 2, 44, 14)
    last = purge_progress(bounds, run_ts).orderBy(F.col("batch_no").desc()).first()
    assert last.done == last.total == 7
    assert last.message == "CLEANED 7 out of 7 document(s) StartTime= Jan 25 2022  2:44AM"


def test_count_message_and_empty_range(spark, master):
    row = count_keys(select_key_range(master, BIG + 9, BIG + 1), BIG + 9, BIG + 1).collect()
    assert len(row) == 1 and row[0].total == 0
    assert row[0].message == (f"Total number of documents in range ({BIG + 9} - {BIG + 1}) "
                              "to delete:   0 ")


def test_time_text_and_second_boundaries(spark):
    df = spark.range(1).select(
        console_datetime_text(ts_literal("2022-12-05 13:07:00")).alias("a"),
        console_datetime_text(ts_literal("2022-01-01 00:00:00")).alias("b"),
        seconds_crossed(ts_literal("2022-01-01 00:00:00.900"),
                        ts_literal("2022-01-01 00:00:01.100")).alias("c"))
    r = df.first()
    assert (r.a, r.b, r.c) == ("Dec  5 2022  1:07PM", "Jan  1 2022 12:00AM", 1)


def test_failure_log_keeps_message_text(spark):
    # Made-up attempts for the test, one with a non-ASCII error message.
    attempts = spark.createDataFrame(
        [(1, 2, 3, 10, 20, dt.datetime(2022, 1, 1, 0, 0, 0, 900000),
          dt.datetime(2022, 1, 1, 0, 0, 2, 100000), "écriture échouée"),
         (2, 1, 3, 10, 20, dt.datetime(2022, 1, 1), None, "stopped"),
         (3, 7, 3, 10, 20, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1), None)],
        "attempt_id long, script short, doc_count int, min_doc_id long, max_doc_id long, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, error_message string")
    rows = {r.attempt_id: r for r in log_failed_batches(attempts).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].info_message == "écriture échouée" and rows[1].duration == 2
    assert rows[1].script_name == "spArchivedDeleteArchiveDocs_II" and rows[2].duration is None


def test_canonical_code_laws(spark):
    df = spark.createDataFrame([(" z28310 ",), ("Z28.310",), ("b03",), ("  ",), (None,)], "c string")
    once = df.select(canonical_code("c").alias("x"))
    twice = once.select(canonical_code("x").alias("x"))
    assert [r.x for r in once.collect()] == ["Z28.310", "Z28.310", "B03", None, None]
    assert [r.x for r in twice.collect()] == [r.x for r in once.collect()]


def test_release_notice_golden_example(spark):
    # The three codes of a published code release notice, with prose around them.
    lines = spark.createDataFrame(
        [("n.txt", 1, "The new codes are:"), ("n.txt", 2, "Z28.310    Unvaccinated for COVID-19"),
         ("n.txt", 3, "Z28.311    Partially vaccinated for COVID-19\r"),
         ("n.txt", 4, "Z28.39     Other underimmunization status"), ("n.txt", 5, ""),
         ("n.txt", 6, "Z28.40")], "file_name string, line_no int, line string")
    rows = parse_code_notice(lines, dt.date(2022, 1, 21)).collect()
    assert [(r.diagnosis_code, r.short_desc, r.long_desc, r.poa_exempt, r.invalid) for r in rows] == [
        ("Z28.310", "Unvaccinated for COVID-19", "Unvaccinated for COVID-19", 0, 0),
        ("Z28.311", "Partially vaccinated for COVID-19", "Partially vaccinated for COVID-19", 0, 0),
        ("Z28.39", "Other underimmunization status", "Other underimmunization status", 0, 0)]
    codes = parse_code_notice(lines, dt.date(2022, 1, 21)).drop("file_name", "line_no")
    assert sorted(r.value for r in description_lines(codes).collect()) == [
        "Z28.310|UNVACCINATED FOR COVID-19", "Z28.311|PARTIALLY VACCINATED FOR COVID-19",
        "Z28.39|OTHER UNDERIMMUNIZATION STATUS"]
    existing = spark.createDataFrame([("Z28.39|OLD TEXT\r",), ("",), ("A00|KEEP|ME",)], "line string")
    merged = merge_code_descriptions(existing, parse_code_notice(lines, "2022-01-21"))
    assert sorted(r.value for r in merged.collect()) == [
        "A00|KEEP|ME", "Z28.310|UNVACCINATED FOR COVID-19",
        "Z28.311|PARTIALLY VACCINATED FOR COVID-19", "Z28.39|OTHER UNDERIMMUNIZATION STATUS"]


def test_valid_codes_ignore_start_date(spark):
    codes = spark.createDataFrame(
        [("A01", dt.date(2099, 1, 1), None, 0), ("A02", dt.date(2000, 1, 1), dt.date(2099, 1, 1), 0),
         ("A03", dt.date(2000, 1, 1), None, None), ("A04", dt.date(2000, 1, 1), None, 1)],
        "diagnosis_code string, start_date date, termination_date date, invalid int")
    assert [r.diagnosis_code for r in valid_codes(codes).collect()] == ["A01"]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ordered_scan_matches_sequential(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randint(0, 10 ** 6), rnd.randint(-5, 50)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, v long")
    for parts in (1, 5):
        got = prefix_scan(df, ["k", "v"], "v", "s", "sum", parts=parts).orderBy("k", "v").collect()
        exp, acc = [], 0
        for k, v in sorted(rows):
            acc += v
            exp.append(acc)
        assert [r.s for r in got] == exp
        mx = prefix_scan(df, ["k", "v"], "v", "m", "max", inclusive=False, parts=parts)
        got_max = [r.m for r in mx.orderBy("k", "v").collect()]
        exp_max, best = [], -(2 ** 63)
        for k, v in sorted(rows):
            exp_max.append(best)
            best = max(best, v)
        assert got_max == exp_max


@pytest.mark.parametrize("seed", [4, 5])
def test_interval_operators_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    points = sorted(rnd.sample(range(0, 500), 120))
    ranges = []
    for i in range(30):
        a = rnd.randint(-10, 510)
        ranges.append((i, rnd.randint(0, 999), None if rnd.random() < 0.1 else a,
                       a + rnd.randint(-5, 80)))
    P = spark.createDataFrame([(p,) for p in points] + [(None,)], "doc_id long")
    R = spark.createDataFrame(ranges, "request_id long, prio long, min_doc_id long, max_doc_id long")
    good = [(i, pr, a, b) for i, pr, a, b in ranges if a is not None and b is not None and a <= b]
    first = {}
    for p in points:
        cover = [(pr, i) for i, pr, a, b in good if a <= p <= b]
        if cover:
            first[p] = min(cover)[1]
    assert {r.doc_id: r.request_id for r in first_cover(P, R).collect()} == first
    assert {r.request_id: r.n for r in count_in_ranges(P, R).collect()} == {
        i: sum(a <= p <= b for p in points) for i, _, a, b in good}
    merged, exp = sorted((r.lo, r.hi, r.requests) for r in merge_ranges(R).collect()), []
    for _, _, a, b in sorted(good, key=lambda g: (g[2], g[3])):
        if exp and a <= exp[-1][1] + 1:
            exp[-1] = (exp[-1][0], max(exp[-1][1], b), exp[-1][2] + 1)
        else:
            exp.append((a, b, 1))
    assert merged == exp


@pytest.mark.parametrize("seed,budget", [(6, 50), (7, 10), (8, 1)])
def test_weight_bounded_batches_match_greedy(spark, seed, budget):
    rnd = random.Random(seed)
    weights = [(BIG + i * 3, rnd.choice([0, 1, 2, 5, 9, 30, 70])) for i in range(150)]
    got = {r.doc_id: r.batch_no for r in greedy_batches(
        spark.createDataFrame(weights, "doc_id long, weight long"), budget).collect()}
    exp, batch, cur = {}, 0, None
    for doc, w in weights:
        if cur is None:
            cur = w
        elif cur + w <= budget:
            cur += w
        else:
            batch, cur = batch + 1, w
        exp[doc] = batch
    assert got == exp


def test_key_sets_drop_nulls_and_repeats(spark):
    ks = key_set(spark.createDataFrame([(1,), (1,), (None,), (3,)], "k long"), "k")
    assert ks.count == 2 and (ks.lo, ks.hi) == (1, 3)


def test_counts_in_ranges_that_end_inside_and_between_blocks(spark):
    """Ranges within one block of ids, over many, at the borders of 64-bit ids, and with nothing in them."""
    lowest, highest = -(2 ** 63), 2 ** 63 - 1
    ids = [lowest, lowest, -4097, -4096, -1, 0, 1, 4095, 4096, 4096, 9000, 50_000, 123_456, highest, None]
    ranges = [(0, lowest, highest), (1, 0, 4095), (2, 4096, 4096), (3, -5000, 60_000), (4, 10_000, 20_000), (5, 1, 0),
              (6, highest, highest), (7, lowest, -4097), (8, None, 5), (9, 9001, 123_455)]
    found = count_in_ranges(spark.createDataFrame([(i,) for i in ids], "doc_id long"),
                            spark.createDataFrame(ranges, "request_id long, min_doc_id long, max_doc_id long"))
    assert {r.request_id: r.n for r in found.collect()} == {
        n: sum(i is not None and lo <= i <= hi for i in ids) for n, lo, hi in ranges if lo is not None and lo <= hi}


def test_first_cover_of_ids_far_from_any_range_end(spark):
    """Whole blocks of ids inside a range, inside two and in none, beside ids at the range ends."""
    ids = [-9000, 0, 4096, 5000, 5000, 20_000, 20_001, 50_000, 70_000, 99_999, 100_000, 200_000, None]
    ranges = [(1, 3, 0, 100_000), (2, 1, 30_000, 69_999), (3, 2, 60_000, 70_000), (4, 0, 9, 8)]
    found = first_cover(spark.createDataFrame([(i,) for i in ids], "doc_id long"),
                        spark.createDataFrame(ranges, "request_id long, prio long, min_doc_id long, max_doc_id long"))
    expected = [(i, min((p, n) for n, p, lo, hi in ranges if lo <= i <= hi)[1])
                for i in ids if i is not None and any(lo <= i <= hi for _, _, lo, hi in ranges)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
