"""Upkeep of the diagnosis code table and its pipe-delimited description files.

Code rows are matched by their trimmed, upper-cased code. Description files are read as text
lines: code, ``|``, upper-case description; everything after the first ``|`` is description, and
files are written as plain text, never as CSV, so pipes and quotes are not escaped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.codes import (BARE_CODE_PATTERN, NOTICE_LINE_PATTERN, STRICT_CODE_PATTERN,
                                   strip_line_end, strip_ws, trimmed_upper)
from lethe.functions.timefmt import date_literal

CODE_COLUMNS = ("diagnosis_code", "short_desc", "long_desc", "poa_exempt", "cc_type",
                "start_date", "termination_date", "invalid")


def valid_codes(codes: DataFrame) -> DataFrame:
    """Rows with no termination date and the invalid flag equal to 0, as stored.

    A null flag or any termination date, past or future, excludes a row; the start date is
    not looked at, so codes starting later are included.
    """
    return codes.where(F.col("termination_date").isNull() & (F.col("invalid") == 0))


def valid_codes_as_of(codes: DataFrame, as_of: date | str) -> DataFrame:
    """Rows in force on ``as_of``: valid flag, started, and not yet terminated."""
    day = date_literal(as_of)
    return codes.where((F.col("invalid") == 0) & (F.col("start_date") <= day)
                       & (F.col("termination_date").isNull() | (F.col("termination_date") > day)))


def _clean_line(col: str = "line"):
    return strip_ws(strip_line_end(F.col(col)))


def parse_code_notice(lines: DataFrame, start_date: date | str) -> DataFrame:
    """Code lines of release notices as code-table rows; prose and blank lines are dropped.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. A code line, once stripped of one
    trailing carriage return and surrounding white space, is a code, at least one space or
    tab, and a description. The code is upper-cased; both descriptions are the text as given.
    """
    clean = lines.select("file_name", "line_no", _clean_line().alias("__l"))
    hits = clean.where(F.col("__l").rlike(NOTICE_LINE_PATTERN))
    desc = strip_ws(F.regexp_extract("__l", NOTICE_LINE_PATTERN, 2))
    return hits.select(
        "file_name", "line_no",
        F.upper(F.regexp_extract("__l", NOTICE_LINE_PATTERN, 1)).alias("diagnosis_code"),
        desc.alias("short_desc"), desc.alias("long_desc"),
        F.lit(0).alias("poa_exempt"), F.lit(0).alias("cc_type"),
        date_literal(start_date).alias("start_date"),
        F.lit(None).cast("date").alias("termination_date"), F.lit(0).alias("invalid"))


def notice_rejects(lines: DataFrame) -> DataFrame:
    """Notice lines that look like a code but carry no description, for review."""
    clean = lines.select("file_name", "line_no", "line", _clean_line().alias("__l"))
    return clean.where(F.col("__l").rlike(BARE_CODE_PATTERN)).select(
        "file_name", "line_no", "line", F.lit("no_description").alias("reason"))


def code_rows(df: DataFrame) -> DataFrame:
    """The eight code-table columns, in table order."""
    return df.select(*CODE_COLUMNS)


def append_codes(codes: DataFrame, rows: DataFrame, skip_existing: bool = False) -> DataFrame:
    """The code table followed by ``rows``; omitted columns become null.

    With ``skip_existing`` a row is added only if its trimmed, upper-cased code is not in the
    table yet, and only the first row per code in ``(file_name, line_no)`` order.
    """
    new = rows
    if skip_existing:
        new = first_per_code(rows, ascending=True)
        known = codes.select(trimmed_upper("diagnosis_code").alias("__code")).distinct()
        new = new.join(known, trimmed_upper(new["diagnosis_code"]) == known["__code"], "left_anti")
    return codes.unionByName(code_rows(new), allowMissingColumns=True).select(*CODE_COLUMNS)


def first_per_code(rows: DataFrame, ascending: bool = True) -> DataFrame:
    """One notice row per trimmed, upper-cased code: the first (or last) by file and line."""
    pick = F.min_by if ascending else F.max_by
    order = F.struct("file_name", "line_no")
    keyed = rows.withColumn("__code", trimmed_upper("diagnosis_code"))
    fields = [c for c in rows.columns]
    chosen = keyed.groupBy("__code").agg(pick(F.struct(*fields), order).alias("__row"))
    return chosen.select(*[F.col(f"__row.{c}").alias(c) for c in fields])


def upsert_codes(codes: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge notice rows: refresh descriptions of codes in force, insert unknown codes.

    Per code the last notice row by ``(file_name, line_no)`` wins. Matching rows still in force
    get its descriptions; terminated rows are left alone; a code not in the table is inserted
    once. Applying the same rows again changes nothing.
    """
    winners = first_per_code(rows, ascending=False).select(
        trimmed_upper("diagnosis_code").alias("__code"), *CODE_COLUMNS)
    upd = winners.select("__code", F.col("short_desc").alias("__short"),
                         F.col("long_desc").alias("__long"))
    keyed = codes.withColumn("__code", trimmed_upper("diagnosis_code"))
    joined = keyed.join(upd, "__code", "left")
    live = F.col("__short").isNotNull() & F.col("termination_date").isNull()
    hit = F.col("__code").isNotNull() & live
    # A matched winner always carries a description, so a non-null __short marks a match.
    updated = joined.select(*[
        F.when(hit, F.col("__short")).otherwise(F.col(c)).alias(c) if c == "short_desc" else
        F.when(hit, F.col("__long")).otherwise(F.col(c)).alias(c) if c == "long_desc" else
        F.col(c) for c in CODE_COLUMNS])
    known = keyed.select("__code").distinct()
    inserted = winners.join(known, "__code", "left_anti").select(*CODE_COLUMNS)
    return updated.unionByName(inserted)


LINE_BREAK = r"[\r\n]"


def description_lines(codes: DataFrame) -> DataFrame:
    """Export lines of valid codes: code, ``|``, upper-case description; distinct.

    Descriptions that hold a line break give no line; ``line_break_rejects`` lists them."""
    valid = valid_codes(codes).where(~F.col("short_desc").rlike(LINE_BREAK))
    line = F.concat(trimmed_upper("diagnosis_code"), F.lit("|"), F.upper("short_desc"))
    return valid.select(line.alias("value")).distinct()


def line_break_rejects(codes: DataFrame) -> DataFrame:
    """Valid code rows whose description would break the one-line-per-code layout."""
    return valid_codes(codes).where(F.col("short_desc").rlike(LINE_BREAK))


def read_description_file(lines: DataFrame) -> DataFrame:
    """Description-file lines (``line`` column) without trailing CR and blank lines, with
    the line's code (text before the first pipe, trimmed and upper-cased) and description."""
    text = strip_line_end(F.col("line"))
    cleaned = lines.select(*[c for c in lines.columns if c != "line"], text.alias("line"))
    cleaned = cleaned.where(strip_ws("line") != "")
    before = F.substring_index("line", "|", 1)
    has_pipe = F.instr(F.col("line"), "|") > 0
    after = F.when(has_pipe, F.expr("substring(line, instr(line, '|') + 1)"))
    return cleaned.select("*", trimmed_upper(before).alias("code"), after.alias("description"))


def merge_code_descriptions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Existing description lines with released codes replaced and new codes added.

    ``existing`` has a ``line`` column; ``updates`` are notice rows, the last row per code by
    ``(file_name, line_no)`` winning. Lines of other codes are kept unchanged. Distinct lines.
    """
    winners = first_per_code(updates, ascending=False).select(
        trimmed_upper("diagnosis_code").alias("code"), "short_desc")
    parsed = read_description_file(existing)
    kept = parsed.join(winners.select("code"), "code", "left_anti").select(F.col("line").alias("value"))
    added = winners.select(F.concat("code", F.lit("|"), F.upper("short_desc")).alias("value"))
    return kept.unionByName(added).distinct()


def current_code_versions(codes: DataFrame) -> DataFrame:
    """One current row per trimmed, upper-cased code.

    Latest start date (null earliest) wins; ties prefer no termination date, then the later
    termination date, then the smallest descriptions and flags (nulls last). The choice is a
    ``min_by`` over a preference key, so it is combined inside each task before the shuffle and
    a code with very many rows never lands in one task whole.
    """
    epoch = F.lit("1970-01-01").cast("date")

    def later_first(c: str) -> list:
        return [F.col(c).isNull(), -F.datediff(F.col(c), epoch)]

    def smaller_first(c: str) -> list:
        return [F.col(c).isNull(), F.col(c)]

    preference = F.struct(*later_first("start_date"), F.col("termination_date").isNotNull(),
                          *later_first("termination_date"), *smaller_first("short_desc"),
                          *smaller_first("long_desc"), *smaller_first("invalid"),
                          *smaller_first("poa_exempt"), *smaller_first("cc_type"))
    keyed = codes.withColumn("__code", trimmed_upper("diagnosis_code"))
    best = keyed.groupBy("__code").agg(F.min_by(F.struct(*CODE_COLUMNS[1:]), preference)
                                       .alias("__row"))
    return best.select(F.col("__code").alias("diagnosis_code"),
                       *[F.col(f"__row.{c}").alias(c) for c in CODE_COLUMNS[1:]])


# Format and consistency rules of the code table, in reporting order.
CODE_RULES = ("bad_code", "missing_desc", "bad_char", "bad_dates", "null_flag")


def code_rule_checks(codes: DataFrame) -> DataFrame:
    """``codes`` with ``rules``: the array of rules each row breaks (empty when clean)."""
    bad_char = F.col("short_desc").rlike("[|\\r\\n]") | F.col("long_desc").rlike("[|\\r\\n]")
    checks = [
        ("bad_code", ~F.coalesce(F.col("diagnosis_code").rlike(STRICT_CODE_PATTERN), F.lit(False))),
        ("missing_desc", F.col("short_desc").isNull()),
        ("bad_char", F.coalesce(bad_char, F.lit(False))),
        ("bad_dates", F.coalesce(F.col("termination_date") < F.col("start_date"), F.lit(False))),
        ("null_flag", F.col("invalid").isNull()),
    ]
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return codes.withColumn("rules", F.filter(arr, lambda x: x.isNotNull()))


def validate_code_table(codes: DataFrame) -> DataFrame:
    """One row per broken rule per row: code as stored, start date, rule."""
    checked = code_rule_checks(codes)
    return checked.select("diagnosis_code", "start_date", F.explode("rules").alias("rule"))


def notice_conflicts(notice: DataFrame, codes: DataFrame) -> DataFrame:
    """Notice rows naming an existing code whose description differs (trimmed, case-folded)."""
    table = codes.select(trimmed_upper("diagnosis_code").alias("__code"),
                         F.col("short_desc").alias("table_desc"))
    joined = notice.join(table, notice["diagnosis_code"] == table["__code"])
    same = F.lower(strip_ws("short_desc")) == F.lower(strip_ws("table_desc"))
    return joined.where(~F.coalesce(same, F.lit(False))).select(
        "file_name", "line_no", "diagnosis_code", F.col("short_desc").alias("notice_desc"),
        "table_desc")


def description_drift(file_lines: DataFrame, codes: DataFrame, file_names) -> DataFrame:
    """Per description file and code: missing in the file, missing in the table, or differing.

    ``file_lines`` has ``file_name`` and ``line``; ``file_names`` lists the files to compare
    (a handful), so a table code missing from a file is found per file without pairing every
    code with every file.
    """
    parsed = read_description_file(file_lines).select("file_name", "code", "description")
    valid = valid_codes(codes).where(F.col("short_desc").isNotNull())
    table = valid.select(trimmed_upper("diagnosis_code").alias("code"),
                         F.upper("short_desc").alias("description")).distinct()
    table_codes = table.select("code").distinct()
    file_codes = parsed.select("file_name", "code").distinct()
    exact = parsed.join(table, ["code", "description"]).select("file_name", "code").distinct()
    missing_in_table = file_codes.join(table_codes, "code", "left_anti").select(
        "file_name", "code", F.lit("missing_in_table").alias("issue"))
    differs = (file_codes.join(table_codes, "code", "left_semi")
               .join(exact, ["file_name", "code"], "left_anti")
               .select("file_name", "code", F.lit("differs").alias("issue")))
    out = missing_in_table.unionByName(differs)
    for name in file_names:
        in_file = file_codes.where(F.col("file_name") == name).select("code")
        missing = table_codes.join(in_file, "code", "left_anti").select(
            F.lit(name).alias("file_name"), "code", F.lit("missing_in_file").alias("issue"))
        out = out.unionByName(missing)
    return out.select("file_name", F.col("code").alias("diagnosis_code"), "issue")
