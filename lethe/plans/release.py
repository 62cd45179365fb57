"""Applying a code release: notices in, new code table and description file out.

Order of work: parse the notice lines, add codes the table does not know yet (the first notice
row per code), merge the description file (the last notice row per code wins), write both to
a new folder, and return the new valid set read back from the written table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lethe.operators import codes as C
from lethe.sources.sinks import check_output_path, write_tables, write_text_lines


@dataclass
class Release:
    code_table: str
    description_file: str
    rejected_lines: str
    valid: DataFrame


def release_codes(spark: SparkSession, codes: DataFrame, notice_lines: DataFrame,
                  description_lines: DataFrame, start_date: date | str, out_dir: str,
                  inputs: Iterable[str] = ()) -> Release:
    check_output_path(spark, out_dir, inputs)
    notice = C.parse_code_notice(notice_lines, start_date)
    table = C.append_codes(codes, notice, skip_existing=True)
    merged = C.merge_code_descriptions(description_lines, notice)
    paths = write_tables(spark, {"dx_codes": table,
                                 "rejected_lines": C.notice_rejects(notice_lines)},
                         f"{out_dir}/tables", inputs)
    desc_path = write_text_lines(spark, merged.orderBy("value").coalesce(1),
                                 f"{out_dir}/descriptions.txt", inputs)
    valid = C.valid_codes(spark.read.parquet(paths["dx_codes"]))
    return Release(paths["dx_codes"], desc_path, paths["rejected_lines"], valid)
