"""Reading a table as stored, whole or projected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lethe.operators.cache import releasing
from lethe.sources.tables import scan_table as scan


@releasing
def scan_table(spark: SparkSession, root: str, name: str = "doc_icd10",
               columns=("icd_row_id", "doc_id", "dx_code")) -> DataFrame:
    """A named table with the listed columns in that order (all columns when ``None``)."""
    return scan(spark, root, name, list(columns) if columns is not None else None)


SCAN_TABLE_SQL = "SELECT icd_row_id, doc_id, dx_code FROM doc_icd10"
