"""Reading the document and code tables.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Reads are lazy: selecting columns
and filtering later lets Catalyst prune the scan's columns and push range filters into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Document tables touched by a purge, root first.
DOCUMENT_TABLES = ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp",
                   "gsp_history", "audit_result")
# Logs and requests around a purge run.
RUN_TABLES = ("archive_log", "purge_requests", "purge_attempts")
# Reference code tables.
CODE_TABLES = ("dx_codes", "dx_codes_next", "code_text")
ALL_TABLES = DOCUMENT_TABLES + RUN_TABLES + CODE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a named table, whole or projected to ``columns`` in the order given.

    Values are returned exactly as stored: nothing is trimmed, re-cased, de-duplicated or
    filtered. A projection becomes the scan's read schema, so unread columns cost nothing.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"{name} has no column(s) {missing}")
        df = df.select(*columns)
    return df


def load_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Lazily open several tables of one folder, keyed by name."""
    return {name: scan_table(spark, root, name) for name in names}
