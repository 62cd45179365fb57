"""Reading tables and writing results."""

from lethe.sources.sinks import (append_table, check_output_path, path_exists, write_tables,
                                 write_text_lines)
from lethe.sources.tables import (ALL_TABLES, CODE_TABLES, DOCUMENT_TABLES, RUN_TABLES,
                                  load_tables, scan_table, table_path)

__all__ = [
    "ALL_TABLES", "CODE_TABLES", "DOCUMENT_TABLES", "RUN_TABLES", "append_table",
    "check_output_path", "load_tables", "path_exists", "scan_table", "table_path",
    "write_tables", "write_text_lines",
]
