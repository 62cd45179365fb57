"""Column expressions shared by many jobs."""

from lethe.functions.codes import (BARE_CODE_PATTERN, CODE_PATTERN, NOTICE_LINE_PATTERN,
                                   STRICT_CODE_PATTERN, canonical_code, code_category,
                                   strip_line_end, strip_ws, trimmed_upper)
from lethe.functions.timefmt import (console_datetime_text, date_literal, elapsed_seconds,
                                     seconds_crossed, ts_literal)

__all__ = [
    "BARE_CODE_PATTERN", "CODE_PATTERN", "NOTICE_LINE_PATTERN", "STRICT_CODE_PATTERN",
    "canonical_code", "code_category", "console_datetime_text", "date_literal",
    "elapsed_seconds", "seconds_crossed", "strip_line_end", "strip_ws", "trimmed_upper",
    "ts_literal",
]
