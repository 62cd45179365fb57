"""Sample parameters of the jobs, and filling SQL templates with them."""

from __future__ import annotations

from datetime import date, datetime

# Example parameters: a range of a thousand document ids, a wider range for estimates, the run
# time and release date of the documented code release, the usual batch size, and what an archive
# run takes and a restore brings back; the date of the next full code delivery; a document set to
# copy and the copy's name.
SAMPLE = {
    "lo": 600000100,
    "hi": 600001099,
    "wide_hi": 600100099,
    "batch_size": 100,
    "run_ts": datetime(2022, 1, 25, 2, 44, 14),
    "start_date": date(2022, 1, 21),
    "as_of": date(2022, 4, 1),
    "desc_file": "desc/primary.txt",
    "budget": 5000,
    "top_n": 20,
    "closed_statuses": (7, 9, 12),
    "closed_before": datetime(2021, 7, 1),
    "restored_set": "ED-2021",
    "delivery_date": date(2022, 10, 1),
    "copied_set": "ED-2021",
    "copy_name": "ED-2021-TRIAL",
}


def render_sql(template: str, **overrides) -> str:
    """Fill ``{name}`` placeholders with sample parameters (or ``overrides``) as SQL literals."""
    values = dict(SAMPLE)
    values.update(overrides)
    literal = {}
    for key, value in values.items():
        if isinstance(value, datetime):
            literal[key] = f"TIMESTAMP '{value.isoformat(sep=' ')}'"
        elif isinstance(value, date):
            literal[key] = f"DATE '{value.isoformat()}'"
        elif isinstance(value, str):
            literal[key] = "'" + value.replace("'", "''") + "'"
        else:
            literal[key] = str(value)
    return template.format(**literal)
