"""Small invented input rows for the tests."""

from __future__ import annotations

import datetime as dt

BASE_TIME = 1_790_000_000

# (seq, id, t, temperature) with timestamp = BASE_TIME + t, in order of arrival:
# times run back, temperatures tie, and one equals the threshold of 30
SENSOR_SAMPLE = [
    (1, "kiln_a", 40, 22.5), (2, "kiln_a", 43, 35.0), (3, "kiln_b", 41, 12.0), (4, "kiln_a", 38, 31.0),
    (5, "vent_3", 60, 8.5), (6, "kiln_b", 47, 40.5), (7, "vent_3", 61, 8.5), (8, "kiln_a", 44, 35.0),
    (9, "kiln_b", 20, 30.0), (10, "vent_3", 62, 19.0), (11, "kiln_a", 90, 30.5), (12, "vent_3", 59, -4.0),
]

WORD_SAMPLE = ["red fox", "red owl", "blue owl", "red", "owl owl fox"]


def sample_line(row) -> str:
    _, sensor, t, temperature = row
    return f"{sensor},{BASE_TIME + t},{temperature}"


def reading_lines_rows(values, start=dt.datetime(2026, 3, 2), step_ms=1000, source="s"):
    """Raw reading_lines rows for ``values`` in arrival order."""
    return [(i + 1, start + dt.timedelta(milliseconds=step_ms * i), source, i + 1, v)
            for i, v in enumerate(values)]
