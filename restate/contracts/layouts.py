"""Declared layouts of the published statistics files.

Each logical file name maps to one raw dataset with a fixed, ordered column
list.  Headers are compared after trimming spaces and lower-casing; the first
column of a lookup file is its code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Column lists of the tab-separated files, in file order.
OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]
SERIES_COLUMNS = [
    "series_id", "sector_code", "class_code", "measure_code", "duration_code", "seasonal",
    "base_year", "footnote_codes", "begin_year", "begin_period", "end_year", "end_period",
]
LOOKUP_COLUMNS = {
    "class": ["class_code", "class_text", "display_level", "selectable", "sort_sequence"],
    "measure": ["measure_code", "measure_text", "display_level", "selectable", "sort_sequence"],
    "sector": ["sector_code", "sector_name", "display_level", "selectable", "sort_sequence"],
    "duration": ["duration_code", "duration_text", "display_level", "selectable", "sort_sequence"],
    "period": ["period", "period_abbr", "period_name"],
    "seasonal": ["seasonal_code", "seasonal_text"],
    "footnote": ["footnote_code", "footnote_text"],
}

# Formats the trimmed codes must match.
SERIES_ID_PATTERN = r"^PR[SU][0-9]{8}$"
YEAR_PATTERN = r"^[0-9]{4}$"
PERIOD_PATTERN = r"^Q0[1-5]$"
MEASURE_CODE_PATTERN = r"^[0-9]{2}$"
LOOKUP_CODE_PATTERNS = {
    "class": r"^[0-9]$",
    "duration": r"^[0-9]$",
    "measure": r"^[0-9]{2}$",
    "sector": r"^[0-9]{4}$",
    "period": r"^Q0[1-5]$",
    "seasonal": r"^[SU]$",
    "footnote": r"^[A-Z]$",
}

# Largest possible number of codes per lookup, from the formats above; this
# bounds every lookup table and is what makes broadcasting them safe.
LOOKUP_CODE_BOUND = {"class": 10, "duration": 10, "measure": 100, "sector": 10_000,
                     "period": 5, "seasonal": 2, "footnote": 26}

# Positions of the codes packed into a series id (1-based start, length).
SERIES_ID_PARTS = {
    "survey_code": (1, 2),
    "season_code": (3, 1),
    "sector_code": (4, 4),
    "class_code": (8, 1),
    "measure_code": (9, 2),
    "duration_code": (11, 1),
}
SURVEY_CODE = "PR"
SURVEY_TITLE = "Major Sector Productivity and Costs Index"

QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
ANNUAL_PERIOD = "Q05"
ALL_PERIODS = QUARTERS + [ANNUAL_PERIOD]


@dataclass(frozen=True)
class Layout:
    """One raw dataset: the files feeding it and their declared columns."""

    dataset: str
    logical_name: str
    columns: list[str]
    kind: str                      # observation | series | lookup
    code_pattern: str | None = None
    extra: dict = field(default_factory=dict)


def _layouts() -> list[Layout]:
    out = [
        Layout("current_data", "pr.data.0.Current", OBSERVATION_COLUMNS, "observation"),
        Layout("all_data", "pr.data.1.AllData", OBSERVATION_COLUMNS, "observation"),
        Layout("series", "pr.series", SERIES_COLUMNS, "series"),
    ]
    for name, columns in LOOKUP_COLUMNS.items():
        out.append(Layout(name, f"pr.{name}", columns, "lookup", LOOKUP_CODE_PATTERNS[name]))
    return out


LAYOUTS: list[Layout] = _layouts()
LAYOUT_BY_LOGICAL = {lay.logical_name: lay for lay in LAYOUTS}
LAYOUT_BY_DATASET = {lay.dataset: lay for lay in LAYOUTS}
READ_FILES = [lay.logical_name for lay in LAYOUTS]


def layouts_of(kind: str) -> list[Layout]:
    return [lay for lay in LAYOUTS if lay.kind == kind]
