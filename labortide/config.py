"""Constants that define the study: calendars, keyword lists and code tables.

Every value here is a default; the plan functions take them as parameters so
that a different study period or grouping needs no code change.
"""

from __future__ import annotations

import datetime as dt

# Releases admitted to the timeline: publication dates in this closed range.
RELEASE_START = dt.date(2020, 1, 1)
RELEASE_END = dt.date(2026, 5, 1)

# The monthly calendar: first and last month start, both included (75 months).
SPINE_START = dt.date(2020, 2, 1)
SPINE_END = dt.date(2026, 4, 1)

# Model-name fragments that mark a milestone release. Matched as unanchored,
# case-insensitive substrings with no other normalisation.
MILESTONE_KEYWORDS = (
    "GPT-3", "GPT-4", "GPT-4o", "ChatGPT", "DALL-E", "Stable Diffusion",
    "Midjourney", "Claude 2", "Claude 3", "Gemini", "Llama 2", "Llama 3",
    "Sora", "o1", "o3",
)

# Domain simplification: case-sensitive substring rules, first match wins;
# anything else (or a null domain) is "Other".
DOMAIN_RULES = (
    ("Language", "Language"),
    ("Image generation", "Image/Vision"),
    ("Video", "Video"),
    ("Speech", "Speech"),
    ("Vision", "Image/Vision"),
)
DOMAIN_DEFAULT = "Other"

# Release pressure weights: a milestone release counts 3, any other release 1.
MILESTONE_WEIGHT = 3
BASE_WEIGHT = 1

# Trailing window of the rolling means, in rows of the calendar.
ROLLING_ROWS = 3
TOP_K = 10

# Wage workbooks: one file per year, the year taken from the file name.
WAGE_FILE_TEMPLATE = "all_data_M_{year}.xlsx"
WAGE_FILE_YEAR_PATTERN = r"all_data_M_(\d{4})\.xlsx"
WAGE_YEARS = (2020, 2021, 2022, 2023, 2024)
BASE_YEAR = 2020
LEADER_YEAR = 2024

# Scope of the national panel, compared after trimming.
NATIONAL_AREA_TYPE = "1"
CROSS_INDUSTRY_TITLE = "Cross-industry"
MAJOR_GROUP = "major"

# Major occupation groups of the panel: code and label.
OCCUPATION_GROUPS = (
    ("11-0000", "Management"),
    ("13-0000", "Business & Finance"),
    ("15-0000", "Tech & Computing"),
    ("17-0000", "Engineering"),
    ("19-0000", "Science & Research"),
    ("27-0000", "Arts & Media"),
)

# The eight wage measures cleaned into numbers.
WAGE_MEASURES = (
    "TOT_EMP", "A_MEDIAN", "A_MEAN", "A_PCT10", "A_PCT25", "A_PCT75",
    "A_PCT90", "H_MEDIAN",
)

# Workbook markers for a missing value: not available, employment not
# available, wage above the top reported value.
WAGE_SENTINELS = ("#", "*", "**")

# Postings sectors kept, by the occupation group they belong to.
SECTOR_GROUPS = (
    ("Accounting", "Business & Finance"),
    ("Marketing", "Business & Finance"),
    ("Data & Analytics", "Tech & Computing"),
    ("Software Development", "Tech & Computing"),
    ("IT Infrastructure, Operations & Support", "Tech & Computing"),
    ("IT Systems & Solutions", "Tech & Computing"),
    ("Arts & Entertainment", "Arts & Media"),
    ("Media & Communications", "Arts & Media"),
    ("Scientific Research & Development", "Science & Research"),
    ("Human Resources", "Management"),
    ("Project Management", "Management"),
)

# Sectors whose example titles come from another sector when they have none.
TITLE_ALIASES = (
    ("Data & Analytics", "Software Development"),
    ("IT Infrastructure, Operations & Support", "IT Operations & Helpdesk"),
    ("IT Systems & Solutions", "IT Operations & Helpdesk"),
)

NEW_POSTINGS = "new postings"
TOTAL_POSTINGS = "total postings"

# Share of nulls above which a column is reported as sparse.
SPARSE_THRESHOLD = 0.15

# The raw tables of the study and the outputs a refresh writes.
RAW_TABLES = (
    "wage_estimates", "model_catalog", "postings_by_sector",
    "postings_aggregate", "sector_titles",
)
OUTPUT_TABLES = (
    "release_timeline", "wage_panel", "sector_postings", "national_postings",
    "monthly_pressure", "wage_growth",
)
# Date column of each output that has one.
OUTPUT_DATE_COLUMNS = {
    "release_timeline": "publication_date",
    "sector_postings": "date",
    "national_postings": "date",
    "monthly_pressure": "month",
}
# Date column (as text) of each raw table that has one.
RAW_DATE_COLUMNS = {
    "model_catalog": "publication_date",
    "postings_by_sector": "date",
    "postings_aggregate": "date",
}
# Column that records delivery order, ignored when rows are compared.
ORDER_COLUMN = "row_no"
