"""Incremental versions of the jobs on Structured Streaming.

Each ``start_*`` function takes a streaming DataFrame of raw rows (see
``read_stream``), an output folder and a checkpoint folder, and returns the
running ``StreamingQuery``. Progress, file lists and aggregation state live in
the checkpoint folder, so a query restarted on the same folders resumes where
it stopped: every input row counts exactly once and every input file is read
once. Both folders must be on storage every executor can reach.
"""

from labortide.streaming.jobs import (
    read_current_cells,
    read_monthly_pressure,
    read_stream,
    start_monthly_pressure,
    start_national_postings,
    start_release_timeline,
    start_sector_postings,
    start_wage_panel,
)

__all__ = [
    "read_current_cells",
    "read_monthly_pressure",
    "read_stream",
    "start_monthly_pressure",
    "start_national_postings",
    "start_release_timeline",
    "start_sector_postings",
    "start_wage_panel",
]
