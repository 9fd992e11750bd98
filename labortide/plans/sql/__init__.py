"""DuckDB SQL stating what each batch job returns, one file per job.

Each statement reads views named like the raw tables (``wage_estimates``,
``model_catalog``, ``postings_by_sector``, ``postings_aggregate``,
``sector_titles``) and spells the job's rules out directly, without the
library's operators, so the test suite can check the Spark plans against an
independent statement of the same result.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a statement, in name order."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[: -len(".sql")] for f in files if f.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
