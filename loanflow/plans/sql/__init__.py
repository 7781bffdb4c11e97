"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``NAME.sql`` holds the final SELECT of one report; ``_base.sql`` holds the
shared steps (validated feeds, enrichment, the portfolio as of 2025-10-01
00:00 UTC) as common table expressions. The SQL reads the tables as views
named ``loan_applications``, ``servicing_updates``, ``installers``. Tests run
it in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The full statement for report ``name``: shared steps plus its SELECT."""
    base = resources.files(__name__).joinpath("_base.sql").read_text()
    body = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    text = "\n".join(lines).lstrip()
    if text[:4].upper() == "WITH":
        return base.rstrip() + ",\n" + text[4:]
    return base + "\n" + text
