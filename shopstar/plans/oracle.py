"""Reference SQL for reports whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes one report over the raw source tables
(views named as the source tables), re-deriving staging and star rules in
SQL where the report needs them.  Tests compare the Spark jobs with these.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


STAR_MARK = "-- star"
COUNTS_MARK = "-- star counts"


def compose(text: str) -> str:
    """Prefix the shared staging-and-star CTEs to a query that asks for them.

    A query marked ``-- star`` is a SELECT (or a continuation of the CTE list
    starting with a comma) over the CTEs of ``_star.sql``; ``-- star counts``
    adds the per-table row counts of ``_counts.sql``.
    """
    if not text.startswith(STAR_MARK):
        return text
    prelude = (SQL_DIR / "_star.sql").read_text().rstrip() + "\n"
    if text.startswith(COUNTS_MARK):
        prelude += (SQL_DIR / "_counts.sql").read_text().rstrip() + "\n"
        return prelude + text[len(COUNTS_MARK):].lstrip("\n")
    return prelude + text[len(STAR_MARK):].lstrip("\n")


def queries() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file beside this module."""
    return {p.stem: compose(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
