"""DuckDB statements that state independently what the table queries return.

Each ``sql/<query>.sql`` file reads the raw input tables, registered as views
under their table names, and computes the same rows as the Spark query of that
name with plain SQL (EXISTS, NOT EXISTS, window ranking) instead of the
bucketed joins and keyed counts of the Spark plans. Tests compare the two.
"""

from __future__ import annotations

from importlib import resources

# Queries whose rows equal another query's rows: the whole journey job returns its context.
SAME_ROWS_AS = {"bounce_journey": "bounce_context"}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    folder = resources.files("clicktrail.jobs") / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    for alias, name in SAME_ROWS_AS.items():
        if name in out:
            out[alias] = out[name]
    return dict(sorted(out.items()))
