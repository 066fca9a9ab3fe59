"""Reference SQL for DuckDB: each report stated directly over the raw feeds.

Every file holds one query over views named ``trips``, ``payments``,
``riders`` and ``stations`` (the raw text feeds). ``typed_star.sql`` types
the feeds and builds the star schema as common table expressions that the
query files use; ``reference_sql`` joins the two into one statement. Tests
run these statements in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "typed_star"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def prelude_sql() -> str:
    """The typing and star-schema common table expressions, without ``WITH``."""
    return _text(PRELUDE)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != PRELUDE)


def reference_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` from the raw feed views."""
    return f"WITH {_text(PRELUDE)}\nSELECT * FROM (\n{_text(name)}\n) AS result"
