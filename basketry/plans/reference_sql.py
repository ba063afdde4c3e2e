"""DuckDB SQL stating what each query returns, over the raw tables as views.

Each ``sql/<query>.sql`` file holds the final part of one query; the shared
layers (clean orders, enriched products and lines, facts, user features)
are the common table expressions of ``sql/_layers.sql``.  The SQL is an
independent statement of the results, used by the tests to check the
Spark jobs; it is not used to run them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).resolve().parent / "sql"


def compose(body: str) -> str:
    """Prefix a query body with the shared layer definitions.

    A body either starts with ``SELECT`` or with ``, name AS (...)`` to add
    its own common table expressions after the shared ones.
    """
    layers = (_SQL_DIR / "_layers.sql").read_text().rstrip().rstrip(";")
    body = body.strip().rstrip(";")
    joiner = "\n" if body.startswith(",") else "\n"
    return f"{layers}{joiner}{body}"


def reference_sql() -> dict[str, str]:
    """Composed SQL of every query that has a reference file, by query name."""
    return {p.stem: compose(p.read_text()) for p in sorted(_SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
