"""DuckDB SQL that states what a query returns, kept beside the jobs as ``sql/<query>.sql``.

Each statement reads the feed's tables as views named after them. Tests run it
against the Spark job on the same tables. ``{name}`` stands for the subqueries in
``sql/shared/<name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    shared = {p.stem: p.read_text().strip() for p in (SQL_DIR / "shared").glob("*.sql")}
    statements = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for name, subqueries in shared.items():
        statements = {job: sql.replace(f"{{{name}}}", subqueries) for job, sql in statements.items()}
    return statements
