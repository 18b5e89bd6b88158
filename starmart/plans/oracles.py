"""DuckDB statements that state what several jobs return, used to cross-check them.

Each statement reads the source tables registered as views under their own names.
Shared definitions (current rows, cleaned films, the crosswalk and the fact table in
natural keys) are prepended to every statement.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED = ("linked_catalog", "star_fact")


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def _statement(body: str) -> str:
    shared = "".join(_read(n) for n in _SHARED)
    return f"WITH {shared}{body}SELECT * FROM result"


def natural_key_sql() -> dict[str, str]:
    """Statements for jobs whose rows carry our own surrogate ids: the same rows with
    the id columns left out, to compare with the job's other columns."""
    return {p.stem: _statement(p.read_text())
            for p in sorted((_SQL_DIR / "natural_keys").glob("*.sql"))}


def oracle_sql() -> dict[str, str]:
    """Statement per job name: ``WITH <shared>, <job definitions> SELECT * FROM result``."""
    return {path.stem: _statement(path.read_text())
            for path in sorted(_SQL_DIR.glob("*.sql")) if path.stem not in _SHARED}
