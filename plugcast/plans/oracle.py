"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<name>.sql`` file is DuckDB SQL over the landing tables registered
as views under their table names. The tests run it beside the Spark job and
compare the results; it documents, in a second language, what the job returns.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Shared definition of canonical readings, prepended to every statement.
READINGS_FILE = "_readings.sql"


INCLUDE = re.compile(r"^\{(\w+)(?::(\w+))?\}$", re.M)


def _expand(match: re.Match) -> str:
    """``{prepared:4}`` inlines ``_prepared.sql`` with its horizon set to 4."""
    text = (SQL_DIR / f"_{match.group(1)}.sql").read_text().rstrip()
    if match.group(2) is not None:
        text = text.replace("{horizon}", match.group(2))
    return text


def statement(name: str) -> str:
    """The SQL for ``name``, with the shared readings definitions in front."""
    prelude = (SQL_DIR / READINGS_FILE).read_text()
    body = INCLUDE.sub(_expand, (SQL_DIR / f"{name}.sql").read_text())
    return prelude.rstrip() + "\n" + body


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))



def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
