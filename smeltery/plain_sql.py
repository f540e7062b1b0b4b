"""Reference implementations of the queries in plain DuckDB SQL over the published tables.

The statements live in each package's ``sql`` directory and are named after their query function.
They favour simplicity over scalability, so they serve as readable definitions and as an independent
check on the Spark code. In a statement, ``{name}`` expands to the named statement in parentheses,
and ``{*name}`` to its text without parentheses.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def expand_references(statement: str) -> str:
    """Recursively inline the statements referenced by ``statement``."""
    statement = re.sub(
        r"\{\*([a-z_]+)\}", lambda match: f"\n{plain_sql(match[1])}", statement
    )
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{plain_sql(match[1])}\n)", statement
    )


def plain_sql(name: str) -> str:
    """Return the fully expanded SQL for the named query function."""
    return expand_references(statements()[name])
