"""Reference implementations of the queries in DuckDB SQL, not optimised for scale.

``<name>.sql`` corresponds to the query function of that name, and the tests compare their results.
A ``{fragment}`` placeholder expands to the subquery in ``shared/<fragment>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"\{([a-z_]+)\}")


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL statement, recursively expanding shared fragments.

    The statement expects views named after the tables in the data directory.
    """
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _FRAGMENT_PATTERN.sub(
        lambda match: f"(\n{load_statement(f'shared/{match[1]}')})", template
    )
