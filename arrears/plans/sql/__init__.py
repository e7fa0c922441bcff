"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify results.

Statements expect the input tables as views of the same name. ``${name}`` expands to the
statement in ``name.sql`` as a subquery. Some statements read a relation that the caller must define.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` and recursively expand its references."""
    return expand_references(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_references(text: str) -> str:
    """Replace each ``${name}`` in ``text`` with the referenced statement in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", text)
