"""Expected query results, defined independently as DuckDB SQL over the raw tables.

``sql/<name>.sql`` defines the query or intermediate result of that name, and may reference other definitions by name.
"""

import re
from importlib.resources import files

_STATEMENTS = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
    for entry in (files(__package__) / "sql").iterdir()
    if entry.name.endswith(".sql")
}


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists for the query ``name``."""
    return name in _STATEMENTS


def get_expected_sql(name: str) -> str:
    """Return a self-contained SQL statement that computes the expected result for ``name``."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _STATEMENTS and name not in ctes:
                collect_dependencies(_STATEMENTS[name])
                ctes[name] = f"{name} AS (\n{_STATEMENTS[name]}\n)"

    collect_dependencies(statement)
    return "WITH " + ",\n".join(ctes.values()) + "\n" + statement if ctes else statement
