"""Quoting and escaping for SQL identifiers and literals."""


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or ``NULL`` for ``None``."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
