"""Quoting and escaping helpers for Spark SQL statements and column references."""

from collections.abc import Iterable, Mapping


def quote(name: str) -> str:
    """Quote ``name`` as an identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as an identifier."""
    return [quote(name) for name in names]


def string_literal(text: str) -> str:
    """Format ``text`` as a SQL string literal, escaped to prevent Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def escape_braces(text: str) -> str:
    """Escape braces in ``text`` so they aren't treated as ``{name}`` placeholders in a statement."""
    return text.replace("{", "{{").replace("}", "}}")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quote(name)} {sql_type}" for name, sql_type in columns.items())
