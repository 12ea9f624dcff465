"""Helpers for formatting SQL identifiers and literals.

Wide expressions are built as SQL strings, which take a single Py4J call to reach the JVM instead of
several per operation.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(text, values))})"


def double(value: float) -> str:
    """Format a value as a full-precision SQL double literal. A bare ``0.05`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def double_array(names: Iterable[str]) -> str:
    """Build the SQL that combines the given columns into an array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in names)})"
