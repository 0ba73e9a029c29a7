"""Render Python values and collections of expressions as Spark SQL strings."""

from collections.abc import Iterable, Mapping
from datetime import date


def literal(value: str | bool | int | float | date | list | tuple | None) -> str:
    """Render `value` as a SQL literal. Floats become doubles, never decimals, to keep floating-point arithmetic."""
    match value:
        case None:
            return "NULL"
        case str():
            # Spark substitutes ${...} variables anywhere in SQL text before it processes escape sequences.
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "$\\u007B")
                + "'"
            )
        case float():
            return f"{value!r}D"
        case date():
            return f"DATE'{value.isoformat()}'"
        case list() | tuple():
            return array(map(literal, value))
        case _:
            return str(value)


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"
