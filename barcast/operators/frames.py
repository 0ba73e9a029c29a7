"""DataFrame helpers for projections and aggregations written as SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.literals import struct


def project(rows: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the `kept` columns followed by the named expressions, which may reference earlier aliases."""
    return rows.selectExpr(*kept, *_alias_expressions(exprs))


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add the named expressions as columns, replacing existing columns of the same name."""
    if not exprs:
        return rows
    columns = {name: name for name in rows.columns}
    if columns.keys().isdisjoint(exprs):
        return project(rows, "*", **exprs)
    return project(rows, **(columns | exprs))


def with_columns_once(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each expression only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. It does not look inside
    generators, so wrapping the expressions in a single-row generator prevents repeated evaluation.
    """
    return rows.selectExpr("*", f"inline(array({struct(exprs)}))")


def aggregate(rows: DataFrame, keys: Iterable[str], /, **exprs: str) -> DataFrame:
    """Group by `keys` and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(exprs)))


def conform_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with null."""
    existing_columns = rows.columns
    return project(
        rows,
        **{
            name: f"CAST({name if name in existing_columns else 'NULL'} AS {schema[name]})"
            for name in schema
        },
    )


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Validate required columns before query planning, raising an error that lists all missing ones."""
    if not isinstance(rows, DataFrame):
        raise TypeError(f"expected a DataFrame, got {type(rows).__name__}")
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _alias_expressions(exprs: Mapping[str, str]) -> list[str]:
    # Don't alias unchanged columns: Catalyst doubles the constraints it tracks for every aliased column.
    return [
        f"`{name}`" if expr == name else f"{expr} AS `{name}`"
        for name, expr in exprs.items()
    ]
