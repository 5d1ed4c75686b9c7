"""DataFrame helpers for selecting, adding and aggregating columns with SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airweft.errors import NoUsableRowsError
from airweft.functions.scalars import array, identifier

# Sorts before every id; used as the default for rows that have no arrival order.
MIN_ID_LITERAL = f"({-(2**63)}L)"


def project(df: DataFrame, /, *columns: str, **expressions: object) -> DataFrame:
    """Select ``columns``, followed by one column per named expression."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def with_expressions(df: DataFrame, /, **expressions: object) -> DataFrame:
    """Append one column per named expression, or replace the existing column of that name."""
    if expressions.keys().isdisjoint(df.columns):
        return project(df, "*", **expressions)
    return project(df, **{name: identifier(name) for name in df.columns} | expressions)


def aggregate_by(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the ``by`` columns and compute one column per named aggregate."""
    return df.groupBy(*by).agg(*map(expr, _alias_expressions(aggregates)))


def explode_structs(
    df: DataFrame, columns: Sequence[str], structs: Iterable[str]
) -> DataFrame:
    """Explode each row into one row per struct, with ``columns`` followed by the struct fields."""
    return df.selectExpr(*columns, f"inline({array(structs)})")


def keep_last(df: DataFrame, by: Sequence[str], order_expr: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_expr``, which must not be null.

    Uses an aggregate instead of a window, so a skewed key with many versions is reduced map-side
    before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in by]
    aggregates = {name: f"max_by({identifier(name)}, _order)" for name in value_columns}
    return aggregate_by(
        with_expressions(df, _order=order_expr), by, **aggregates
    ).selectExpr(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_non_empty(df: DataFrame, error_message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``NoUsableRowsError`` if it is empty."""
    if df.isEmpty():
        raise NoUsableRowsError(error_message)
    return df


def _alias_expressions(expressions: dict[str, object]) -> list[str]:
    # Aliasing a column to its own name would make Spark lose track of partitioning on that column.
    return [
        (
            identifier(name)
            if value in (name, identifier(name))
            else f"{value} AS {identifier(name)}"
        )
        for name, value in expressions.items()
    ]
