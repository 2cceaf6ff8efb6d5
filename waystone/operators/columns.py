"""Small helpers for shaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def alias_expressions(**expressions: str) -> list[Column]:
    """Alias each SQL expression with its keyword name, like `alias_columns`."""
    return [F.expr(f"{expr} AS {name}") for name, expr in expressions.items()]


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append `suffix` to the name of every column that is not in `exclude`."""
    return df.toDF(*(name if name in exclude else name + suffix for name in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that prevents downstream filters from recomputing them.

    Predicate pushdown through a projection inlines the projected expression into every comparison.
    Spark cannot push these filters below a generator, and a single-row generator has negligible overhead.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))
