"""Projections that prevent Catalyst from re-evaluating expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced later.

    Predicate pushdown inlines projected expressions into filters, which would, for example, split
    a line again for every predicate on its fields. Catalyst cannot inline through a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
