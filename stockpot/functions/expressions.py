"""Helpers for building Spark SQL expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def quoted(column: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Embed a list or dict in the query plan as a single literal; ``lit`` would create one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Force an expression to be evaluated once per row, however often it is referenced downstream.

    Spark inlines a column's expression into each filter and grouping that references it, which multiplies
    parsing costs. It does not inline through generators, so a single-element explode acts as a barrier.
    """
    return explode(array(expr))
