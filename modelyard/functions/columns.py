"""Helpers for referencing and aliasing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name, for use in ``select`` or ``agg``."""
    return [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in expressions.items()
    ]
