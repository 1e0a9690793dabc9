"""General-purpose column helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def first_matching_label(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    case_expr = F
    for condition, label in cases:
        case_expr = case_expr.when(condition, label)
    return case_expr


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(100.0 * as_column(numerator), denominator)


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive ``select`` expression so that downstream filters do not re-evaluate it.

    Spark inlines a projected expression into every filter that it pushes below the projection,
    which would parse the same text several times. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expression))
