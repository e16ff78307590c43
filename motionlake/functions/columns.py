"""General-purpose column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, lit, transform, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions)


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is NaN or infinite. The result is never true if any value is null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return all_of(F.abs(value) < float("inf") for value in values)


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return when(is_finite(value), as_column(value).cast("double"))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding towards positive infinity."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) + (value % divisor > 0).cast(
        "long"
    )
