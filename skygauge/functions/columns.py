"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def name_array(names: Iterable[str]) -> Column:
    """Build a constant array of column names."""
    return split(lit(",".join(names)), ",")


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null unless ``otherwise`` is chained."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = when(condition, name)
    for name, condition in remaining_cases:
        case_expr = case_expr.when(condition, name)
    return case_expr


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is reused or used in a loop."""
    return transform(array(value), body)[0]


def evaluate_once(*columns: ColumnOrName) -> Column:
    """Select the given columns, evaluating each once per row regardless of downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a filter
    on parsed columns would parse every row repeatedly. A generator blocks this predicate pushdown.
    """
    return inline(array(struct(*columns)))
