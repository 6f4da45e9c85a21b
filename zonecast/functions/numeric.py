"""Numeric expressions that safely handle NaN and infinite values in double columns."""

from __future__ import annotations

import json
import operator
from collections.abc import Collection, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    get,
    greatest,
    lit,
    ln,
    nanvl,
    try_divide,
)

# Lower bound applied to proportions before taking the logarithm, so empty bins produce finite values.
MIN_SHARE = 1e-6


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, propagating nulls. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def finite_or_null_sql(expression: str) -> str:
    """Build SQL that replaces an expression's NaN and infinite values with null."""
    return f"if(abs(double({expression})) < double('Infinity'), {expression}, null)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return expr(finite_or_null_sql(f"`{column}`"))


def exceeds(value: Column | str, threshold: Column | float) -> Column:
    """Check whether a value is strictly greater than the threshold. False for null and NaN."""
    return coalesce(nanvl(value, lit(None)) > threshold, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR. False if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def array_literal(value: Any, data_type: str) -> Column:
    """Convert a nested list to a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def parameter_sql(literal: str, column: str) -> str:
    """Build SQL for a literal that changes between runs of a plan. ``column`` can be any nullable column.

    Spark inlines numeric and timestamp literals during code generation, so each new value produces new code,
    which runs several times slower until it is JIT-compiled. An array is passed by reference instead, and
    reading it with a row-dependent index prevents constant folding from turning it back into a scalar.
    """
    return f"get(array({literal}, {literal}), int({column} IS NULL))"


def is_in_set(column: Column, values: Collection[int]) -> Column:
    """Check integer membership with a single array lookup. ``values`` should span a narrow range, such as hour numbers."""
    value_set = set(values)
    min_value = min(values, default=0)
    mask = array_literal(
        [value in value_set for value in range(min_value, max(values, default=0) + 1)],
        "array<boolean>",
    )
    return coalesce(get(mask, (column - min_value).try_cast("int")), lit(False))


def psi_term(current: Column, reference: Column) -> Column:
    """Compute one bucket's contribution to the population stability index (PSI)."""
    current = greatest(current, lit(MIN_SHARE))
    reference = greatest(reference, lit(MIN_SHARE))
    return (current - reference) * ln(current / reference)


def kl_term(current: Column, reference: Column) -> Column:
    """Compute one bucket's contribution to the Kullback-Leibler divergence ``KL(current || reference)``."""
    current = greatest(current, lit(MIN_SHARE))
    reference = greatest(reference, lit(MIN_SHARE))
    return current * ln(current / reference)


def relative_drop(before: Column, after: Column) -> Column:
    """Compute the relative decrease from ``before`` to ``after``. Null if ``before`` is 0."""
    return try_divide(before - after, before)
