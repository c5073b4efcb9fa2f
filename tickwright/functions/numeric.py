"""Arithmetic helpers, mostly guards against null, NaN, infinity and division by zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lit, transform, try_divide


def is_finite(value: Column | str) -> Column:
    """Check whether a double is finite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite. Never returns null."""
    conditions = (f"abs(`{name}`) < double('inf')" for name in columns)
    return expr(" AND ".join(conditions)).eqNullSafe(True)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a literal array of doubles with a single JVM call instead of several per value."""
    return expr(
        "array({})".format(", ".join(f"double('{value!r}')" for value in values))
    )


def without_whole_stage_codegen(value: Column) -> Column:
    """Wrap ``value`` in a no-op that excludes its operator from whole-stage code generation.

    With whole-stage codegen, an operator over many dozens of columns becomes one large method that
    the JVM JIT-compiles late or never, and runs several times slower. Spark skips whole-stage
    codegen for operators that use higher-order functions.
    """
    return transform(array(value), lambda x: x)[0]


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)
