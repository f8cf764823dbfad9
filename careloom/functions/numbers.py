"""Numeric parsing, plus sums and ratios whose rounding does not depend on row order."""

import json
from typing import Literal

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal with optional sign, point and exponent. Possessive quantifiers prevent backtracking on
# long input.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

RoundingMode = Literal["up", "even"]

_MILLION = 1e6
# Up to this magnitude, a double can represent the value's integer count of millionths exactly.
_EXACT_LIMIT = 2.0**53 / _MILLION


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(value) < float("inf")


def parse_measurement(text: Column) -> Column:
    """Parse a finite number such as ``' 1,234.5'``; return null for words, ranges and bounds."""
    cleaned = F.trim(F.replace(text, F.lit(",")))
    value = cleaned.try_cast("double")
    return F.when(
        cleaned.rlike(rf"\A{DECIMAL_PATTERN}\z"), F.when(is_finite(value), value)
    )


def _to_fixed_point(value: Column) -> Column:
    """Convert the value to an integer count of millionths, or null if that would be inexact."""
    scaled = F.rint(value * _MILLION)
    return F.when((scaled / _MILLION == value) & (F.abs(value) < _EXACT_LIMIT), scaled)


def exact_sum(value: Column) -> Column:
    """Compute an exact, order-independent sum of values with up to six decimal places.

    Other values are added as plain doubles. This is much cheaper than a decimal sum and
    neither overflows nor truncates.
    """
    fixed_point = _to_fixed_point(value)
    fallback = F.when(fixed_point.isNull(), value).otherwise(0.0)
    return F.sum(F.coalesce(fixed_point, F.lit(0.0))) / _MILLION + F.sum(fallback)


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, mode: RoundingMode
) -> Column:
    """Divide and round to ``places`` decimals, using half-up (away from zero) or half-even mode.

    Fractional operands are first converted to fixed point, so that exact ties such as 0.1 / 12.8
    are detected. The result is never negative zero.
    """
    scale = 10.0**places
    is_integral = (F.rint(numerator) == numerator) & (
        F.rint(denominator) == denominator
    )
    scaled = F.coalesce(
        F.when(
            ~is_integral,
            _to_fixed_point(numerator) * scale / _to_fixed_point(denominator),
        ),
        numerator * scale / denominator,
    )
    if mode == "even":
        rounded = F.rint(scaled)
    else:
        abs_plus_half = F.abs(scaled) + 0.5
        rounded = F.signum(scaled) * (abs_plus_half - abs_plus_half % 1.0)
    return rounded / scale + 0.0


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def array_literal(values: np.ndarray) -> Column:
    """Build one literal from a small N-dimensional array; ``lit`` calls the JVM per element."""
    element_type = "bigint" if values.dtype.kind == "i" else "double"
    array_type = "array<" * values.ndim + element_type + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), array_type)


def array_total(counts: Column | str) -> Column:
    """Sum an array of counts."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)
