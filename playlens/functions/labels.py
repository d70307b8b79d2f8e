"""Label and rounding expressions shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def decade_label(year: Column) -> Column:
    """Release-decade label: 'Unknown' (0 or NULL), 'Pre-1950', '1950s'..'2000s', '2010s+'.

    Labels sort as text, so 'Pre-1950' and 'Unknown' follow '2010s+'.
    """
    tens = (F.floor(year / 10) * 10).cast("int").cast("string")
    return (F.when(year.isNull() | (year == 0), F.lit("Unknown"))
            .when(year < 1950, F.lit("Pre-1950"))
            .when(year < 2010, F.concat(tens, F.lit("s")))
            .otherwise(F.lit("2010s+")))


# Chronological order of the decade labels that carry a real decade.
DATED_DECADES = ["1950s", "1960s", "1970s", "1980s", "1990s", "2000s", "2010s+"]


def band(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by the first upper bound the value is below; the last label takes the rest."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        expr = (F.when(value < bound, F.lit(label)) if expr is None
                else expr.when(value < bound, F.lit(label)))
    return expr.otherwise(F.lit(labels[-1]))


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero on the value's decimal text (never '-0.0')."""
    rounded = F.round(value, places)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even on the value's decimal text."""
    rounded = F.bround(value, places)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)


def exact_mean_rounded(total: Column, count: Column, scale: int, places: int) -> Column:
    """Round half up of ``total / count`` using integer arithmetic.

    ``total`` is a sum of values with ``scale`` decimal places, passed already
    multiplied by 10**scale as a whole number, so no binary rounding enters
    before the final rounding to ``places``.
    """
    shift = 10 ** (scale - places)
    num = total.cast("long")
    den = (count * shift).cast("long")
    # Half away from zero: floor((2|n| + d) / 2d) by exact integer steps.
    top = F.abs(num) * 2 + den
    bottom = den * 2
    magnitude = (top - F.pmod(top, bottom)) / bottom
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return (signed / F.lit(10 ** places)).cast("double")
