"""Column expressions that read numeric text without ever failing a job.

Spark 4 runs with ANSI casts, where ``cast('x' as int)`` raises. These helpers
only use ``try_cast`` so a bad value becomes NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# The same, with an optional exponent.
DECIMAL = PLAIN_DECIMAL[:-1] + r"([eE][+-]?[0-9]+)?$"


def whole_number(text: Column, to: str = "int") -> Column:
    """Integer part of trimmed numeric text, NULL when unreadable.

    '2004.0' and '2004.9' give 2004, '.5' gives 0; 'unknown', 'n/a', '1,0',
    empty text and values outside the target type give NULL.
    """
    t = F.trim(text)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    # A '0' after the sign keeps '.5' and '-.5' readable as zero.
    integer_text = F.concat(sign, F.lit("0"), digits)
    return F.when(t.rlike(PLAIN_DECIMAL), integer_text.try_cast(to))


def decimal_number(text: Column) -> Column:
    """DOUBLE value of trimmed decimal text, with or without an exponent, else NULL.

    The cast alone would also take 'NaN', 'Infinity' and '0.5d'.
    """
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))
