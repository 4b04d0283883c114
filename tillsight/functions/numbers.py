"""Reading numbers typed into a till form.

A till form reads integers the way a lenient form parser does: skip leading
white space, take an optional sign and the leading digits, ignore the rest.
Money takes the longest leading decimal number (sign, digits, one dot) and is
rounded half away from zero to cents. Anything without a number reads as 0. A
number that its column can't hold reads as null, never as another number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schema import MONEY

_LEADING_SPACE = "^[ \\t\\n\\r\\x0B\\f]*"
INTEGER_PREFIX = _LEADING_SPACE + "([+-]?[0-9]+)"
DECIMAL_PREFIX = _LEADING_SPACE + "([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))"

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_whole(c: str | Column) -> Column:
    """Integer prefix of a typed value as ``decimal(38,0)``; 0 when there is none, null beyond 38 digits."""
    digits = F.regexp_extract(F.coalesce(_col(c), F.lit("")), INTEGER_PREFIX, 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast(T.DecimalType(38, 0))).cast(T.DecimalType(38, 0))


def form_int(c: str | Column) -> Column:
    """Integer prefix of a typed value as ``int``; 0 when there is none, null when it doesn't fit."""
    return form_whole(c).try_cast(T.IntegerType())


def form_long(c: str | Column) -> Column:
    """Integer prefix of a typed value as ``bigint``; 0 when there is none, null when it doesn't fit."""
    return form_whole(c).try_cast(T.LongType())


def form_money(c: str | Column) -> Column:
    """Leading decimal number rounded half away from zero to cents.

    ``'1,234.50'`` reads 1.00 and ``'12.5'`` 12.50. No number reads 0.00; an amount beyond
    ``decimal(10,2)`` reads null.
    """
    text = F.regexp_extract(F.coalesce(_col(c), F.lit("")), DECIMAL_PREFIX, 1)
    exact = text.try_cast(T.DecimalType(38, 10))
    return F.when(text == "", F.lit(0).cast(MONEY)).otherwise(F.round(exact, 2).try_cast(MONEY))


def must_fit(value: Column, row: Column, what: str) -> Column:
    """``value``; a null stops the job with an error that names the row."""
    message = F.concat(F.lit(f"{what} is too large in row "), row.cast("string"))
    return F.coalesce(value, F.raise_error(message))
