"""Prices, quantities and money rounding as exact decimal expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import STORED_PRICE, STORED_TOTAL, WORKING_PRICE

# A plain decimal number, white space around it aside: optional sign, digits with an
# optional fraction, optional exponent. Grouped digits, currency signs, NaN and
# Infinity fail.
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

_INT_MIN = -(2**31)


def coerce_price(c: Column) -> Column:
    """Exact decimal(18,6) of a price text; null for anything non-numeric.

    More than six fractional digits round half up; a magnitude of 10^12 or
    more does not fit and gives null.
    """
    # The cast ignores white space at both ends.
    return F.when(c.rlike(_NUMBER), c.try_cast(WORKING_PRICE))


def abs_quantity(q: Column) -> Column:
    """Absolute quantity; null stays null, and the smallest int (whose absolute
    value does not fit an int) gives null instead of overflowing."""
    return F.when(q == F.lit(_INT_MIN), F.lit(None).cast("int")).otherwise(F.abs(q))


def is_negative(q: Column) -> Column:
    """True exactly when the value is below zero; never null."""
    return F.coalesce(q < 0, F.lit(False))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` digits; null when it does not fit."""
    return c.try_cast(T.DecimalType(precision, scale))


def to_cents(c: Column) -> Column:
    """A money total rounded half up to cents, as stored (decimal(12,2));
    null when it does not fit."""
    return c.try_cast(STORED_TOTAL)


def price_to_cents(c: Column) -> Column:
    """A price rounded half up to cents, as stored (decimal(10,2)); null when
    it does not fit."""
    return c.try_cast(STORED_PRICE)
