"""Report formatting of money values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dekker's splitting constant 2^27 + 1: splits a double into two halves whose
# products with small integers are exact.
_SPLIT = 134217729.0


def nearest_cents(value: Column) -> Column:
    """The double's exact value rounded to whole cents, as a decimal with two places.

    ``value * 100`` is computed exactly as ``p + err`` (Dekker's two-product),
    so a value printed as an exact half cent, such as 1962.445, rounds the way
    its stored binary value lies: 1962.444999... gives 1962.44.
    """
    v = F.abs(value)
    c = v * _SPLIT
    hi = c - (c - v)
    lo = v - hi
    p = v * 100
    err = (hi * 100 - p) + lo * 100
    base = F.floor(p)
    frac = p - base
    cents = (F.when(frac > 0.5, base + 1).when(frac < 0.5, base)
             .when(err < 0, base).otherwise(base + 1))
    signed = F.when(value < 0, -cents).otherwise(cents)
    return (signed.cast("decimal(38,0)") / 100).cast("decimal(38,2)")


def dollar_text(value: Column) -> Column:
    """``$1,234.50`` text: the nearest cent, commas every three digits; ``$-1,234.50`` when negative."""
    return F.concat(F.lit("$"), F.format_number(nearest_cents(value), 2))
