"""Exact 64-bit ids from text.

A floating-point reader rounds 19-digit ids, so two different ids can become
equal.  Here only an optional minus sign followed by ASCII digits is accepted,
and values outside the 64-bit range give NULL instead of wrapping.
"""

from pyspark.sql import Column, functions as F

DECIMAL_ID = r"^-?[0-9]+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_decimal_id(s) -> Column:
    """True when the text is an optional minus and decimal digits in the 64-bit range."""
    s = _col(s)
    return F.coalesce(s.rlike(DECIMAL_ID) & s.try_cast("long").isNotNull(), F.lit(False))


def exact_long(s) -> Column:
    """The text as BIGINT when :func:`is_decimal_id`, else NULL (spaces and letters too)."""
    s = _col(s)
    return F.when(s.rlike(DECIMAL_ID), s.try_cast("long"))
