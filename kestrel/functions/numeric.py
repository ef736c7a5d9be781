"""Numeric expressions: temperature conversion, half-up rounding, money and score parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Scores accepted as valid ratings, compared after trimming surrounding spaces.
VALID_SCORES = ["1", "2", "3", "4", "5"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths_celsius_to_fahrenheit(value: Column | str) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, as ``value * 0.1 * (9.0 / 5.0) + 32.0`` in
    double precision and in that order (Catalyst does not re-associate doubles)."""
    return _col(value).cast("double") * F.lit(0.1) * (F.lit(9.0) / F.lit(5.0)) + F.lit(32.0)


def round_half_up_hundredths(x: Column | str) -> Column:
    """Round to hundredths with halves toward positive infinity: ``floor(x * 100 + 0.5) / 100``.

    Spark's ``round`` rounds half away from zero on the decimal expansion, which differs
    for negative halves and for values such as 1.005 whose binary form lies below the half.
    """
    return F.floor(_col(x) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def fahrenheit_hundredths(value: Column | str) -> Column:
    """A tenths-of-Celsius reading as Fahrenheit rounded half-up to hundredths."""
    return round_half_up_hundredths(tenths_celsius_to_fahrenheit(value))


def cents(amount: Column | str) -> Column:
    """A double amount rounded to the nearest cent as an exact ``decimal(18,2)``."""
    return _col(amount).cast(MONEY)


def valid_score(rating: Column | str) -> Column:
    """The integer score of a rating text that, trimmed of spaces, is exactly '1' to '5';
    null for anything else ('3.0', '4.5', '', '0', '6', 'x', null)."""
    trimmed = F.trim(_col(rating))
    return F.when(trimmed.isin(VALID_SCORES), trimmed.cast("int"))
