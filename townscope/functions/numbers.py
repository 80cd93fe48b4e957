"""Numeric and timestamp expressions. None of them raises on invalid input, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_PLAIN_NUMBER_PATTERN = r"-?+[0-9]{1,18}+(?:\.[0-9]++)?+"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_infinite(value: Column) -> Column:
    """Return true for +/-infinity and false for anything else, including null."""
    return F.abs(value).eqNullSafe(math.inf)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Returns null for other input, e.g. `35f`, `NaN` or `1e999`."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def all_plain_numbers(texts: Column, signed: bool = True) -> Column:
    """Check that an array holds only plain numbers like `12` or `-3.5`, without per-element regexes.

    `parse_number` accepts all of these plus less common formats. Returns false for a null or empty
    array.
    """
    matches_pattern = F.array_join(texts, ",", "").rlike(
        rf"\A{_PLAIN_NUMBER_PATTERN}(?:,{_PLAIN_NUMBER_PATTERN})*+\z"
    )
    has_invalid_chars = F.array_join(texts, "").rlike("," if signed else "[,-]")
    return (matches_pattern & ~has_invalid_chars).eqNullSafe(True)


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Divide, returning 0 when the divisor is 0. Use `try_divide` to get null instead."""
    return F.when(divisor == 0, 0.0).otherwise(F.try_divide(dividend, divisor))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def utc_day(timestamp: Column) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
