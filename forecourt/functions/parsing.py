"""Parse numbers and dates from user-entered text. Invalid input returns null and never raises."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_sub,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    substr,
    when,
    zeroifnull,
)

from forecourt.functions.numbers import clamp
from forecourt.functions.text import WHITE_SPACE_CLASS, trimmed

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_PADDED_NUMBER = rf"^{WHITE_SPACE_CLASS}*+{NUMBER_PATTERN}{WHITE_SPACE_CLASS}*+\z"
_LEADING_INTEGER = rf"^{WHITE_SPACE_CLASS}*+([+-]?[0-9]+)"
_CALENDAR_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AFTER_MONTH_START = r"^month_start\+[0-9]{1,4}\z"
_BEFORE_TODAY = r"^today-[0-9]{1,4}\z"

_UNDERFLOW_THRESHOLD = 1e-3
_OVERFLOW_THRESHOLD = 1e19
_MAX_HUNDREDTHS_DIGITS = 15


def parse_double(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent. Rejects hex, NaN, Infinity and `1,000`."""
    return when(text.rlike(_PADDED_NUMBER), trimmed(text).try_cast("double"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse as `data_type` (int, bigint or money), rounding half away from zero. Null on overflow.

    Digits are parsed exactly. The double is only a guard that keeps exponents such as
    `1e-999999999` out of decimal arithmetic, which would try to expand them in full.
    """
    decimal_type = data_type if data_type.startswith("decimal") else "decimal(19,0)"
    magnitude = F.abs(parse_double(text))
    digits = when(magnitude < _UNDERFLOW_THRESHOLD, "0").when(
        magnitude < _OVERFLOW_THRESHOLD, trimmed(text)
    )
    return digits.try_cast(decimal_type).try_cast(data_type)


def parse_hundredths(text: Column, round_up: bool) -> Column:
    """Parse a number as integer hundredths (ceiling if `round_up`, else floor). Null if it is zero.

    Operates on the digit string, so it is exact at any input precision. Magnitudes above one
    trillion map to an unspecified magnitude that is also above one trillion.
    """
    integer, fraction = (
        regexp_extract(text, p, 1) for p in (r"^[^0-9.]*([0-9]*)", r"\.([0-9]*)")
    )
    exponent = zeroifnull(
        regexp_extract(text, "[eE]([+-]?[0-9]+)", 1).try_cast("double")
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    n_digits = length(digits) - length(fraction) + exponent + 2
    n_digits = clamp(n_digits, 0, _MAX_HUNDREDTHS_DIGITS).cast("int")
    is_negative = trimmed(text).startswith("-")
    increment = substr(digits, n_digits + 1).rlike("[1-9]") & (is_negative != round_up)
    magnitude = zeroifnull(
        rpad(digits, n_digits, "0").try_cast("bigint")
    ) + increment.cast("int")
    sign = when(is_negative, -1).otherwise(1)
    return when(text.rlike(_PADDED_NUMBER) & (digits != ""), sign * magnitude)


def parse_date(text: Column, today: date) -> Column:
    """A date written as `YYYY-MM-DD`, `month_start+N` or `today-N`."""
    offset_days = regexp_extract(text, r"[0-9]+\z", 0).try_cast("int")
    return (
        when(text.rlike(_CALENDAR_DATE), text.try_cast("date"))
        .when(
            text.rlike(_AFTER_MONTH_START),
            date_add(lit(today.replace(day=1)), offset_days),
        )
        .when(text.rlike(_BEFORE_TODAY), date_sub(lit(today), offset_days))
    )


def leading_integer(text: Column | str) -> Column:
    """Extract the leading sign and digits after any whitespace, or an empty string if absent."""
    return regexp_extract(text, _LEADING_INTEGER, 1)
