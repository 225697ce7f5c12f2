"""Format names, addresses, currency and dates in US English, regardless of the system locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    dayofmonth,
    format_number,
    lit,
    make_date,
    when,
)

from forecourt.functions.text import non_empty

# The dashboard's placeholder for missing values and its separator for multi-part cells.
MISSING = "—"
SEPARATOR = " · "


def or_placeholder(text: Column | str) -> Column:
    return coalesce(non_empty(text), lit(MISSING))


def money_text(amount: Column) -> Column:
    """Format an amount as currency, e.g. `$21,999.50` or `-$5.00`."""
    prefix = when(amount < 0, "-$").otherwise("$")
    return coalesce(concat(prefix, format_number(F.abs(amount), 2)), lit(MISSING))


def date_text(day: Column | str) -> Column:
    """Format a date as month/day/year, e.g. `5/3/2025`."""
    return or_placeholder(concat_ws("/", F.month(day), dayofmonth(day), F.year(day)))


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as a label, e.g. `May 2025`."""
    label = date_format(make_date(year, month, lit(1)), "MMMM yyyy")
    return coalesce(label, lit(MISSING))


def full_name() -> Column:
    """Concatenate the user's first and last name."""
    return concat("first_name", lit(" "), "last_name")


def vehicle_title() -> Column:
    """Concatenate the vehicle's brand and model."""
    return concat_ws(" ", "brand", "model")


def address_line(apartment_no: Column) -> Column:
    """Format the address as a single line. A null apartment number leaves a double space."""
    apartment = coalesce(concat(lit("#"), apartment_no), lit(""))
    return concat_ws(
        " ", "street_no", "street_name", apartment, "city", "state_code", "zip_code"
    )
