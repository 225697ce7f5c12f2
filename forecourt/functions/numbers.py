"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`] as a double. Nulls become `low`."""
    return least(greatest(value, lit(float(low))), lit(float(high)))
