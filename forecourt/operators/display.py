"""Plain-text formatting of query results for display. Row order is preserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    nullifzero,
)

from forecourt.functions.formats import (
    SEPARATOR,
    date_text,
    money_text,
    month_label,
    or_placeholder,
    vehicle_title,
)
from forecourt.functions.text import join_non_empty, non_empty, trimmed
from forecourt.operators.stores import PROFILE_COLUMNS


def render_catalogue(vehicles: DataFrame) -> DataFrame:
    """Render rows of `catalogue.catalogue`."""
    title = coalesce(
        non_empty(trimmed(vehicle_title())), _format_with_affixes("ID ", "vehicle_id")
    )
    detail = concat(
        _format_with_affixes("", "mileage", f" mi{SEPARATOR}ext "),
        or_placeholder("exterior_color"),
    )
    condition = join_non_empty(SEPARATOR, "vehicle_condition", "body_style")
    powertrain = join_non_empty(
        "\n",
        join_non_empty(SEPARATOR, "fuel_type", "transmission", "drivetrain"),
        _format_with_affixes("MPG ", "mpg"),
        _format_with_affixes("Range ", "range_miles", " mi"),
    )
    return vehicles.select(
        "vehicle_id",
        title.alias("title"),
        detail.alias("detail"),
        "model_year",
        money_text(col("price")).alias("price_text"),
        or_placeholder(condition).alias("condition_text"),
        or_placeholder(powertrain).alias("powertrain"),
        "store_name",
        "store_address",
    )


def render_admin_list(vehicles: DataFrame) -> DataFrame:
    """Render rows of `catalogue.deletable_vehicles`."""
    return vehicles.select(
        "vehicle_id",
        vehicle_title().alias("title"),
        "model_year",
        money_text(col("price")).alias("price_text"),
        concat_ws(SEPARATOR, "body_style", "fuel_type").alias("body_fuel"),
        "store_name",
    )


def render_transactions(transactions: DataFrame) -> DataFrame:
    """Render rows of `transactions.recent_transactions`."""
    year = nullifzero("model_year").cast("string")
    return transactions.select(
        "trans_id",
        date_text("purchase_date").alias("date_text"),
        "buyer_name",
        "buyer_email",
        or_placeholder(join_non_empty(" ", "brand", "model", year)).alias(
            "vehicle_text"
        ),
        "body_style",
        "store_name",
        money_text(col("sale_price")).alias("price_text"),
        "list_position",
    )


def render_performance(store_months: DataFrame) -> DataFrame:
    """Render rows of `reports.high_performing_stores`."""
    return store_months.select(
        *PROFILE_COLUMNS,
        month_label("sale_year", "sale_month").alias("month_label"),
        col("total_cars_sold").alias("cars_sold"),
    )


def render_zip_labels(zip_codes: DataFrame) -> DataFrame:
    """Render rows of `stores.store_zips` as the entries of the ZIP selector."""
    label = format_string("%s — %s, %s", "zip_code", "city", "state_code")
    return zip_codes.select("zip_code", label.alias("zip_label"), "list_position")


def _format_with_affixes(prefix: str, value_col: str, suffix: str = "") -> Column:
    """Format `value_col` between `prefix` and `suffix`; return null if the value is null."""
    return concat(lit(prefix), col(value_col).cast("string"), lit(suffix))
