"""Track the row count of each dashboard list as vehicles are added or deleted and buyers sign up.

Each list is modelled as a set of counters, keyed by `tally`. For example, the stock report has one
counter per store and body style and shows a row for each positive counter; the latest sales panel
has a single counter and shows up to 75 rows. The running totals of the counters therefore give the
list's size at any point in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, least, lit, when

from forecourt.functions.dates import month_start
from forecourt.operators.facts import sales_with_vehicles, unsold_vehicles
from forecourt.operators.intake import is_inserted
from forecourt.operators.joins import union_all
from forecourt.operators.ordering import total, with_preceding_aggregates
from forecourt.operators.reports import HIGH_PERFORMANCE_SALES
from forecourt.operators.stores import stores_with_address, store_profiles
from forecourt.operators.transactions import PANEL_SIZE
from forecourt.sources.tables import Tables
from forecourt.workspace import materialize_all

LIST_ROUTES = (
    "stores",
    "store_zips",
    "admin_list",
    "vehicles",
    "inventory",
    "monthly_sales",
    "high_performing_stores",
    "transactions",
)


def list_name(route: Column, part: Column) -> Column:
    """Build a list's name from its route and, if not null, the ZIP code or month in `part`."""
    return concat_ws(" in ", route, part.cast("string"))


def compute_size_deltas(
    tables: Tables, movements: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the size `change` per `list` and `moment`; a null `moment` holds the initial size.

    `movements` holds the applied stock changes with their `moment`, and `users` holds all users
    with their creation moment in `since`. Sales lists can also grow: an orphaned sale starts to
    count once a new vehicle or buyer is assigned the id it references.
    """
    stores, stock, sales = materialize_all(
        _store_details(tables),
        _stock_counts(tables, movements),
        _sale_counts(tables, movements, users),
    )
    stock = stock.join(stores, "store_id")
    sales = sales.join(stores, "store_id")
    store_counts = stores.withColumns({"moment": lit(None), "count": lit(1)})
    sales_with_buyer = sales.where("has_buyer").withColumn(
        "moment", greatest("moment", "since")
    )
    has_address = col("zip_code").isNotNull()
    has_profile = col("manager_name").isNotNull()
    store_style_key = ("store_id", "body_style")
    store_month_key = ("store_id", "month_start")
    list_counts = [
        _build_list_counts("stores", store_counts),
        _build_list_counts(
            "store_zips", store_counts.where(has_address), per=("zip_code",), most=1
        ),
        _build_list_counts("admin_list", stock),
        _build_list_counts("vehicles", stock.where(has_address)),
        _build_list_counts("vehicles", stock.where(has_address), part="zip_code"),
        _build_list_counts(
            "inventory", stock.where(has_profile), per=store_style_key, most=1
        ),
        _build_list_counts(
            "monthly_sales",
            sales.where(has_profile),
            part="month_start",
            per=store_style_key,
            most=1,
        ),
        _build_list_counts(
            "high_performing_stores",
            sales.where(has_profile),
            per=store_month_key,
            above=HIGH_PERFORMANCE_SALES,
            most=1,
        ),
        _build_list_counts("transactions", sales_with_buyer, most=PANEL_SIZE),
    ]

    def count_visible_rows(count: Column) -> Column:
        return least(greatest(count - col("above"), lit(0)), "most")

    aggregates = {"had": total("count")}
    running_totals = with_preceding_aggregates(
        union_all(list_counts), ["list", "tally"], ["moment"], aggregates
    )
    delta = count_visible_rows(col("had") + col("count")) - count_visible_rows(
        col("had")
    )
    return running_totals.groupBy("list", "moment").agg(F.sum(delta).alias("change"))


def _build_list_counts(
    route: str,
    counts: DataFrame,
    part: str | None = None,
    per: tuple[str, ...] = (),
    above: int = 0,
    most: int | None = None,
) -> DataFrame:
    """Build a list's counter rows, keyed by the `per` columns.

    Each counter contributes its count in excess of `above` to the list size, capped at `most`.
    """
    return counts.select(
        list_name(lit(route), col(part) if part else lit(None)).alias("list"),
        concat_ws(" ", *per).alias("tally"),
        lit(above).alias("above"),
        lit(most).alias("most"),
        "moment",
        "count",
    )


def _store_details(tables: Tables) -> DataFrame:
    return (
        tables.stores.select("store_id")
        .join(
            stores_with_address(tables).select("store_id", "zip_code"),
            "store_id",
            "left",
        )
        .join(
            store_profiles(tables).select("store_id", "manager_name"),
            "store_id",
            "left",
        )
    )


def _stock_counts(tables: Tables, movements: DataFrame) -> DataFrame:
    with_movements = tables.replacing(vehicles=union_all([tables.vehicles, movements]))
    delta = when(col("status") == "deleted", -1).otherwise(1)
    grouped = unsold_vehicles(with_movements).groupBy(
        "store_id", "body_style", "moment"
    )
    return grouped.agg(F.sum(delta).alias("count"))


def _sale_counts(tables: Tables, movements: DataFrame, users: DataFrame) -> DataFrame:
    all_vehicles = union_all([tables.vehicles, movements.where(is_inserted())])
    month = month_start("purchase_date").alias("month_start")
    has_buyer = col("user_id").isNotNull().alias("has_buyer")
    return (
        sales_with_vehicles(tables.replacing(vehicles=all_vehicles))
        .join(users, col("buyer_id") == col("user_id"), "left")
        .groupBy("store_id", "body_style", month, "moment", has_buyer, "since")
        .count()
    )
