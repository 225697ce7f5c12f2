"""The catalogue of unsold vehicles: listing, searching and counting facets."""

from __future__ import annotations

import functools
import math
import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, floor, inline, lit, lower, struct

from forecourt.functions.formats import address_line, vehicle_title
from forecourt.functions.parsing import NUMBER_PATTERN
from forecourt.functions.text import WHITE_SPACE, alphabetical, non_empty
from forecourt.operators.facts import unsold_vehicles
from forecourt.operators.stores import (
    stores_with_address,
    broadcast_per_store_if_small,
    store_names,
)
from forecourt.sources.tables import Tables

VEHICLE_COLUMNS = (
    "vehicle_id",
    "brand",
    "model",
    "model_year",
    "mileage",
    "exterior_color",
    "interior_color",
    "seating_capacity",
    "price",
    "vehicle_condition",
    "body_style",
    "fuel_type",
    "drivetrain",
    "transmission",
    "mpg",
    "range_miles",
)
CATALOGUE_COLUMNS = (*VEHICLE_COLUMNS, "store_name", "store_address", "store_zip")
ADMIN_COLUMNS = (
    "vehicle_id",
    "brand",
    "model",
    "model_year",
    "price",
    "body_style",
    "fuel_type",
    "store_name",
)
PRICE_FACET_STEP = 5000

_BELOW_ANY_STEP, _BEYOND_ANY_VALUE = 1e-3, 1e12

Bound = str | float | Decimal | None


@dataclass(frozen=True)
class VehicleSearch:
    """Search criteria. A vehicle must match every field that is set.

    `text` is a literal, case-insensitive substring of brand and model. Bounds are inclusive and may
    be numbers or raw input strings; a blank, unparseable or zero bound is ignored.
    """

    zip_code: str | None = None
    text: str | None = None
    body_style: str | None = None
    min_price: Bound = None
    max_price: Bound = None
    year_from: Bound = None
    year_to: Bound = None

    def conditions(self) -> dict[str, Column]:
        """Return a predicate on catalogue rows for each active filter, keyed by filter name."""
        zip_code = (self.zip_code or "").strip(WHITE_SPACE)
        text = (self.text or "").strip(WHITE_SPACE).lower()
        filters = {
            "zip_code": [col("store_zip") == zip_code] if zip_code else [],
            "body_style": (
                [col("body_style") == self.body_style] if self.body_style else []
            ),
            "model_year": _range_predicates(
                col("model_year"), self.year_from, self.year_to
            ),
            "price": _range_predicates(col("price"), self.min_price, self.max_price),
            "text": [searchable_title().contains(text)] if text else [],
        }
        return {
            name: _all_of(predicates)
            for name, predicates in filters.items()
            if predicates
        }


def searchable_title() -> Column:
    """Return the lowercased vehicle title used for text search."""
    return lower(vehicle_title())


def catalogue_order() -> list[Column]:
    """Return the sort keys: store name, brand and model (ignoring case and accents), then id."""
    return [*map(alphabetical, ("store_name", "brand", "model")), col("vehicle_id")]


def catalogue(tables: Tables, search: VehicleSearch | None = None) -> DataFrame:
    """Return the unsold vehicles that match `search` at stores with an address, unordered."""
    stores = stores_with_address(tables).select(
        "store_id",
        "store_name",
        address_line(non_empty("apartment_no")).alias("store_address"),
        col("zip_code").alias("store_zip"),
    )
    conditions = search.conditions() if search else {}
    if "zip_code" in conditions:
        # Filter by ZIP code early; Spark would otherwise shuffle all vehicles for the sales join.
        zip_stores = broadcast_per_store_if_small(
            stores.where(conditions["zip_code"]), tables
        )
        tables = tables.replacing(
            vehicles=tables.vehicles.join(zip_stores, "store_id", "semi")
        )
    listings = unsold_vehicles(tables).join(
        broadcast_per_store_if_small(stores, tables), "store_id"
    )
    return listings.where(_all_of(conditions.values())).select(*CATALOGUE_COLUMNS)


def deletable_vehicles(tables: Tables) -> DataFrame:
    """Return the admin list of unsold vehicles, including those at stores without an address."""
    return (
        unsold_vehicles(tables)
        .join(store_names(tables), "store_id")
        .select(*ADMIN_COLUMNS)
    )


def search_facets(tables: Tables, search: VehicleSearch) -> DataFrame:
    """Count vehicles per facet value, applying every `search` filter except the facet's own.

    All four facets are counted in one pass over the catalogue.
    """
    conditions = search.conditions()
    matches_text = conditions.pop("text", lit(True))
    facet_values = {
        "zip_code": col("store_zip"),
        "body_style": col("body_style"),
        "model_year": col("model_year"),
        "price": floor(col("price") / PRICE_FACET_STEP) * PRICE_FACET_STEP,
    }
    facet_structs = [
        struct(
            lit(facet).alias("facet"),
            value.cast("string").alias("facet_value"),
            _all_of(cond for name, cond in conditions.items() if name != facet).alias(
                "shown"
            ),
        )
        for facet, value in facet_values.items()
    ]
    return (
        catalogue(tables)
        .where(matches_text)
        .select(inline(array(*facet_structs)))
        .where("shown")
        .groupBy("facet", "facet_value")
        .agg(count("*").alias("vehicle_count"))
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, lit(True))


def _range_predicates(value: Column, low: Bound, high: Bound) -> list[Column]:
    bounds = (
        (operator.ge, _pushdown_bound(low, ROUND_CEILING)),
        (operator.le, _pushdown_bound(high, ROUND_FLOOR)),
    )
    return [compare(value, limit) for compare, limit in bounds if limit is not None]


def _pushdown_bound(bound: Bound, rounding: str) -> int | Decimal | None:
    """Convert a price or year `bound` to an equivalent literal that allows predicate pushdown."""
    text = str(bound).strip(WHITE_SPACE)
    if not re.fullmatch(NUMBER_PATTERN, text) or not re.match("[^eE]*[1-9]", text):
        return None
    # The float is only used to keep extreme exponents out of the Decimal arithmetic.
    magnitude = abs(float(text))
    if not _BELOW_ANY_STEP < magnitude < _BEYOND_ANY_VALUE:
        text = repr(
            math.copysign(
                _BELOW_ANY_STEP if magnitude < 1 else _BEYOND_ANY_VALUE, float(text)
            )
        )
    limit = Decimal(text).quantize(Decimal("0.01"), rounding)
    return int(limit) if limit == int(limit) else limit
