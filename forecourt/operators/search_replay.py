"""Batch replay of all logged searches, with exact results and no search-to-vehicle join.

1. Identical searches are deduplicated. Those with the same text, ZIP code and body style share a
   scope.
2. Stock is counted per model year in nested price bands, from one cent wide upwards. These counts
   are rolled up into scopes one dimension at a time, pruning groups that no search needs.
3. Each search splits its price range into the widest bands that fit and sums their counts. It
   therefore joins to a bounded number of aggregates, however many vehicles it matches.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    char_length,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    substring,
    zeroifnull,
)

from forecourt.functions.parsing import parse_hundredths
from forecourt.functions.text import trim_and_lower, trimmed
from forecourt.operators.catalogue import searchable_title
from forecourt.operators.joins import join_group_aggregates
from forecourt.operators.searches import logged_searches
from forecourt.workspace import materialize, materialize_all, repartition_small_input

# Search criteria matched by equality or substring. An empty string matches anything.
_SCOPE_COLUMNS = ["store_zip", "body_style", "text"]
_CRITERIA_COLUMNS = [
    *_SCOPE_COLUMNS,
    "from_cents",
    "below_cents",
    "year_from",
    "year_to",
]
_WILDCARD = ""

# Price band widths in cents. Each band is nested in a band of the next width, called its block.
_PRICE_BAND_WIDTHS = (1, 100, 5_000, 250_000, 25_000_000, 10**9, 10**11)
_BLOCK_KEY = ["width", "block"]
_PRICE_UPPER_BOUND_CENTS = 10**10

# Each stock row fans out into many bands and scopes, so keep the input per task small.
_STOCK_BYTES_PER_TASK = 30_000


def replay_searches(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the match count and lowest price in `catalogue` for each logged search."""
    searches, stock = materialize_all(
        _parse_search_criteria(requests).distinct(), _aggregate_stock(catalogue)
    )
    distinct_searches, text_matches = materialize_all(
        searches.groupBy(*_CRITERIA_COLUMNS).agg(F.min("seq").alias("search_id")),
        _match_search_texts(stock, searches),
    )
    price_segments = materialize(_split_price_ranges(distinct_searches))
    results = (
        _counts_per_band(
            repartition_small_input(stock, _STOCK_BYTES_PER_TASK),
            text_matches,
            price_segments,
        )
        .join(price_segments, [*_SCOPE_COLUMNS, *_BLOCK_KEY])
        .where((col("band") >= col("start")) & (col("band") < col("stop")))
        .where(col("model_year").between(col("year_from"), col("year_to")))
        .groupBy("search_id")
        .agg(F.sum("cars").alias("match_count"), F.min("price").alias("lowest_price"))
    )
    return searches.join(
        distinct_searches.join(results, "search_id"), _CRITERIA_COLUMNS, "left"
    ).select("seq", zeroifnull("match_count").alias("match_count"), "lowest_price")


def match_title_substrings(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the distinct (`title`, `text`) pairs where the title contains the text.

    Only title substrings with the same first character and length as some text are generated.
    These candidates are then matched to the texts with an equi-join.
    """
    blocking_keys = texts.select(
        substring("text", 1, 1).alias("initial"), char_length("text").alias("length")
    ).distinct()
    start, length = col("start"), col("length")
    substrings = (
        titles.withColumn("start", explode(sequence(lit(1), char_length("title"))))
        .withColumn("initial", substring("title", start, 1))
        .join(blocking_keys, "initial")
        .where(start + length - 1 <= char_length("title"))
        .select("title", substring("title", start, length).alias("text"))
    )
    return join_group_aggregates(substrings, texts, ["text"], "semi").distinct()


def _parse_search_criteria(requests: DataFrame) -> DataFrame:
    """Parse each logged search the same way `catalogue.VehicleSearch` parses a form.

    The price bounds become the half-open interval [`from_cents`, `below_cents`).
    """

    def parse_price_bound(field: str, round_up: bool, default: int) -> Column:
        bound = coalesce(
            parse_hundredths(col(f"criteria.{field}"), round_up), lit(default)
        )
        return least(greatest(bound, lit(min_cents)), lit(max_cents))

    def parse_year_bound(field: str, round_up: bool, default: str) -> Column:
        bound = parse_hundredths(col(f"criteria.{field}"), round_up) / 100
        return coalesce(bound, lit(float(default))).alias(field)

    min_cents = -_PRICE_UPPER_BOUND_CENTS
    max_cents = _PRICE_UPPER_BOUND_CENTS
    return (
        logged_searches(requests)
        .select(
            "seq",
            trim_and_lower("criteria.search_text").alias("text"),
            trimmed("criteria.zip_code").alias("store_zip"),
            "criteria.body_style",
            parse_price_bound("min_price", True, min_cents).alias("from_cents"),
            (parse_price_bound("max_price", False, max_cents - 1) + 1).alias(
                "below_cents"
            ),
            parse_year_bound("year_from", True, "-inf"),
            parse_year_bound("year_to", False, "inf"),
        )
        .fillna(_WILDCARD, _SCOPE_COLUMNS)
    )


def _aggregate_stock(catalogue: DataFrame) -> DataFrame:
    group_keys = [
        searchable_title().alias("title"),
        "store_zip",
        "body_style",
        "model_year",
        "price",
    ]
    return catalogue.groupBy(*group_keys).agg(count("*").alias("cars"))


def _match_search_texts(stock: DataFrame, searches: DataFrame) -> DataFrame:
    titles = stock.select("title").distinct()
    text_matches = match_title_substrings(searches.select("text").distinct(), titles)
    return text_matches.unionByName(titles.withColumn("text", lit(_WILDCARD)))


def _explode_with_wildcard(column: str) -> Column:
    return explode(array_distinct(array(column, lit(_WILDCARD))))


def _explode_band_widths(df: DataFrame) -> DataFrame:
    pairs = ", ".join(
        f"({width}L, {block_width}L)"
        for width, block_width in itertools.pairwise(_PRICE_BAND_WIDTHS)
    )
    return df.selectExpr("*", f"inline(array({pairs})) AS (width, block_width)")


def _floor_to_width(cents: Column, width: str) -> Column:
    return cents - pmod(cents, col(width))


def _ceil_to_width(cents: Column, width: str) -> Column:
    return cents + pmod(-cents, col(width))


def _split_price_ranges(searches: DataFrame) -> DataFrame:
    """Split each price range into [`start`, `stop`) segments of consecutive bands within one block.

    At each width, the segments cover the bands on either side of the whole blocks in the range.
    """
    low = col("from_cents")
    high = col("below_cents")
    bands_start = _ceil_to_width(low, "width")
    bands_end = _floor_to_width(high, "width")
    blocks_start = _ceil_to_width(low, "block_width")
    blocks_end = _floor_to_width(high, "block_width")
    lower_segment = (bands_start, least(blocks_start, bands_end))
    upper_segment = (greatest(blocks_start, blocks_end), bands_end)
    return (
        _explode_band_widths(searches)
        .select(
            "*", stack(lit(2), *lower_segment, *upper_segment).alias("start", "stop")
        )
        .where(col("start") < col("stop"))
        .withColumn("block", _floor_to_width(col("start"), "block_width"))
        .select(
            *_SCOPE_COLUMNS,
            *_BLOCK_KEY,
            "start",
            "stop",
            "search_id",
            "year_from",
            "year_to",
        )
    )


def _counts_per_band(
    stock: DataFrame, text_matches: DataFrame, price_segments: DataFrame
) -> DataFrame:
    """Aggregate `cars` and minimum `price` per scope, year and `band` in the searched blocks.

    Search texts are joined last to limit fan-out: a title matches many texts, and by then most ZIP
    codes and bands have been aggregated away.
    """

    def filter_to_searched(counts: DataFrame, *scope_columns: str) -> DataFrame:
        join_keys = [*_BLOCK_KEY, *scope_columns]
        return join_group_aggregates(
            counts, price_segments.select(*join_keys).distinct(), join_keys, "semi"
        )

    def reaggregate(counts: DataFrame) -> DataFrame:
        group_keys = [name for name in counts.columns if name not in ("cars", "price")]
        aggregates = [F.sum("cars").alias("cars"), F.min("price").alias("price")]
        return counts.groupBy(*group_keys).agg(*aggregates)

    cents = (col("price") * 100).cast("bigint")
    band_columns = {
        "block": _floor_to_width(cents, "block_width"),
        "band": _floor_to_width(cents, "width"),
    }
    counts = filter_to_searched(
        _explode_band_widths(stock).withColumns(band_columns).drop("block_width")
    )
    counts = reaggregate(
        filter_to_searched(
            counts.withColumn("store_zip", _explode_with_wildcard("store_zip")),
            "store_zip",
        )
    )
    counts = counts.withColumn("body_style", _explode_with_wildcard("body_style"))
    counts = reaggregate(filter_to_searched(counts, "store_zip", "body_style"))
    return reaggregate(
        filter_to_searched(
            counts.join(text_matches, "title").drop("title"), *_SCOPE_COLUMNS
        )
    )
