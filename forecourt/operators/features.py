"""Vehicle features: listing, search and frequent itemset mining.

A vehicle links to a feature at most once, so the size of the arrays collected here is bounded by
the total number of features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from forecourt.functions.text import alphabetical, folded
from forecourt.operators.facts import unsold_vehicles
from forecourt.operators.joins import union_all
from forecourt.sources.tables import Tables
from forecourt.workspace import materialize, repartition_small_input

MIN_BUNDLE_SUPPORT = Fraction(2, 100)

# Feature sets compress very well, so keep the input size per task small.
_SETS_BYTES_PER_TASK = 100_000


def named_feature_links(tables: Tables) -> DataFrame:
    """Join vehicle-feature links to feature names, dropping links to unknown features."""
    links = tables.vehicle_feat_map.join(tables.vehicle_features, "feature_id")
    return links.select("vehicle_id", "feature_id", "feature_name")


def feature_lists(tables: Tables) -> DataFrame:
    """Return each unsold vehicle's features as an alphabetical, comma-separated string."""
    entry = struct(
        alphabetical("feature_name").alias("order"), "feature_id", "feature_name"
    )
    entries = sort_array(collect_list(when(col("feature_id").isNotNull(), entry)))
    return (
        unsold_vehicles(tables)
        .join(named_feature_links(tables), "vehicle_id", "left")
        .groupBy("vehicle_id")
        .agg(
            count("feature_id").alias("feature_count"),
            array_join(entries["feature_name"], ", ").alias("feature_list"),
        )
    )


def vehicles_with_features(
    tables: Tables, required_features: Sequence[str]
) -> DataFrame:
    """Return the unsold vehicles with all `required_features`, ignoring case and accents."""
    name = folded("feature_name")
    has_feature = [
        bool_or(name == folded(lit(feature))) for feature in required_features
    ]
    matches = (
        named_feature_links(tables)
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("feature_count"),
            array(*has_feature, lit(True)).alias("has"),
        )
        .where(array_min("has"))
    )
    return (
        unsold_vehicles(tables)
        .join(matches, "vehicle_id", "inner" if required_features else "left")
        .select("vehicle_id", "brand", "model", "price", "store_id", "feature_count")
        .fillna({"feature_count": 0})
    )


def feature_bundles(
    tables: Tables, min_support: Fraction = MIN_BUNDLE_SUPPORT
) -> DataFrame:
    """Find itemsets of two or more features that meet `min_support` among vehicles with features.

    Itemsets grow by one feature per pass, and only frequent ones are extended (Apriori). Each pass
    starts from the materialized frequent itemsets of the previous one and shuffles only partial
    counts. FP-growth would send all sets containing a given feature to a single task.
    """
    feature_sets = materialize(
        named_feature_links(tables)
        .join(tables.vehicles, "vehicle_id", "semi")
        .groupBy("vehicle_id")
        .agg(sort_array(collect_set("feature_id")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("cars"))
    )
    num_vehicles = feature_sets.agg(F.sum("cars")).first()[0] or 1
    min_count = math.ceil(min_support * num_vehicles)

    prefixes = feature_sets.withColumn("bundle", array().cast("array<bigint>"))
    frequent_by_size: list[DataFrame] = []
    while not frequent_by_size or not prefixes.isEmpty():
        candidates = _extend_bundles(
            repartition_small_input(prefixes, _SETS_BYTES_PER_TASK)
        )
        counts = candidates.groupBy("bundle").agg(F.sum("cars").alias("vehicle_count"))
        frequent_by_size.append(
            materialize(counts.where(col("vehicle_count") >= min_count))
        )
        prefixes = materialize(
            candidates.where(size("rest") > 0).join(
                frequent_by_size[-1], "bundle", "semi"
            )
        )

    bundles = union_all(frequent_by_size).where(size("bundle") > 1)
    return bundles.select(
        array_join(col("bundle").cast("array<string>"), ",").alias("feature_ids"),
        size("bundle").alias("bundle_size"),
        "vehicle_count",
        (col("vehicle_count") / num_vehicles).alias("support"),
    )


def _extend_bundles(prefixes: DataFrame) -> DataFrame:
    """Extend each `bundle` by each item of `rest`, the higher feature ids on the same vehicles."""
    return prefixes.select("*", posexplode("rest").alias("place", "feature_id")).select(
        concat("bundle", array("feature_id")).alias("bundle"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "cars",
    )
