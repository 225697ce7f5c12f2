"""Deterministic random values and size-limited samples of labelled texts for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.operators.joins import broadcast_if_few
from forecourt.workspace import materialize

_STRATA_PER_DOUBLING = 16
_MAX_STRATA = 54 * _STRATA_PER_DOUBLING


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the values of `columns`."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sample_by_label(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Randomly sample distinct (`label`, `text`) rows from `examples`, up to `max_bytes` of text.

    The byte budget is split evenly across labels, and a label that fits its budget is included in
    full. Rows without a label or text are ignored. Texts are never truncated, so if nothing fits
    for a label, its first stratum is included even though it exceeds the budget.

    Texts are hashed into strata, each about 4% larger than the previous one. Strata are selected in
    order, skipping any that do not fit, so a text with millions of copies cannot dominate.
    """
    stratum = floor(
        log2(deterministic_uniform("text") + 2.0**-53) * _STRATA_PER_DOUBLING
    )
    valid_examples = examples.select("label", "text").where(col("label").isNotNull())
    valid_examples = valid_examples.where(col("text") != "").withColumn(
        "stratum", stratum
    )
    strata = materialize(
        valid_examples.groupBy("label", "stratum")
        .agg(F.sum(octet_length("text")).alias("bytes"))
        .groupBy("label")
        .agg(sort_array(collect_list(struct("stratum", "bytes"))).alias("strata"))
    )
    n_labels = strata.count()
    stratum_ids = _strata_within_budget(col("strata"), max_bytes // max(n_labels, 1))
    selected = strata.select("label", explode(stratum_ids).alias("stratum"))
    selected = broadcast_if_few(selected, at_most=n_labels * _MAX_STRATA)
    return (
        valid_examples.join(selected, ["label", "stratum"], "left_semi")
        .drop("stratum")
        .distinct()
    )


def _strata_within_budget(strata: Column, max_bytes: int) -> Column:
    def add_if_fits(acc: Column, stratum: Column) -> Column:
        remaining_bytes = acc["left"] - stratum["bytes"]
        selected = array_append(acc["taken"], stratum["stratum"])
        updated = struct(remaining_bytes.alias("left"), selected.alias("taken"))
        return when(remaining_bytes >= 0, updated).otherwise(acc)

    def finalize(acc: Column) -> Column:
        fallback = array(strata[0]["stratum"])
        return when(size(acc["taken"]) > 0, acc["taken"]).otherwise(fallback)

    initial = struct(
        lit(max_bytes).cast("long").alias("left"),
        array().cast("array<long>").alias("taken"),
    )
    return aggregate(strata, initial, add_if_fits, finalize)
