"""Upsampling and downsampling documents so that each source has its share of a training mix.

Word counts are summed per source, and each source gets a target that determines its sampling rate.
A document is emitted floor(rate) times, plus once more with probability equal to the fractional
part. The sources stay in a DataFrame throughout, so there can be any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.llm.sampling import deterministic_uniform
from forecourt.llm.tasks import Columns, annotate, temp_column_name
from forecourt.operators.joins import broadcast_if_small
from forecourt.operators.ordering import with_global_row_number
from forecourt.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a training mix.

    `weights` maps sources to weights, and unlisted sources get 0. A sequence is instead assigned
    round-robin to the sources in code point order, with the null source last.

    A total of `budget` times the corpus word count is allocated by weight. Each source is capped at
    `max_repeats` times its own word count, and any excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 4
    seed: int = 0


def plan_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's `size` and `copies`, and its source's `source_size` and `target`.

    Sizes count words split on ASCII whitespace. Rows with a null `source` form one source. A
    source with no words gets no copies. Sampling depends only on the seed, the id and the text, so
    results are the same across reruns and for duplicate rows.
    """
    planned, plan_col = _with_plan(docs, config)
    fields = planned.schema[plan_col].dataType.names
    return planned.withColumns({name: col(plan_col)[name] for name in fields}).drop(
        plan_col
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row according to `plan_copies`, adding a 1-based `copy` column."""
    planned, plan_col = _with_plan(docs, config)
    copies = col(plan_col)["copies"]
    copy_numbers = when(copies > 0, sequence(lit(1), copies))
    return planned.withColumn("copy", explode(copy_numbers)).drop(plan_col)


def _with_plan(docs: DataFrame, config: MixConfig) -> tuple[DataFrame, str]:
    """Return `docs` with the sampling plan as a struct column, and that column's name."""
    stats_col = temp_column_name()
    source_col = temp_column_name()
    plan_col = temp_column_name()
    sized = annotate(docs, _word_counts, "size long", into=stats_col)
    sources = materialize(
        sized.groupBy("source").agg(F.sum(col(stats_col)["size"]).alias("size"))
    )
    targets = _with_targets(_with_weights(sources, config.weights), config)
    targets = targets.select(struct("source", "size", "target").alias(source_col))
    joined = sized.join(
        broadcast_if_small(targets, bounded_by=sources),
        col("source").eqNullSafe(col(source_col)["source"]),
    )

    source_size = col(source_col)["size"]
    target = col(source_col)["target"]
    rate = zeroifnull(try_divide(target, source_size))
    round_up = deterministic_uniform(lit(config.seed), "doc_id", "text") < rate - floor(
        rate
    )
    plan = struct(
        col(stats_col)["size"].alias("size"),
        source_size.alias("source_size"),
        target.alias("target"),
        (floor(rate).cast("int") + round_up.cast("int")).alias("copies"),
    )
    return joined.withColumn(plan_col, plan).drop(stats_col, source_col), plan_col


def _word_counts(texts: list[bytes]) -> Columns:
    return {"size": [len(text.split()) for text in texts]}


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ordered = with_global_row_number(sources, [asc_nulls_last("source")], "position")
    weight_idx = ((col("position") - 1) % len(weights)).cast("int")
    return ordered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_idx]
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word targets by water-filling until the budget is met or every source is capped."""
    weight = col("weight")
    cap = (col("size") * config.max_repeats).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total, capped, active_weight = sources.agg(
            F.sum("size"), F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (config.budget * total - (capped or 0)) / active_weight
            if active_weight
            else 0
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale
