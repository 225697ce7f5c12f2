"""Split staged rows into valid rows to load and rejected rows to quarantine."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    when,
)

from forecourt.operators.graphs import reachable_nodes
from forecourt.operators.joins import union_all
from forecourt.operators.quality import parent_keys, pointers, find_unique_violations
from forecourt.operators.staging import parse_rows, stored_columns
from forecourt.schema import TABLES
from forecourt.workspace import materialize


@dataclass(frozen=True)
class LoadResult:
    """The eight typed tables, and each rejected line with its `outcome`, `reasons` and `cells`.

    `cells` holds raw values for invalid lines and parsed values for duplicate or orphaned lines.
    """

    tables: dict[str, DataFrame]
    quarantine: DataFrame


def parse(staged: DataFrame, today: date) -> DataFrame:
    """Materialize `staging.parse_rows` with a `valid` flag; `cells` is null for valid lines."""
    is_valid = array_size("faults").eqNullSafe(0)
    raw_cells = when(~is_valid, col("cells"))
    return materialize(
        parse_rows(staged, today).withColumns({"valid": is_valid, "cells": raw_cells})
    )


def build_typed_tables(valid: DataFrame, today: date) -> dict[str, DataFrame]:
    """Split valid rows from `parse` into the eight typed tables in a single pass."""
    partitioned = materialize(
        valid.select("values", "table_name"), split_by="table_name"
    )
    return {
        name: partitioned.where(col("table_name") == name).select(
            *stored_columns(table, today)
        )
        for name, table in TABLES.items()
    }


def split_valid_and_rejected(staged: DataFrame, today: date) -> LoadResult:
    """Keep the largest set of staged rows that satisfies all constraints; quarantine the rest."""
    parsed = parse(staged, today)
    quarantine = find_rejected_lines(parsed)
    accepted = parsed.join(quarantine.select("line_no"), "line_no", "anti")
    return LoadResult(build_typed_tables(accepted, today), quarantine)


def find_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows from `parse` that cannot be loaded, for `LoadResult.quarantine`.

    A line gets the first outcome that applies: `misshapen` (malformed), `invalid` (violates a
    row-level constraint), `duplicate` (duplicates an earlier valid line) or `orphaned` (references
    a missing or rejected row, directly or transitively). The last two checks use only keys and
    line numbers.
    """
    valid = parsed.where("valid")
    duplicates = materialize(
        find_unique_violations(valid).select("line_no", "rule_name")
    )
    fk_violations = _find_cascading_fk_violations(
        valid.join(duplicates, "line_no", "anti")
    )
    key_violations = materialize(
        union_all(
            violations.withColumn("outcome", lit(outcome))
            for outcome, violations in (
                ("duplicate", duplicates),
                ("orphaned", fk_violations),
            )
        )
        .groupBy("line_no", "outcome")
        .agg(sort_array(collect_set("rule_name")).alias("reasons"))
    )
    invalid = parsed.where(~col("valid")).withColumns(
        {
            "outcome": when(col("well_shaped"), "invalid").otherwise("misshapen"),
            "reasons": coalesce("faults", array(lit("misshapen"))),
        }
    )
    quarantine = invalid.unionByName(
        valid.join(key_violations, "line_no").withColumn("cells", col("values"))
    )
    return quarantine.select("line_no", "table_name", "outcome", "reasons", "cells")


def _find_cascading_fk_violations(candidates: DataFrame) -> DataFrame:
    """Return `line_no` and `rule_name` for each foreign key whose parent is missing or rejected.

    Rejections cascade through the schema: from addresses to users and stores, around the
    store-manager cycle, from stores to their staff and vehicles, and finally to sales and links.
    """
    references = materialize(
        pointers(candidates)
        .join(parent_keys(candidates), ["parent", "value"], "left")
        .select("line_no", "rule_name", "parent_line")
    )
    orphans = references.where(col("parent_line").isNull())

    def find_violations(rejected: DataFrame) -> DataFrame:
        rejected_parents = rejected.select(col("line_no").alias("parent_line"))
        return orphans.unionByName(
            references.join(rejected_parents, "parent_line", "semi")
        )

    def cascade_one_level(rejected: DataFrame) -> DataFrame:
        return materialize(
            union_all([rejected, find_violations(rejected)]).select("line_no")
        )

    before_cycle = cascade_one_level(orphans)
    after_cycle = cascade_one_level(
        before_cycle.unionByName(
            _find_cascade_rejected_stores(references, before_cycle)
        )
    )
    return find_violations(after_cycle).select("line_no", "rule_name")


def _find_cascade_rejected_stores(
    references: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return the line numbers of stores rejected as a result of the `rejected` lines.

    A store references its manager, who may reference another store, and so on. A store is kept
    unless this chain reaches a rejected line, so a store and a manager that depend only on each
    other are both kept.
    """
    rule = col("rule_name")
    store_managers = references.where(rule == "fk_store_manager").select(
        col("line_no").alias("dst"), col("parent_line").alias("manager")
    )
    user_stores = references.where(rule == "fk_user_store").select(
        col("line_no").alias("manager"), col("parent_line").alias("src")
    )
    required_lines = store_managers.select(
        "dst", explode(array("dst", "manager")).alias("line_no")
    )
    seeds = required_lines.join(rejected, "line_no", "semi").select(
        col("dst").alias("node")
    )
    edges = store_managers.join(user_stores, "manager").select("src", "dst")
    return reachable_nodes(edges, seeds).toDF("line_no")
