"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from forecourt import open_tables
from forecourt.operators import joins
from forecourt.operators.catalogue import VehicleSearch, catalogue
from forecourt.operators.facts import unsold_vehicles
from forecourt.plans import dashboard, loads, quality, sales, stock, users
from forecourt.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    get_data_dir,
    get_executed_plan,
    plans_run,
    collect_tuples,
)

# Lower the AQE skew thresholds to suit test data, leaving other rules at their defaults.
LOW_SKEW_THRESHOLD_CONF = {
    **LARGE_INPUT_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def source(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield get_data_dir("sf0.001")


def test_inventory_report_uses_anti_join_and_column_pruning(spark, source):
    plan = get_executed_plan(dashboard.inventory_by_body_type(spark, source))
    assert "LeftAnti" in plan
    assert (
        "ReadSchema: struct<vehicle_id:bigint,body_style:string,store_id:bigint>"
        in plan
    )
    assert "ReadSchema: struct<vehicle_id:bigint>" in plan


def test_month_filter_is_pushed_down_to_sales_scan(spark, source):
    plan = get_executed_plan(dashboard.monthly_sales_by_body_type(spark, source))
    assert "GreaterThanOrEqual(purchase_date,2025-05-01)" in plan
    assert "LessThanOrEqual(purchase_date,2025-05-31)" in plan


def test_search_filters_are_pushed_down_to_scans(spark, source):
    search = VehicleSearch(
        zip_code="00142", body_style="SUV", min_price="999.5", year_to=2023
    )
    plan = get_executed_plan(catalogue(open_tables(spark, source), search))
    assert "EqualTo(zip_code,00142)" in plan and "EqualTo(body_style,SUV)" in plan
    assert (
        "GreaterThanOrEqual(price,999.50)" in plan
        and "LessThanOrEqual(model_year,2023)" in plan
    )


def test_vehicles_are_filtered_by_zip_code_before_shuffle(spark, source):
    with settings(spark, LARGE_INPUT_CONF):
        plan = get_executed_plan(
            catalogue(open_tables(spark, source), VehicleSearch(zip_code="00142"))
        )
    pre_shuffle_plan = plan.split("Exchange hashpartitioning(vehicle_id")[1]
    assert re.search(r"BroadcastHashJoin \[store_id.*LeftSemi", pre_shuffle_plan)


def test_stores_are_broadcast_only_below_size_threshold(spark, source, monkeypatch):
    with settings(spark, LARGE_INPUT_CONF):
        broadcast_df = dashboard.inventory_by_body_type(spark, source)
        assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
        monkeypatch.setattr(joins, "MAX_BROADCAST_SOURCE_BYTES", 100)
        shuffled_df = dashboard.inventory_by_body_type(spark, source)
        assert "Broadcast" not in get_executed_plan(shuffled_df)
        assert_same_rows(collect_tuples(shuffled_df), collect_tuples(broadcast_df))


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_join_group_aggregates_splits_skewed_partitions(spark, how):
    ids_df = spark.range(0, 60_000, numPartitions=8)
    df = ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 97) AS key", "sha(string(id)) AS bulk"
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        agg_df = df.groupBy("key").agg(F.min("id").alias("first"))
        assert "skew=true" not in get_executed_plan(df.join(agg_df, "key", how))
        assert "skew=true" in get_executed_plan(
            joins.join_group_aggregates(df, agg_df, ["key"], how)
        )


def test_top_models_limit_is_applied_before_shuffle(spark, source):
    plan = get_executed_plan(sales.top_models_per_store(spark, source))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


@pytest.mark.parametrize("job", [quality.check_not_null, quality.check_type_bounds])
def test_field_checks_use_single_scan_without_shuffle(spark, source, job):
    plan = get_executed_plan(job(spark, source))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        users.replay_searches,
        users.search_to_purchase,
        stock.similar_vehicles,
        stock.inventory_history,
    ],
)
def test_jobs_prone_to_cross_joins_use_only_equi_joins(spark, source, job):
    with plans_run(spark) as plans:
        final_plan = get_executed_plan(job(spark, source))
    assert "SinglePartition" not in final_plan
    assert plans and not re.search(
        "Cartesian|NestedLoop|EvalPython|MapIn", "".join(plans)
    )


def test_bucketed_warehouse_joins_vehicles_and_sales_without_shuffle(
    spark, source, tmp_path
):
    loads.build_warehouse(
        spark, source, "bucketed", str(tmp_path / "bucketed"), buckets=4
    )
    with settings(spark, LARGE_INPUT_CONF):
        unsold = unsold_vehicles(open_tables(spark, "catalog:bucketed", verify=True))
        assert "Exchange" not in get_executed_plan(unsold)
    assert_same_rows(
        collect_tuples(sales.store_scorecard(spark, "catalog:bucketed")),
        collect_tuples(sales.store_scorecard(spark, source)),
    )
