"""Test every job with an exact result against its reference SQL, on standard and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.plans import (
    changes,
    changes_sql,
    dashboard,
    dashboard_sql,
    exports,
    exports_sql,
    loads,
    loads_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    stock,
    stock_sql,
    users,
    users_sql,
)
from forecourt.session import settings
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, get_data_dir

REFERENCE_SQL = {
    dashboard.inventory_by_body_type: dashboard_sql.INVENTORY_BY_BODY_TYPE,
    dashboard.monthly_sales_by_body_type: dashboard_sql.MONTHLY_SALES_BY_BODY_TYPE,
    dashboard.high_performing_stores: dashboard_sql.HIGH_PERFORMING_STORES,
    dashboard.register_views: dashboard_sql.REGISTER_VIEWS,
    dashboard.available_vehicles: dashboard_sql.AVAILABLE_VEHICLES,
    dashboard.available_vehicles_by_zip: dashboard_sql.AVAILABLE_VEHICLES_BY_ZIP,
    dashboard.search_vehicles: dashboard_sql.SEARCH_VEHICLES,
    dashboard.admin_vehicles: dashboard_sql.ADMIN_VEHICLES,
    dashboard.recent_transactions: dashboard_sql.RECENT_TRANSACTIONS,
    dashboard.store_zips: dashboard_sql.STORE_ZIPS,
    dashboard.stores: dashboard_sql.STORES,
    exports.export_json: exports_sql.EXPORT_JSON,
    exports.dashboard_export: exports_sql.DASHBOARD_EXPORT,
    exports.vehicle_listing_report: exports_sql.VEHICLE_LISTING_REPORT,
    exports.admin_listing_report: exports_sql.ADMIN_LISTING_REPORT,
    exports.transaction_report: exports_sql.TRANSACTION_REPORT,
    exports.performance_report: exports_sql.PERFORMANCE_REPORT,
    exports.store_zip_labels: exports_sql.STORE_ZIP_LABELS,
    loads.load_tables: loads_sql.LOAD_TABLES,
    loads.load_staged_sales: loads_sql.LOAD_STAGED_SALES,
    loads.assign_ids: loads_sql.ASSIGN_IDS,
    loads.bulk_load_quarantine: loads_sql.BULK_LOAD_QUARANTINE,
    loads.rebuild_database: loads_sql.REBUILD_DATABASE,
    loads.store_extract: loads_sql.STORE_EXTRACT,
    quality.check_not_null: quality_sql.CHECK_NOT_NULL,
    quality.check_unique: quality_sql.CHECK_UNIQUE,
    quality.check_foreign_keys: quality_sql.CHECK_FOREIGN_KEYS,
    quality.check_enums: quality_sql.CHECK_ENUMS,
    quality.check_ranges: quality_sql.CHECK_RANGES,
    quality.check_type_bounds: quality_sql.CHECK_TYPE_BOUNDS,
    quality.check_password_policy: quality_sql.CHECK_PASSWORD_POLICY,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.check_stored_references: quality_sql.CHECK_STORED_REFERENCES,
    quality.check_conventions: quality_sql.CHECK_CONVENTIONS,
    changes.ingest_vehicles: changes_sql.INGEST_VEHICLES,
    changes.register_buyers: changes_sql.REGISTER_BUYERS,
    changes.delete_unsold_vehicles: changes_sql.DELETE_UNSOLD_VEHICLES,
    changes.apply_admin_changes: changes_sql.APPLY_ADMIN_CHANGES,
    changes.stock_after_changes: changes_sql.STOCK_AFTER_CHANGES,
    changes.backfill_manager_stores: changes_sql.BACKFILL_MANAGER_STORES,
    users.resolve_users: users_sql.RESOLVE_USERS,
    users.audit_access: users_sql.AUDIT_ACCESS,
    users.audit_session_expiry: users_sql.AUDIT_SESSION_EXPIRY,
    users.replay_searches: users_sql.REPLAY_SEARCHES,
    users.search_to_purchase: users_sql.SEARCH_TO_PURCHASE,
    users.user_households: users_sql.USER_HOUSEHOLDS,
    users.duplicate_addresses: users_sql.DUPLICATE_ADDRESSES,
    sales.store_scorecard: sales_sql.STORE_SCORECARD,
    sales.sales_rollup: sales_sql.SALES_ROLLUP,
    sales.store_sales_trend: sales_sql.STORE_SALES_TREND,
    sales.high_performing_streaks: sales_sql.HIGH_PERFORMING_STREAKS,
    sales.top_models_per_store: sales_sql.TOP_MODELS_PER_STORE,
    sales.buyer_receipts: sales_sql.BUYER_RECEIPTS,
    stock.inventory_aging: stock_sql.INVENTORY_AGING,
    stock.inventory_history: stock_sql.INVENTORY_HISTORY,
    stock.time_to_sell: stock_sql.TIME_TO_SELL,
    stock.duplicate_listings: stock_sql.DUPLICATE_LISTINGS,
    stock.price_outliers: stock_sql.PRICE_OUTLIERS,
    stock.search_facets: stock_sql.SEARCH_FACETS,
    stock.similar_vehicles: stock_sql.SIMILAR_VEHICLES,
    stock.vehicle_feature_lists: stock_sql.VEHICLE_FEATURE_LISTS,
    stock.search_by_features: stock_sql.SEARCH_BY_FEATURES,
    stock.feature_bundles: stock_sql.FEATURE_BUNDLES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_source):
    """Submit the selected comparisons to a thread pool, since a single one leaves most cores idle."""

    def run_comparison(job, tables: str) -> int:
        source = odd_source if tables == "odd" else get_data_dir(tables)
        session = spark.newSession()
        with settings(session, LARGE_INPUT_CONF if tables == "odd" else {}):
            return assert_matches_sql(job(session, source), REFERENCE_SQL[job], source)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, comparisons, job, tables):
    row_count = comparisons[request.node.name].result()
    assert row_count > 0
