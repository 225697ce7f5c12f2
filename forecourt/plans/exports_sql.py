"""DuckDB reference queries for the jobs in `exports`, using their default parameters."""

from forecourt.plans.dashboard_sql import STORE_ZIPS
from forecourt.plans.shared_sql import (
    CATALOGUE,
    LATEST_SALES,
    REPORTS,
    SOLD,
    UNSOLD,
    format_money,
    trim,
)

EXPORT_JSON = f"""
WITH {UNSOLD}
SELECT vehicle_id, CAST(json_object(
    'VehicleID', vehicle_id, 'Brand', brand, 'Model', model, 'Year', model_year,
    'ExteriorColor', exterior_color, 'Price', CAST(price AS VARCHAR), 'MPG', mpg,
    'RangeMiles', range_miles) AS VARCHAR) AS json_line
FROM unsold
"""

DASHBOARD_EXPORT = f"""
WITH {REPORTS}, {LATEST_SALES}
SELECT panel, row_count, CAST(coalesce(amount, 0) AS DECIMAL(20, 2)) AS amount_total
FROM (
    SELECT 'store_zips' AS panel, count(DISTINCT zip_code) AS row_count, 0 AS amount FROM located
    UNION ALL SELECT 'vehicles', count(*), sum(price) FROM catalogue
    UNION ALL SELECT 'inventory', count(*), sum(available_vehicles)::BIGINT FROM inventory
    UNION ALL SELECT 'monthly_sales', count(*), sum(cars_sold_this_month)::BIGINT FROM this_month
    UNION ALL
    SELECT 'high_performing_stores', count(*), sum(total_cars_sold)::BIGINT FROM good_months
    UNION ALL SELECT 'transactions', count(*), sum(sale_price) FROM latest_sales)
"""

VEHICLE_LISTING_REPORT = f"""
WITH {CATALOGUE}
SELECT vehicle_id,
       coalesce(nullif({trim("brand || ' ' || model")}, ''), 'ID ' || vehicle_id) AS title,
       mileage || ' mi · ext ' || coalesce(nullif(exterior_color, ''), '—') AS detail,
       model_year,
       {format_money("price")} AS price_text,
       coalesce(nullif(concat_ws(' · ', nullif(vehicle_condition, ''), nullif(body_style, '')), ''),
                '—') AS condition_text,
       coalesce(nullif(concat_ws(chr(10),
           nullif(concat_ws(' · ', nullif(fuel_type, ''), nullif(transmission, ''),
                            nullif(drivetrain, '')), ''),
           'MPG ' || mpg, 'Range ' || range_miles || ' mi'), ''), '—') AS powertrain,
       store_name, store_address
FROM catalogue
"""

ADMIN_LISTING_REPORT = f"""
WITH {UNSOLD}
SELECT vehicle_id, brand || ' ' || model AS title, model_year, {format_money("price")} AS price_text,
       body_style || ' · ' || fuel_type AS body_fuel, store_name
FROM unsold JOIN stores USING (store_id)
"""

TRANSACTION_REPORT = f"""
WITH {SOLD}, {LATEST_SALES}
SELECT trans_id, strftime(purchase_date, '%-m/%-d/%Y') AS date_text, buyer_name, buyer_email,
       coalesce(nullif(concat_ws(' ', nullif(brand, ''), nullif(model, ''), nullif(model_year, 0)),
                       ''), '—') AS vehicle_text,
       body_style, store_name, {format_money("sale_price")} AS price_text, list_position
FROM latest_sales
"""

PERFORMANCE_REPORT = f"""
WITH {REPORTS}
SELECT store_id, store_name, store_address, manager_name,
       strftime(make_date(sale_year, sale_month, 1), '%B %Y') AS month_label,
       total_cars_sold AS cars_sold
FROM good_months
"""

STORE_ZIP_LABELS = f"""
SELECT zip_code, zip_code || ' — ' || city || ', ' || state_code AS zip_label, list_position
FROM ({STORE_ZIPS})
"""
