"""DuckDB reference queries for the jobs in `dashboard`, using their default parameters."""

from forecourt.plans.shared_sql import (
    CATALOGUE,
    LATEST_SALES,
    STORES_WITH_ADDRESS,
    REPORTS,
    SOLD,
    UNSOLD,
    alphabetical_sort_key,
)

_POSITION = f"""row_number() OVER (ORDER BY {alphabetical_sort_key("store_name")}, {alphabetical_sort_key("brand")},
    {alphabetical_sort_key("model")}, vehicle_id) AS list_position"""

INVENTORY_BY_BODY_TYPE = f"WITH {REPORTS} SELECT * FROM inventory"

MONTHLY_SALES_BY_BODY_TYPE = f"WITH {REPORTS} SELECT * FROM this_month"

HIGH_PERFORMING_STORES = f"WITH {REPORTS} SELECT * FROM good_months"

REGISTER_VIEWS = f"""
WITH {REPORTS}
SELECT * FROM (
    SELECT store_id, store_name,
           (SELECT CAST(coalesce(sum(available_vehicles), 0) AS BIGINT)
            FROM inventory WHERE store_id = p.store_id) AS available_vehicles,
           (SELECT CAST(coalesce(sum(cars_sold_this_month), 0) AS BIGINT)
            FROM this_month WHERE store_id = p.store_id) AS cars_sold_this_month,
           (SELECT count(*) FROM good_months WHERE store_id = p.store_id) AS high_performing_months
    FROM profiles p)
WHERE available_vehicles + cars_sold_this_month + high_performing_months > 0
"""

AVAILABLE_VEHICLES = f"WITH {CATALOGUE} SELECT *, {_POSITION} FROM catalogue"

AVAILABLE_VEHICLES_BY_ZIP = f"{AVAILABLE_VEHICLES} WHERE store_zip = '00142'"

SEARCH_VEHICLES = f"""
{AVAILABLE_VEHICLES}
WHERE contains(lower(brand || ' ' || model), 'enno t') AND body_style = 'SUV'
  AND price >= 15000 AND model_year BETWEEN 2016 AND 2023
"""

ADMIN_VEHICLES = f"""
WITH {UNSOLD}
SELECT vehicle_id, brand, model, model_year, price, body_style, fuel_type, store_name, {_POSITION}
FROM unsold JOIN stores USING (store_id)
"""

RECENT_TRANSACTIONS = f"WITH {SOLD}, {LATEST_SALES} SELECT * FROM latest_sales"

STORE_ZIPS = f"""
WITH {STORES_WITH_ADDRESS}
SELECT zip_code, city, state_code, row_number() OVER (ORDER BY zip_code) AS list_position
FROM zip_codes WHERE zip_code IN (SELECT zip_code FROM located)
"""

STORES = f"""
SELECT store_id, store_name,
       row_number() OVER (ORDER BY {alphabetical_sort_key("store_name")}, store_id) AS list_position
FROM stores
"""
