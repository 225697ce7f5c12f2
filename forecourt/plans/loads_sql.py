"""DuckDB reference queries for the jobs in `loads`, using their default parameters."""

from forecourt.plans.shared_sql import LOAD_TIME, VALIDATED_LOAD, STAGED

TABLE_NAMES = (
    "zip_codes",
    "addresses",
    "user_info",
    "stores",
    "vehicles",
    "vehicle_features",
    "vehicle_feat_map",
    "vehicle_sales",
)

LOAD_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count,
           CAST(max(length(cell)) FILTER (column_type = 'VARCHAR') AS INTEGER) AS max_length
    FROM (FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table})
          UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
    JOIN (DESCRIBE {table}) USING (column_name)
    GROUP BY column_name""" for table in TABLE_NAMES)

LOAD_STAGED_SALES = f"""
WITH {STAGED}
SELECT line_no, CAST(v[1] AS BIGINT) AS trans_id, CAST(v[2] AS BIGINT) AS buyer_id,
       CAST(v[3] AS BIGINT) AS vehicle_id, CAST(v[4] AS DECIMAL(10, 2)) AS sale_price,
       CAST(v[5] AS DATE) AS purchase_date, {LOAD_TIME} AS created_stamp, unreadable_cells
FROM (SELECT line_no, list(value ORDER BY place) AS v,
             CAST(count(cell) - count(value) AS INTEGER) AS unreadable_cells
      FROM staged_cells WHERE table_name = 'vehicle_sales' GROUP BY line_no)
"""

ASSIGN_IDS = f"""
WITH highest(table_name, id) AS (
    SELECT 'addresses', max(address_id) FROM addresses
    UNION ALL SELECT 'user_info', max(user_id) FROM user_info
    UNION ALL SELECT 'stores', max(store_id) FROM stores
    UNION ALL SELECT 'vehicles', max(vehicle_id) FROM vehicles
    UNION ALL SELECT 'vehicle_features', max(feature_id) FROM vehicle_features
    UNION ALL SELECT 'vehicle_sales', max(trans_id) FROM vehicle_sales)
SELECT line_no, table_name,
       coalesce(id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY line_no) AS new_id,
       {LOAD_TIME} AS created_stamp
FROM load_rows JOIN highest USING (table_name)
"""

BULK_LOAD_QUARANTINE = f"""
WITH RECURSIVE {VALIDATED_LOAD}
SELECT line_no, table_name, CASE
    WHEN line_no NOT IN (SELECT line_no FROM shaped) THEN 'misshapen'
    WHEN line_no NOT IN (FROM valid) THEN 'invalid'
    WHEN line_no IN (FROM duplicates) THEN 'duplicate'
    WHEN line_no IN (FROM orphaned) THEN 'orphaned'
    ELSE 'loaded' END AS outcome
FROM load_rows
"""

REBUILD_DATABASE = f"""
WITH RECURSIVE {VALIDATED_LOAD},
kept AS (SELECT table_name, list(value ORDER BY place) AS v FROM kept_cells GROUP BY line_no, 1),
cars AS (
    SELECT v[1] AS vehicle_id, v[11] AS body_style, CAST(v[17] AS BIGINT) AS store_id
    FROM kept WHERE table_name = 'vehicles'),
deals AS (
    SELECT v[3] AS vehicle_id, v[5][:7] AS sold_in FROM kept WHERE table_name = 'vehicle_sales')
SELECT 'inventory' AS view_name, store_id, body_style AS group_label, count(*) AS cars
FROM cars ANTI JOIN deals USING (vehicle_id) GROUP BY ALL
UNION ALL
SELECT 'monthly_sales', store_id, body_style, count(*)
FROM cars JOIN deals USING (vehicle_id) WHERE sold_in = '2025-05' GROUP BY ALL
UNION ALL
SELECT 'high_performing', store_id, sold_in, count(*)
FROM cars JOIN deals USING (vehicle_id) GROUP BY ALL HAVING count(*) > 30
"""

STORE_EXTRACT = """
WITH RECURSIVE
own_stores AS (
    SELECT store_id FROM stores JOIN addresses USING (address_id) WHERE zip_code = '00142'),
cars AS (SELECT vehicle_id FROM vehicles WHERE store_id IN (FROM own_stores)),
deals AS (FROM vehicle_sales WHERE vehicle_id IN (FROM cars)),
links AS (FROM vehicle_feat_map WHERE vehicle_id IN (FROM cars)),
pointers(kind, id, to_kind, to_id) AS (
    SELECT 'store', store_id, 'user', manager_id FROM stores
    UNION ALL SELECT 'user', user_id, 'store', store_id FROM user_info),
wanted(kind, id) AS (
    (SELECT 'store', store_id FROM own_stores UNION SELECT 'user', buyer_id FROM deals)
    UNION
    SELECT to_kind, to_id FROM wanted JOIN pointers USING (kind, id)),
shops AS (FROM stores WHERE store_id IN (SELECT id FROM wanted WHERE kind = 'store')),
people AS (FROM user_info WHERE user_id IN (SELECT id FROM wanted WHERE kind = 'user')),
places AS (
    FROM addresses
    WHERE address_id IN (SELECT address_id FROM shops UNION SELECT address_id FROM people))
SELECT 'stores' AS table_name, store_id::VARCHAR AS row_key,
       store_id IN (FROM own_stores) AS in_start FROM shops
UNION ALL SELECT 'vehicles', vehicle_id::VARCHAR, true FROM cars
UNION ALL SELECT 'vehicle_sales', trans_id::VARCHAR, true FROM deals
UNION ALL SELECT 'vehicle_feat_map', feature_id || ':' || vehicle_id, true FROM links
UNION ALL SELECT 'user_info', user_id::VARCHAR, false FROM people
UNION ALL SELECT 'addresses', address_id::VARCHAR, false FROM places
UNION ALL SELECT 'zip_codes', zip_code, false FROM zip_codes SEMI JOIN places USING (zip_code)
UNION ALL
SELECT 'vehicle_features', feature_id::VARCHAR, false
FROM vehicle_features SEMI JOIN links USING (feature_id)
"""
