"""DuckDB reference queries for the jobs in `changes`."""

from forecourt.plans.shared_sql import (
    ADDITIONS,
    ADMINS_CHANGES,
    ALL_CHANGES,
    DELETIONS,
    SIGN_UPS,
    normalize_text,
)

INGEST_VEHICLES = f"""
WITH {ALL_CHANGES}, {ADDITIONS}
SELECT seq, status, vehicle_id, stored[1] AS brand, stored[2] AS model,
       stored[3]::INTEGER AS model_year, stored[4]::INTEGER AS mileage,
       stored[6] AS exterior_color, stored[7] AS interior_color,
       stored[8]::INTEGER AS seating_capacity, stored[5]::DECIMAL(10, 2) AS price,
       stored[9] AS vehicle_condition, stored[10] AS body_style, stored[11] AS fuel_type,
       stored[12] AS drivetrain, stored[13] AS transmission, stored[14]::INTEGER AS mpg,
       stored[15]::INTEGER AS range_miles, stored[16]::BIGINT AS store_id
FROM additions
"""

REGISTER_BUYERS = f"""
WITH {SIGN_UPS},
judged AS (
    SELECT *, CASE
        WHEN flaw = 'missing_field' THEN flaw
        WHEN email_key IN (SELECT {normalize_text("email")} FROM user_info) OR EXISTS (
            FROM sign_ups WHERE email_key = s.email_key AND flaw IS NULL AND seq < s.seq)
            THEN 'email_taken'
        ELSE coalesce(flaw, 'inserted') END AS status
    FROM sign_ups s),
buyers AS (
    SELECT seq, row_number() OVER (ORDER BY seq)
               + (SELECT coalesce(max(user_id), 0) FROM user_info) AS user_id,
           first_name, last_name, email, '000-000-0000' AS phone, 1::BIGINT AS address_id,
           'Buyer' AS user_role
    FROM judged WHERE status = 'inserted')
SELECT seq, status, buyers.* EXCLUDE (seq) FROM judged LEFT JOIN buyers USING (seq)
"""

DELETE_UNSOLD_VEHICLES = f"""
WITH {ALL_CHANGES}, additions AS (SELECT 0 AS seq, 0 AS vehicle_id WHERE false), {DELETIONS}
SELECT seq, status, vehicle_id,
       (SELECT count(*) FROM vehicle_feat_map
        WHERE vehicle_id = d.vehicle_id AND d.status = 'deleted') AS links_removed
FROM deletions d
"""

APPLY_ADMIN_CHANGES = f"""
WITH {ADMINS_CHANGES}, {ADDITIONS}, {DELETIONS}
SELECT seq, 'admin_add' AS route, status, vehicle_id FROM additions
UNION ALL
SELECT seq, 'admin_delete', status, if(status = 'deleted', vehicle_id, NULL) FROM deletions
UNION ALL
SELECT DISTINCT seq, route, if(user_id IS NULL, 'unauthenticated', 'forbidden'), NULL
FROM admin_requests LEFT JOIN user_info ON user_id = actor_id
WHERE route IN ('admin_add', 'admin_delete') AND user_role IS DISTINCT FROM 'Admin'
"""

BACKFILL_MANAGER_STORES = """
SELECT *, store_id IS DISTINCT FROM old_store_id AS changed
FROM (
    SELECT user_id, u.store_id AS old_store_id,
           coalesce((SELECT min(s.store_id) FROM stores s WHERE manager_id = user_id), u.store_id)
               AS store_id
    FROM user_info u)
"""

# Renumber the requests by (run, seq) to combine the first and third runs into one ordered log.
STOCK_AFTER_CHANGES = f"""
WITH requests AS (
    WITH {ADMINS_CHANGES}
    SELECT * REPLACE (row_number() OVER (ORDER BY run, seq) AS seq)
    FROM (SELECT *, if(received_at < TIMESTAMPTZ '2025-04-01 00:00:00+00', 1, 3) AS run
          FROM requests)),
{ADDITIONS}, {DELETIONS},
cars AS (
    SELECT vehicle_id, brand, model, model_year, price, body_style, fuel_type, store_id,
           NULL::INTEGER AS added_in_run
    FROM vehicles
    UNION ALL
    SELECT vehicle_id, stored[1], stored[2], stored[3]::INTEGER, stored[5]::DECIMAL(10, 2),
           stored[10], stored[11], stored[16]::BIGINT, run
    FROM additions JOIN requests USING (seq) WHERE status = 'inserted'),
gone AS (SELECT vehicle_id, run FROM deletions JOIN requests USING (seq) WHERE status = 'deleted')
SELECT cars.* EXCLUDE (store_id, added_in_run), store_name, added_in_run
FROM cars JOIN stores USING (store_id)
WHERE vehicle_id NOT IN (SELECT vehicle_id FROM gone UNION SELECT vehicle_id FROM vehicle_sales)
  AND vehicle_id IS DISTINCT FROM (
    SELECT max(vehicle_id) FROM cars
    WHERE added_in_run IS DISTINCT FROM 3
      AND vehicle_id NOT IN (SELECT vehicle_id FROM gone WHERE run = 1))
"""
