"""DuckDB reference queries for the jobs in `quality`, using their default parameters."""

from forecourt.plans.shared_sql import (
    SIGN_UPS,
    STAGED,
    TODAY,
    password_violations,
    utc_date,
)

_DUPLICATES = """
SELECT table_name, rule_name, line_no,
       min(line_no) OVER (PARTITION BY table_name, rule_name, claim) AS first_line_no
FROM claims QUALIFY line_no > first_line_no
"""

_ORPHANS = """
SELECT table_name, fk_rule AS rule_name, line_no, cell AS cell_text
FROM staged_cells child
WHERE parent IS NOT NULL AND value IS NOT NULL AND NOT EXISTS (
    FROM staged_cells WHERE table_name = child.parent AND place = 1 AND value = child.value)
"""

CHECK_NOT_NULL = (
    f"WITH {STAGED} SELECT * FROM row_faults WHERE starts_with(rule_name, 'not_null_')"
)

CHECK_TYPE_BOUNDS = f"""
WITH {STAGED}
SELECT table_name, fault AS rule_name, line_no, CAST(length(cell) AS INTEGER) AS cell_length
FROM staged_cells WHERE starts_with(fault, 'length_') OR starts_with(fault, 'type_')
"""

CHECK_RANGES = f"""
WITH {STAGED}
SELECT table_name, fault AS rule_name, line_no, CAST(number AS DECIMAL(12, 2)) AS cell_value
FROM staged_cells WHERE starts_with(fault, 'chk_')
"""

CHECK_ENUMS = f"""
WITH {STAGED}
SELECT table_name, 'enum_' || field AS rule_name, line_no, cell AS cell_text,
       value AS listed_value, value IS NULL AS is_violation
FROM staged_cells WHERE NOT list_contains(choices, cell)
"""

CHECK_UNIQUE = f"WITH {STAGED} {_DUPLICATES}"

CHECK_FOREIGN_KEYS = f"WITH {STAGED} {_ORPHANS}"

QUALITY_REPORT = f"""
WITH {STAGED},
violations AS (
    FROM row_faults
    UNION ALL SELECT table_name, rule_name, line_no FROM ({_DUPLICATES})
    UNION ALL SELECT table_name, rule_name, line_no FROM ({_ORPHANS})
    UNION ALL
    SELECT 'load_rows', 'misshapen', line_no FROM load_rows ANTI JOIN shaped USING (line_no)),
checked AS (
    SELECT table_name, count(*) AS rows_checked FROM shaped GROUP BY ALL
    UNION ALL SELECT 'load_rows', count(*) FROM load_rows)
SELECT table_name, rule_name, count(*) AS violations, min(line_no) AS first_line_no, rows_checked
FROM violations JOIN checked USING (table_name) GROUP BY ALL
"""

CHECK_PASSWORD_POLICY = f"""
WITH {SIGN_UPS}
SELECT * FROM (
    SELECT seq, false AS strict_case, unnest({password_violations("secret")}) AS rule_name
    FROM sign_ups
    UNION ALL
    SELECT seq, true, unnest({password_violations("secret", "A-Z", "a-z")}) FROM sign_ups)
WHERE rule_name IS NOT NULL
"""

CHECK_STORED_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(c.{column}) AS rows_checked,
           count(c.{column}) FILTER (p.{key} IS NULL) AS orphan_rows,
           count(DISTINCT c.{column}) FILTER (p.{key} IS NULL) AS missing_keys
    FROM {table} c LEFT JOIN {parent} p ON p.{key} = c.{column}"""
    for rule, table, column, parent, key in (
        ("fk_address_zip", "addresses", "zip_code", "zip_codes", "zip_code"),
        ("fk_user_address", "user_info", "address_id", "addresses", "address_id"),
        ("fk_user_store", "user_info", "store_id", "stores", "store_id"),
        ("fk_store_address", "stores", "address_id", "addresses", "address_id"),
        ("fk_store_manager", "stores", "manager_id", "user_info", "user_id"),
        ("fk_vehicle_store", "vehicles", "store_id", "stores", "store_id"),
        (
            "fk_vfm_feature",
            "vehicle_feat_map",
            "feature_id",
            "vehicle_features",
            "feature_id",
        ),
        ("fk_vfm_vehicle", "vehicle_feat_map", "vehicle_id", "vehicles", "vehicle_id"),
        ("fk_tx_buyer", "vehicle_sales", "buyer_id", "user_info", "user_id"),
        ("fk_tx_vehicle", "vehicle_sales", "vehicle_id", "vehicles", "vehicle_id"),
    )
)

CHECK_CONVENTIONS = f"""
SELECT 'vehicles' AS table_name, 'mpg_of_electric_car' AS breach, vehicle_id::VARCHAR AS row_key
FROM vehicles WHERE fuel_type = 'EV' AND mpg IS NOT NULL
UNION ALL
SELECT 'vehicles', 'range_without_plug', vehicle_id::VARCHAR
FROM vehicles WHERE fuel_type NOT IN ('EV', 'PHEV') AND range_miles IS NOT NULL
UNION ALL
SELECT 'user_info', 'buyer_with_store', user_id::VARCHAR
FROM user_info WHERE user_role = 'Buyer' AND store_id IS NOT NULL
UNION ALL
SELECT 'user_info', 'staff_without_store', user_id::VARCHAR
FROM user_info WHERE user_role IN ('Seller', 'Manager') AND store_id IS NULL
UNION ALL
SELECT 'stores', 'manager_without_role', s.store_id::VARCHAR
FROM stores s JOIN user_info ON user_id = manager_id WHERE user_role <> 'Manager'
UNION ALL
SELECT 'vehicle_sales', 'sold_before_listed', trans_id::VARCHAR
FROM vehicle_sales JOIN vehicles v USING (vehicle_id)
WHERE purchase_date < {utc_date("v.created_stamp")}
UNION ALL
SELECT 'vehicle_sales', 'sold_in_future', trans_id::VARCHAR
FROM vehicle_sales WHERE purchase_date > {TODAY}
"""
