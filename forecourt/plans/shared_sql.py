"""DuckDB SQL fragments shared by the reference queries.

The SQL implements the business rules as simply as possible and shares no code with the Spark
implementation, so a bug in one is not masked by the same bug in the other. Upper-case names are
common table expressions (CTEs).
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TODAY = "DATE '2025-05-20'"
LOAD_TIME = "TIMESTAMPTZ '2025-05-20 23:59:59+00'"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def normalize_text(text: str) -> str:
    return f"lower(strip_accents({text}))"


def alphabetical_sort_key(text: str) -> str:
    return f"replace({normalize_text(text)}, chr(160), ' ') COLLATE en_us"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def format_money(amount: str) -> str:
    cents = f"CAST(abs({amount}) * 100 AS BIGINT)"
    formatted_amount = f"format('{{:,}}.{{:02d}}', {cents} // 100, {cents} % 100)"
    return f"if({amount} < 0, '-$', '$') || {formatted_amount}"


def json_object(payload: str) -> str:
    is_object = (
        f"CASE WHEN json_valid({payload}) THEN json_type({payload}) = 'OBJECT' END"
    )
    return f"CASE WHEN {is_object} THEN {payload} END"


def password_violations(
    password: str, upper: str = "A-Za-z", lower: str = "A-Za-z"
) -> str:
    return f"""[
        if(length({password}) < 8, 'chk_password_len', NULL),
        if(NOT regexp_matches({password}, '[{upper}]'), 'chk_password_upper', NULL),
        if(NOT regexp_matches({password}, '[{lower}]'), 'chk_password_lower', NULL),
        if(NOT regexp_matches({password}, '[0-9]'), 'chk_password_digit', NULL),
        if(NOT regexp_matches({password}, '[^A-Za-z0-9]'), 'chk_password_spec', NULL)]"""


def parse_cells(relation: str) -> str:
    """Return SQL adding `value` and `fault` to `relation`, which has `cell` and FIELDS columns."""
    return f"""
    SELECT *, CASE
        WHEN cell IS NULL THEN if(required, 'not_null_' || field, NULL)
        WHEN value IS NULL THEN if(kind = 'enum', 'enum_', 'type_') || field
        WHEN length(cell) > max_length THEN 'length_' || field
        WHEN field = 'model_year' AND number NOT BETWEEN 1900 AND 2100 THEN 'chk_year'
        WHEN field = 'mileage' AND number < 0 THEN 'chk_mileage'
        WHEN field = 'price' AND number <= 0 THEN 'chk_price'
        WHEN field = 'seating_capacity' AND number NOT BETWEEN 1 AND 15 THEN 'chk_seats'
        WHEN field = 'sale_price' AND number <= 0 THEN 'chk_sale_price' END AS fault
    FROM (
        SELECT *, CASE kind
            WHEN 'text' THEN cell
            WHEN 'enum' THEN choices[list_position([lower(c) FOR c IN choices], lower(cell))]
            WHEN 'bigint' THEN CAST(TRY_CAST(number AS BIGINT) AS VARCHAR)
            WHEN 'int' THEN CAST(TRY_CAST(number AS INTEGER) AS VARCHAR)
            WHEN 'money' THEN CAST(TRY_CAST(number AS DECIMAL(10, 2)) AS VARCHAR)
            ELSE CAST(CASE
                WHEN regexp_full_match(cell, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND cell >= '0001'
                    THEN TRY_CAST(cell AS DATE)
                WHEN regexp_full_match(cell, 'month_start[+][0-9]{{1,4}}')
                    THEN DATE '2025-05-01' + TRY_CAST(cell[13:] AS INTEGER)
                WHEN regexp_full_match(cell, 'today-[0-9]{{1,4}}')
                    THEN {TODAY} - TRY_CAST(cell[7:] AS INTEGER) END AS VARCHAR) END AS value
        FROM (
            SELECT *, CASE WHEN kind = 'money' THEN round(exact, 2)
                           ELSE CAST(round(exact, 0) AS DECIMAL(38, 2)) END AS number
            FROM (
                SELECT *, CASE WHEN regexp_full_match({trim("cell")}, '{NUMBER}')
                    THEN TRY_CAST({trim("cell")} AS DECIMAL(38, 15)) END AS exact
                FROM {relation})))"""


UNSOLD = """unsold AS (
    SELECT * FROM vehicles WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_sales))"""

SOLD = """sold AS (
    SELECT v.*, trans_id, buyer_id, sale_price, purchase_date, s.created_stamp AS entered_at
    FROM vehicle_sales s JOIN vehicles v USING (vehicle_id))"""

STORES_WITH_ADDRESS = """located AS (
    SELECT store_id, store_name, manager_id, zip_code, city, state_code,
           concat_ws(' ', street_no, street_name, coalesce('#' || apartment_no, ''),
                     city, state_code, zip_code) AS report_address,
           concat_ws(' ', street_no, street_name, coalesce('#' || nullif(apartment_no, ''), ''),
                     city, state_code, zip_code) AS catalogue_address
    FROM stores JOIN addresses USING (address_id) JOIN zip_codes USING (zip_code))"""

CATALOGUE = f"""{UNSOLD}, {STORES_WITH_ADDRESS}, catalogue AS (
    SELECT vehicle_id, brand, model, model_year, mileage, exterior_color, interior_color,
           seating_capacity, price, vehicle_condition, body_style, fuel_type, drivetrain,
           transmission, mpg, range_miles, store_name, catalogue_address AS store_address,
           zip_code AS store_zip
    FROM unsold JOIN located USING (store_id))"""

REPORTS = f"""{CATALOGUE}, {SOLD},
profiles AS (
    SELECT l.store_id, store_name, report_address AS store_address,
           first_name || ' ' || last_name AS manager_name
    FROM located l JOIN user_info ON user_id = manager_id),
inventory AS (
    SELECT p.*, body_style, count(*) AS available_vehicles
    FROM profiles p JOIN unsold USING (store_id) GROUP BY ALL),
this_month AS (
    SELECT p.*, body_style, count(*) AS cars_sold_this_month
    FROM profiles p JOIN sold USING (store_id)
    WHERE date_trunc('month', purchase_date) = date_trunc('month', {TODAY}) GROUP BY ALL),
good_months AS (
    SELECT p.*, CAST(year(purchase_date) AS INTEGER) AS sale_year,
           CAST(month(purchase_date) AS INTEGER) AS sale_month, count(*) AS total_cars_sold
    FROM profiles p JOIN sold USING (store_id) GROUP BY ALL HAVING count(*) > 30)"""

# Depends on SOLD.
LATEST_SALES = """latest_sales AS (
    SELECT trans_id, sale_price, purchase_date, first_name || ' ' || last_name AS buyer_name,
           email AS buyer_email, vehicle_id, brand, model, model_year, body_style, store_name,
           row_number() OVER (ORDER BY purchase_date DESC, trans_id DESC) AS list_position
    FROM sold JOIN stores USING (store_id) JOIN user_info ON user_id = buyer_id
    QUALIFY list_position <= 75)"""

# Column metadata for the staged tables: position, name, type, required flag, maximum length,
# foreign key constraint and parent table, and allowed enum values.
FIELDS = """fields AS (
    SELECT *, CASE field
        WHEN 'user_role' THEN ['Buyer', 'Seller', 'Manager', 'Admin']
        WHEN 'vehicle_condition'
            THEN ['certified pre-owned', 'no accidents', 'clean title', 'one owner']
        WHEN 'body_style' THEN ['sedan', 'SUV', 'truck', 'van', 'coupe', 'hatchback']
        WHEN 'fuel_type' THEN ['EV', 'PHEV', 'hybrid', 'gas', 'diesel', 'hydrogen']
        WHEN 'drivetrain' THEN ['4WD', 'AWD', 'FWD', 'RWD']
        WHEN 'transmission' THEN ['automatic', 'CVT', 'manual'] END AS choices
    FROM (VALUES
        ('zip_codes', 1, 'zip_code', 'text', true, 20, NULL, NULL),
        ('zip_codes', 2, 'city', 'text', true, 50, NULL, NULL),
        ('zip_codes', 3, 'state_code', 'text', true, 50, NULL, NULL),
        ('addresses', 1, 'address_id', 'bigint', true, NULL, NULL, NULL),
        ('addresses', 2, 'street_no', 'text', true, 20, NULL, NULL),
        ('addresses', 3, 'street_name', 'text', true, 100, NULL, NULL),
        ('addresses', 4, 'apartment_no', 'text', false, 20, NULL, NULL),
        ('addresses', 5, 'zip_code', 'text', true, 20, 'fk_address_zip', 'zip_codes'),
        ('user_info', 1, 'user_id', 'bigint', true, NULL, NULL, NULL),
        ('user_info', 2, 'first_name', 'text', true, 50, NULL, NULL),
        ('user_info', 3, 'last_name', 'text', true, 50, NULL, NULL),
        ('user_info', 4, 'phone', 'text', false, 20, NULL, NULL),
        ('user_info', 5, 'email', 'text', true, 100, NULL, NULL),
        ('user_info', 6, 'address_id', 'bigint', false, NULL, 'fk_user_address', 'addresses'),
        ('user_info', 7, 'user_role', 'enum', true, NULL, NULL, NULL),
        ('user_info', 8, 'store_id', 'bigint', false, NULL, 'fk_user_store', 'stores'),
        ('user_info', 9, 'password', 'text', true, 255, NULL, NULL),
        ('stores', 1, 'store_id', 'bigint', true, NULL, NULL, NULL),
        ('stores', 2, 'store_name', 'text', true, 100, NULL, NULL),
        ('stores', 3, 'address_id', 'bigint', true, NULL, 'fk_store_address', 'addresses'),
        ('stores', 4, 'manager_id', 'bigint', true, NULL, 'fk_store_manager', 'user_info'),
        ('vehicles', 1, 'vehicle_id', 'bigint', true, NULL, NULL, NULL),
        ('vehicles', 2, 'brand', 'text', true, 50, NULL, NULL),
        ('vehicles', 3, 'model', 'text', true, 50, NULL, NULL),
        ('vehicles', 4, 'model_year', 'int', true, NULL, NULL, NULL),
        ('vehicles', 5, 'mileage', 'int', true, NULL, NULL, NULL),
        ('vehicles', 6, 'price', 'money', true, NULL, NULL, NULL),
        ('vehicles', 7, 'exterior_color', 'text', false, 30, NULL, NULL),
        ('vehicles', 8, 'interior_color', 'text', false, 30, NULL, NULL),
        ('vehicles', 9, 'seating_capacity', 'int', false, NULL, NULL, NULL),
        ('vehicles', 10, 'vehicle_condition', 'enum', true, NULL, NULL, NULL),
        ('vehicles', 11, 'body_style', 'enum', true, NULL, NULL, NULL),
        ('vehicles', 12, 'fuel_type', 'enum', true, NULL, NULL, NULL),
        ('vehicles', 13, 'drivetrain', 'enum', true, NULL, NULL, NULL),
        ('vehicles', 14, 'transmission', 'enum', true, NULL, NULL, NULL),
        ('vehicles', 15, 'mpg', 'int', false, NULL, NULL, NULL),
        ('vehicles', 16, 'range_miles', 'int', false, NULL, NULL, NULL),
        ('vehicles', 17, 'store_id', 'bigint', true, NULL, 'fk_vehicle_store', 'stores'),
        ('vehicle_features', 1, 'feature_id', 'bigint', true, NULL, NULL, NULL),
        ('vehicle_features', 2, 'feature_name', 'text', true, 50, NULL, NULL),
        ('vehicle_feat_map', 1, 'feature_id', 'bigint', true, NULL,
            'fk_vfm_feature', 'vehicle_features'),
        ('vehicle_feat_map', 2, 'vehicle_id', 'bigint', true, NULL, 'fk_vfm_vehicle', 'vehicles'),
        ('vehicle_sales', 1, 'trans_id', 'bigint', true, NULL, NULL, NULL),
        ('vehicle_sales', 2, 'buyer_id', 'bigint', true, NULL, 'fk_tx_buyer', 'user_info'),
        ('vehicle_sales', 3, 'vehicle_id', 'bigint', true, NULL, 'fk_tx_vehicle', 'vehicles'),
        ('vehicle_sales', 4, 'sale_price', 'money', true, NULL, NULL, NULL),
        ('vehicle_sales', 5, 'purchase_date', 'date', true, NULL, NULL, NULL)
    ) AS declared(table_name, place, field, kind, required, max_length, fk_rule, parent))"""

STAGED = f"""{FIELDS},
shaped AS (
    SELECT * FROM load_rows l
    WHERE len(cells) = (SELECT max(place) FROM fields f WHERE f.table_name = l.table_name)),
raw_cells AS (
    SELECT line_no, f.*, cells[place] AS cell FROM shaped JOIN fields f USING (table_name)),
staged_cells AS MATERIALIZED ({parse_cells("raw_cells")}),
row_faults AS (
    SELECT * FROM (
        SELECT table_name, fault AS rule_name, line_no FROM staged_cells
        UNION ALL
        SELECT table_name, unnest({password_violations("cell")}), line_no
        FROM staged_cells WHERE field = 'password')
    WHERE rule_name IS NOT NULL),
claims AS (
    SELECT table_name, 'primary_key' AS rule_name, line_no,
           string_agg(value, ',' ORDER BY place) AS claim
    FROM staged_cells WHERE place = 1 OR table_name = 'vehicle_feat_map'
    GROUP BY table_name, line_no HAVING count(value) = count(*)
    UNION ALL
    SELECT table_name, 'unique_' || field, line_no, {normalize_text("value")}
    FROM staged_cells
    WHERE value IS NOT NULL
      AND (field IN ('email', 'feature_name') OR fk_rule = 'fk_tx_vehicle'))"""

# Requires WITH RECURSIVE. `kept_cells` holds the cells of the rows that pass all validation.
VALIDATED_LOAD = f"""{STAGED},
valid AS (SELECT line_no FROM shaped EXCEPT SELECT line_no FROM row_faults),
duplicates AS (
    SELECT line_no FROM claims JOIN valid USING (line_no)
    QUALIFY line_no > min(line_no) OVER (PARTITION BY table_name, rule_name, claim)),
candidate_cells AS MATERIALIZED (
    SELECT * FROM staged_cells WHERE line_no IN (FROM valid EXCEPT FROM duplicates)),
needs AS MATERIALIZED (
    SELECT child.line_no, target.line_no AS parent_line
    FROM candidate_cells child
    LEFT JOIN (FROM candidate_cells WHERE place = 1) target
        ON target.table_name = child.parent AND target.value = child.value
    WHERE child.parent IS NOT NULL AND child.value IS NOT NULL),
orphaned AS (
    SELECT line_no FROM needs WHERE parent_line IS NULL
    UNION
    SELECT needs.line_no FROM needs JOIN orphaned ON parent_line = orphaned.line_no),
kept_cells AS (SELECT * FROM candidate_cells WHERE line_no NOT IN (FROM orphaned))"""

ALL_CHANGES = "requests AS (SELECT DISTINCT * FROM admin_requests)"
ADMINS_CHANGES = """requests AS (
    SELECT DISTINCT * FROM admin_requests
    WHERE actor_id IN (SELECT user_id FROM user_info WHERE user_role = 'Admin'))"""

# JSON keys of the add-vehicle payload, in the order of the `vehicles` columns after the ID.
VEHICLE_PAYLOAD_FIELDS = """[
    'Brand', 'Model', 'Year', 'Mileage', 'Price', 'ExteriorColor', 'InteriorColor',
    'SeatingCapacity', 'VehicleCondition', 'BodyStyle', 'FuelType', 'Drivetrain', 'Transmission',
    'MPG', 'RangeMiles', 'StoreID']"""

# Depends on `requests`. `stored` lists an accepted request's values in payload field order.
ADDITIONS = f"""{FIELDS},
members AS (
    SELECT seq, f.*, ({json_object("payload")}) ->> ({VEHICLE_PAYLOAD_FIELDS}[place - 1]) AS member
    FROM requests, fields f
    WHERE route = 'admin_add' AND table_name = 'vehicles' AND place > 1),
entered AS (
    SELECT *, CASE WHEN typed = '' AND field <> 'mileage' THEN NULL
                   WHEN kind NOT IN ('text', 'enum') AND {trim("typed")} = '' THEN '0'
                   ELSE typed END AS cell
    FROM (SELECT *, if(field IN ('brand', 'model', 'exterior_color'), {trim("member")}, member)
              AS typed FROM members)),
forms AS (
    SELECT seq, list(value ORDER BY place) AS read_values, CASE
        WHEN bool_or(required AND cell IS NULL) THEN 'missing_field'
        WHEN count(fault) > 0 OR bool_or(field = 'store_id' AND value NOT IN
            (SELECT CAST(store_id AS VARCHAR) FROM stores)) THEN 'constraint_violation'
        ELSE 'inserted' END AS status
    FROM ({parse_cells("entered")}) GROUP BY seq),
additions AS MATERIALIZED (
    SELECT seq, status, if(status = 'inserted', read_values, NULL) AS stored,
           if(status = 'inserted', row_number() OVER (PARTITION BY status ORDER BY seq)
               + (SELECT coalesce(max(vehicle_id), 0) FROM vehicles), NULL) AS vehicle_id
    FROM forms)"""

# Depends on `requests`.
DELETE_REQUESTS = f"""delete_requests AS (
    SELECT seq, coalesce(regexp_matches(digits, '[1-9]'), false) AS is_valid,
           nullif(TRY_CAST(digits AS BIGINT), 0) AS vehicle_id
    FROM (SELECT seq, regexp_extract(path_id, '^{SPACE}*([+-]?[0-9]+)', 1) AS digits
          FROM requests WHERE route = 'admin_delete'))"""

# Depends on `requests` and `additions`.
DELETIONS = f"""{DELETE_REQUESTS},
first_hits AS (
    SELECT min(seq) AS seq FROM delete_requests d
    WHERE vehicle_id IN (SELECT vehicle_id FROM vehicles)
       OR EXISTS (FROM additions a WHERE a.vehicle_id = d.vehicle_id AND a.seq < d.seq)
    GROUP BY vehicle_id),
deletions AS (
    SELECT seq, vehicle_id, CASE
        WHEN NOT is_valid THEN 'invalid_id'
        WHEN vehicle_id IN (SELECT vehicle_id FROM vehicle_sales) THEN 'already_sold'
        WHEN seq IN (FROM first_hits) THEN 'deleted'
        ELSE 'not_found' END AS status
    FROM delete_requests)"""

SIGN_UPS = f"""sign_ups AS (
    SELECT *, {normalize_text("email")} AS email_key, CASE
        WHEN NOT coalesce(first_name <> '' AND last_name <> '' AND email <> '' AND secret <> '',
                          false) THEN 'missing_field'
        WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100
            OR length(secret) > 255 THEN 'constraint_violation'
        WHEN list_count({password_violations("secret")}) > 0 THEN 'weak_password' END AS flaw
    FROM (
        SELECT seq, {trim("body ->> 'firstName'")} AS first_name,
               {trim("body ->> 'lastName'")} AS last_name, {trim("body ->> 'email'")} AS email,
               body ->> 'password' AS secret
        FROM (SELECT DISTINCT seq, {json_object("payload")} AS body FROM registrations)))"""

ACCESS = """access AS (
    SELECT DISTINCT seq, received_at, actor_id, route, CASE
        WHEN route IN ('login', 'logout', 'register', 'ping') THEN 'allowed'
        WHEN user_id IS NULL THEN 'unauthenticated'
        WHEN route IN ('admin_list', 'admin_add', 'admin_delete') AND user_role <> 'Admin'
            THEN 'forbidden'
        ELSE 'allowed' END AS status
    FROM api_requests LEFT JOIN user_info ON user_id = actor_id)"""
