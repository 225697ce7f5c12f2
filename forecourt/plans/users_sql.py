"""DuckDB SQL equivalents of the non-approximate jobs in `users`."""

from forecourt.plans.shared_sql import (
    ACCESS,
    CATALOGUE,
    NUMBER,
    SOLD,
    normalize_text,
    trim,
    utc_date,
)


def _search_bound(field: str, default: str) -> str:
    trimmed_sql = trim(f"criteria.{field}")
    number_sql = f"CASE WHEN regexp_full_match({trimmed_sql}, '{NUMBER}') THEN CAST({trimmed_sql} AS DOUBLE) END"
    return f"coalesce(nullif({number_sql}, 0), CAST('{default}' AS DOUBLE)) AS {field}"


RESOLVE_USERS = f"""
SELECT seq, login_email, user_id, first_name || ' ' || last_name AS full_name, user_role
FROM api_requests
LEFT JOIN user_info ON {normalize_text("email")} = {normalize_text("nullif(login_email, '')")}
WHERE route = 'login'
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY user_id) = 1
"""

AUDIT_ACCESS = f"WITH {ACCESS} SELECT seq, actor_id, route, status FROM access"

AUDIT_SESSION_EXPIRY = """
WITH signed AS (
    SELECT DISTINCT seq, actor_id, route, epoch_us(received_at) AS micros
    FROM api_requests WHERE actor_id IS NOT NULL),
anchored AS (
    SELECT *, last_value(if(route IN ('login', 'register', 'logout'), seq, NULL) IGNORE NULLS)
        OVER (PARTITION BY actor_id ORDER BY micros, seq) AS anchor_seq
    FROM signed)
SELECT r.seq, r.actor_id, anchor_seq, CASE
    WHEN a.seq IS NULL THEN 'no_login'
    WHEN a.route = 'logout' THEN 'logged_out'
    WHEN r.micros - a.micros >= 3600000000 THEN 'expired'
    ELSE 'live' END AS session_state
FROM anchored r LEFT JOIN signed a ON a.seq = anchor_seq
WHERE r.route NOT IN ('login', 'register', 'logout', 'ping')
"""

REPLAY_SEARCHES = f"""
WITH {CATALOGUE},
searches AS MATERIALIZED (
    SELECT DISTINCT seq, coalesce({trim("criteria.zip_code")}, '') AS zip_code,
           coalesce(lower({trim("criteria.search_text")}), '') AS words,
           coalesce(criteria.body_style, '') AS wanted_style,
           {_search_bound("min_price", "-inf")}, {_search_bound("max_price", "inf")},
           {_search_bound("year_from", "-inf")}, {_search_bound("year_to", "inf")}
    FROM api_requests WHERE route = 'vehicles'),
titled AS MATERIALIZED (
    SELECT *, lower(brand || ' ' || model) AS title, price::DOUBLE AS dollars FROM catalogue),
found AS (
    SELECT seq, count(*) AS matches, min(price) AS lowest_price
    FROM searches, titled
    WHERE zip_code IN ('', store_zip) AND wanted_style IN ('', body_style)
      AND contains(title, words) AND dollars BETWEEN min_price AND max_price
      AND model_year BETWEEN year_from AND year_to
    GROUP BY seq)
SELECT seq, coalesce(matches, 0) AS match_count, lowest_price
FROM searches LEFT JOIN found USING (seq)
"""

SEARCH_TO_PURCHASE = f"""
WITH {SOLD},
searches AS (
    SELECT DISTINCT seq, actor_id, received_at, {utc_date("received_at")} AS searched_on,
           nullif(criteria.body_style, '') AS wanted_style
    FROM api_requests WHERE route = 'vehicles')
SELECT trans_id, buyer_id, count(*) OVER (PARTITION BY trans_id) AS search_count,
       seq AS last_search_seq, wanted_style = body_style AS body_style_matched
FROM sold JOIN searches ON actor_id = buyer_id AND purchase_date - searched_on BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY received_at DESC, seq DESC) = 1
"""

USER_HOUSEHOLDS = """
WITH RECURSIVE
contacts AS (
    SELECT user_id, nullif(address_id, 1) AS home,
           if(length(digits) >= 7 AND trim(digits, '0') <> '', digits, NULL) AS phone
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM user_info)),
links(one, other) AS MATERIALIZED (
    SELECT a.user_id, b.user_id FROM contacts a JOIN contacts b USING (home)
    UNION SELECT a.user_id, b.user_id FROM contacts a JOIN contacts b USING (phone)),
relatives(user_id, relative_id) AS (
    SELECT user_id, user_id FROM user_info
    UNION SELECT user_id, other FROM relatives JOIN links ON one = relative_id)
SELECT user_id, min(relative_id) AS household_id, count(*) AS household_size
FROM relatives GROUP BY user_id
"""

DUPLICATE_ADDRESSES = f"""
SELECT address_id, min(address_id) OVER place AS first_address_id,
       (SELECT count(*) FROM user_info WHERE address_id = a.address_id) AS users_to_move
FROM addresses a
WINDOW place AS (PARTITION BY {normalize_text(trim("zip_code"))}, {normalize_text(trim("street_no"))},
                 {normalize_text(trim("street_name"))}, {normalize_text(trim("coalesce(apartment_no, '')"))})
QUALIFY address_id > first_address_id
"""
