"""DuckDB SQL equivalents of the non-approximate jobs in `stock`, using their default parameters."""

from forecourt.plans.shared_sql import (
    CATALOGUE,
    TODAY,
    UNSOLD,
    alphabetical_sort_key,
    normalize_text,
    trim,
    utc_date,
)

INVENTORY_AGING = f"""
WITH {UNSOLD},
aged AS (SELECT *, {TODAY} - {utc_date("created_stamp")} AS age FROM unsold)
SELECT store_id, body_style,
       CASE WHEN age > 365 THEN '366+' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
            WHEN age <= 30 THEN '0-30' ELSE 'unknown' END AS age_band,
       count(*) AS vehicle_count, sum(price)::DECIMAL(20, 2) AS stock_value,
       max(if(age < 0, 0, age))::INTEGER AS oldest_days
FROM aged GROUP BY ALL
"""

INVENTORY_HISTORY = f"""
WITH stays AS (
    SELECT store_id, price, coalesce({utc_date("created_stamp")}, DATE '2023-05-31') AS arrives,
           if(sold_on < arrives, arrives, sold_on) AS leaves
    FROM vehicles
    LEFT JOIN (SELECT vehicle_id, min(purchase_date) AS sold_on FROM vehicle_sales GROUP BY ALL)
        USING (vehicle_id)),
calendar AS (
    SELECT store_id, moment::DATE AS stock_date
    FROM stores, generate_series(DATE '2023-06-01', {TODAY}, INTERVAL 1 DAY) AS series(moment))
SELECT store_id, stock_date, count(*) FILTER (arrives = stock_date) AS arrivals,
       count(*) FILTER (leaves = stock_date) AS departures, count(*) FILTER (is_there) AS on_hand,
       coalesce(sum(price) FILTER (is_there), 0)::DECIMAL(20, 2) AS stock_value
FROM (SELECT *, arrives <= stock_date AND coalesce(leaves > stock_date, true) AS is_there
      FROM calendar LEFT JOIN stays USING (store_id))
GROUP BY ALL
"""

TIME_TO_SELL = f"""
WITH stays AS (
    SELECT body_style, sold_on <= {TODAY} AS is_sold,
           greatest(least(sold_on, {TODAY}) - {utc_date("created_stamp")}, 0) // 7 + 1 AS last_week
    FROM vehicles
    LEFT JOIN (SELECT vehicle_id, min(purchase_date) AS sold_on FROM vehicle_sales GROUP BY ALL)
        USING (vehicle_id)
    WHERE {utc_date("created_stamp")} <= {TODAY}),
weekly AS (
    SELECT body_style, week_no, count(*) AS on_offer,
           count(*) FILTER (is_sold AND last_week = week_no) AS cars_sold
    FROM (SELECT body_style, unnest(range(1, max(last_week) + 1))::INTEGER AS week_no
          FROM stays GROUP BY body_style)
    JOIN stays USING (body_style) WHERE last_week >= week_no GROUP BY ALL)
SELECT *, product(1 - cars_sold / on_offer) OVER (PARTITION BY body_style ORDER BY week_no)
    AS share_unsold
FROM weekly
"""

DUPLICATE_LISTINGS = f"""
SELECT vehicle_id, min(vehicle_id) OVER car AS first_vehicle_id, count(*) OVER car AS group_size,
       vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_sales) AS deletable
FROM vehicles
WINDOW car AS (PARTITION BY store_id, model_year, mileage, price, {normalize_text(trim("brand"))},
               {normalize_text(trim("model"))}, {normalize_text(trim("exterior_color"))})
QUALIFY vehicle_id > first_vehicle_id
"""

PRICE_OUTLIERS = f"""
WITH named AS (
    SELECT *, lower({trim("brand")}) AS tidy_brand, lower({trim("model")}) AS tidy_model
    FROM vehicles),
peers AS (
    SELECT tidy_brand, tidy_model, model_year, count(*) AS peer_count,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM named GROUP BY 1, 2, 3)
SELECT vehicle_id, price, median_price, peer_count,
       CASE WHEN price > 2 * median_price THEN 'high' WHEN 2 * price < median_price THEN 'low' END
           AS verdict
FROM named JOIN peers USING (tidy_brand, tidy_model, model_year)
WHERE peer_count >= 5 AND verdict IS NOT NULL
  AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_sales)
"""

SEARCH_FACETS = f"""
WITH {CATALOGUE},
found AS (
    SELECT *, store_zip = '00142' AS in_zip, body_style = 'SUV' AS in_style,
           model_year BETWEEN 2018 AND 2023 AS in_years, price BETWEEN 10000 AND 40000 AS in_budget
    FROM catalogue WHERE contains(lower(brand || ' ' || model), 'ren'))
SELECT facet, facet_value, count(*) AS vehicle_count
FROM (
    SELECT 'zip_code' AS facet, store_zip AS facet_value
    FROM found WHERE in_style AND in_years AND in_budget
    UNION ALL SELECT 'body_style', body_style FROM found WHERE in_zip AND in_years AND in_budget
    UNION ALL
    SELECT 'model_year', model_year::VARCHAR FROM found WHERE in_zip AND in_style AND in_budget
    UNION ALL
    SELECT 'price', (floor(price / 5000)::BIGINT * 5000)::VARCHAR
    FROM found WHERE in_zip AND in_style AND in_years)
GROUP BY ALL
"""

SIMILAR_VEHICLES = f"""
WITH {UNSOLD},
points AS (
    SELECT vehicle_id, body_style, price::DOUBLE / 2000 AS x, mileage::DOUBLE / 10000 AS y,
           model_year::DOUBLE AS z
    FROM unsold),
pairs AS (
    SELECT a.vehicle_id, b.vehicle_id AS similar_vehicle_id,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))
               AS pair_distance
    FROM points a JOIN points b USING (body_style) WHERE a.vehicle_id <> b.vehicle_id)
SELECT vehicle_id, (row_number() OVER (
           PARTITION BY vehicle_id ORDER BY pair_distance, similar_vehicle_id
       ))::INTEGER AS match_rank, similar_vehicle_id, pair_distance
FROM pairs QUALIFY match_rank <= 5
"""

VEHICLE_FEATURE_LISTS = f"""
WITH {UNSOLD},
ordered AS (
    SELECT *, row_number() OVER (ORDER BY {alphabetical_sort_key("feature_name")}, feature_id) AS place
    FROM vehicle_features)
SELECT vehicle_id, count(place) AS feature_count,
       coalesce(string_agg(feature_name, ', ' ORDER BY place), '') AS feature_list
FROM unsold LEFT JOIN vehicle_feat_map USING (vehicle_id) LEFT JOIN ordered USING (feature_id)
GROUP BY vehicle_id
"""

SEARCH_BY_FEATURES = f"""
WITH {UNSOLD}
SELECT vehicle_id, brand, model, price, store_id, count(*) AS feature_count
FROM unsold JOIN vehicle_feat_map USING (vehicle_id) JOIN vehicle_features USING (feature_id)
GROUP BY ALL
HAVING list_has_all(list({normalize_text("feature_name")}),
                    ['heated seats', 'lane keeping', 'adaptive cruise'])
"""

FEATURE_BUNDLES = """
WITH RECURSIVE
links AS MATERIALIZED (
    SELECT vehicle_id, feature_id FROM vehicle_feat_map
    SEMI JOIN vehicles USING (vehicle_id) SEMI JOIN vehicle_features USING (feature_id)),
equipped AS (SELECT count(DISTINCT vehicle_id) AS cars FROM links),
held(vehicle_id, bundle) AS (
    SELECT vehicle_id, [feature_id] FROM links
    UNION ALL
    SELECT vehicle_id, list_append(bundle, feature_id)
    FROM held JOIN links USING (vehicle_id) WHERE feature_id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, feature_id) * 50 >= (FROM equipped))
SELECT array_to_string(bundle, ',') AS feature_ids, len(bundle)::INTEGER AS bundle_size,
       count(*) AS vehicle_count, count(*) / (FROM equipped) AS support
FROM held WHERE len(bundle) > 1 GROUP BY bundle
"""
