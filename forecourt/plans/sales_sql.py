"""DuckDB reference queries for the exact-result jobs in `sales`, using their default parameters."""

from forecourt.plans.shared_sql import STORES_WITH_ADDRESS, SOLD, UNSOLD, trim

STORE_SCORECARD = f"""
WITH {UNSOLD}, {SOLD},
stock AS (SELECT store_id, count(*) AS cars, sum(price) AS worth FROM unsold GROUP BY ALL),
deals AS (
    SELECT store_id, count(DISTINCT vehicle_id) AS cars, sum(sale_price) AS takings,
           sum(price) - sum(sale_price) AS discounts, count(DISTINCT buyer_id) AS buyers
    FROM sold GROUP BY ALL)
SELECT store_id, store_name, coalesce(stock.cars, 0) + coalesce(deals.cars, 0) AS vehicles_listed,
       coalesce(deals.cars, 0) AS vehicles_sold, coalesce(stock.cars, 0) AS vehicles_available,
       coalesce(worth, 0)::DECIMAL(20, 2) AS stock_value,
       coalesce(takings, 0)::DECIMAL(20, 2) AS revenue,
       coalesce(discounts, 0)::DECIMAL(20, 2) AS discount_total,
       coalesce(buyers, 0) AS distinct_buyers,
       vehicles_sold / nullif(vehicles_listed, 0) AS sell_through
FROM stores LEFT JOIN stock USING (store_id) LEFT JOIN deals USING (store_id)
"""

SALES_ROLLUP = f"""
WITH {SOLD}, {STORES_WITH_ADDRESS}
SELECT CASE grouping(state_code, city, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'chain'
       END AS area_level,
       year(purchase_date)::INTEGER AS sale_year, state_code, city, store_id, count(*) AS cars_sold,
       sum(sale_price)::DECIMAL(20, 2) AS revenue, count(DISTINCT buyer_id) AS distinct_buyers
FROM sold JOIN located USING (store_id)
GROUP BY sale_year, ROLLUP (state_code, city, store_id)
"""

STORE_SALES_TREND = f"""
WITH {SOLD},
months AS (
    SELECT (DATE '2023-06-01' + to_months(n::INTEGER))::DATE AS month_start FROM range(24) r(n)),
counted AS (
    SELECT store_id, month_start, (
        SELECT count(*) FROM sold
        WHERE store_id = s.store_id AND date_trunc('month', purchase_date) = month_start
    ) AS cars_sold
    FROM stores s, months)
SELECT *, cars_sold - lag(cars_sold, 1) OVER over_time AS change_on_month,
       cars_sold - lag(cars_sold, 12) OVER over_time AS change_on_year,
       (rank() OVER (PARTITION BY month_start ORDER BY cars_sold DESC))::INTEGER AS month_rank
FROM counted
WINDOW over_time AS (PARTITION BY store_id ORDER BY month_start)
"""

HIGH_PERFORMING_STREAKS = f"""
WITH {SOLD},
good AS (
    SELECT store_id, date_trunc('month', purchase_date)::DATE AS month_start, count(*) AS cars
    FROM sold SEMI JOIN stores USING (store_id) GROUP BY ALL HAVING count(*) > 30),
openings AS (
    SELECT store_id, month_start AS first_month FROM good g
    WHERE NOT EXISTS (
        FROM good WHERE store_id = g.store_id AND month_start = g.month_start - INTERVAL 1 MONTH))
SELECT good.store_id, first_month, max(month_start) AS last_month,
       count(*)::INTEGER AS month_count, sum(cars)::BIGINT AS cars_sold
FROM good ASOF JOIN openings o ON o.store_id = good.store_id AND month_start >= first_month
GROUP BY ALL
"""

TOP_MODELS_PER_STORE = f"""
WITH models AS (
    SELECT store_id, lower({trim("v.brand")}) AS brand, lower({trim("v.model")}) AS model,
           count(DISTINCT s.vehicle_id) AS cars_sold, sum(sale_price)::DECIMAL(20, 2) AS revenue,
           count(*) - count(trans_id) AS in_stock
    FROM vehicles v SEMI JOIN stores USING (store_id) LEFT JOIN vehicle_sales s USING (vehicle_id)
    GROUP BY 1, 2, 3 HAVING cars_sold > 0)
SELECT store_id, (row_number() OVER (
           PARTITION BY store_id ORDER BY cars_sold DESC, revenue DESC, brand, model
       ))::INTEGER AS model_rank, brand, model, cars_sold, revenue, in_stock
FROM models QUALIFY model_rank <= 5
"""

BUYER_RECEIPTS = f"""
WITH {SOLD}
SELECT trans_id, buyer_id, row_number() OVER in_order AS receipt_no,
       first_name || ' ' || last_name AS buyer_name, purchase_date,
       brand || ' ' || model || ' ' || model_year AS vehicle_text, store_name, sale_price,
       (sum(sale_price) OVER in_order)::DECIMAL(20, 2) AS total_so_far,
       (purchase_date - lag(purchase_date) OVER in_order)::INTEGER AS days_since_previous
FROM sold JOIN stores USING (store_id) JOIN user_info ON user_id = buyer_id
WINDOW in_order AS (PARTITION BY buyer_id ORDER BY purchase_date, trans_id)
"""
