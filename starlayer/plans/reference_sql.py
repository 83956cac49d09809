"""Reference SQL for the analytic queries, in DuckDB's dialect.

Each constant states, as plain SQL over the landed tables (registered as views named
``landing_orders``, ``landing_customers``, ``landing_products`` and
``landing_regions``), what the query of the same name in ``starlayer.plans.queries``
returns. The test suite runs both and compares them. The SQL is written for
clarity, not speed: windows per year, per-row joins and so on.

Timestamps are produced as TIMESTAMP WITH TIME ZONE (UTC instants), like Spark's
TIMESTAMP; calendar fields are taken in UTC.
"""

from __future__ import annotations

# ISO-8601 order date text -> naive UTC timestamp, NULL when it does not parse.
_PARSE_TEMPLATE = (
    "CASE WHEN regexp_full_match(trim(@), '\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?)?Z?') "
    "THEN try_strptime(replace(regexp_replace(trim(@), 'Z$', ''), 'T', ' '), "
    "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
)


def _parse(column: str) -> str:
    return _PARSE_TEMPLATE.replace("@", column)


def _cents_sum(column: str) -> str:
    return f"CAST(sum(CAST(round(CAST({column} AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))) AS DECIMAL(38,2))"


_DAY_US = "86400000000.0"
_LATE_US = "2419200000000"

SILVER_ORDERS_CTE = f"""
silver_orders AS (
  SELECT order_id, customer_id, product_id,
         timezone('UTC', {_parse('order_date')}) AS order_date,
         total_amount, coupon_code, source_file, landed_at,
         CAST(year({_parse('order_date')}) AS INTEGER) AS year
  FROM landing_orders)"""

SILVER_CUSTOMERS_CTE = """
silver_customers AS (
  SELECT customer_id, email, segment, region_id, source_file, landed_at,
         CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS email_domain,
         first_name || ' ' || last_name AS full_name
  FROM landing_customers)"""

SILVER_PRODUCTS_CTE = """
silver_products AS (
  SELECT product_id, product_name, brand, price, category, changed_at, source_file, landed_at,
         price * 0.95 AS discounted_price
  FROM landing_products)"""

DIM_CUSTOMERS_CTES = """
customer_span AS (
  SELECT customer_id, min(landed_at) AS create_date, max(landed_at) AS update_date
  FROM silver_customers GROUP BY customer_id),
customer_last AS (
  SELECT DISTINCT s.customer_id, s.email, s.segment, s.region_id, s.email_domain, s.full_name
  FROM silver_customers s JOIN customer_span f
    ON s.customer_id = f.customer_id AND s.landed_at = f.update_date),
dim_customers AS (
  SELECT row_number() OVER (ORDER BY f.create_date, f.customer_id) AS customer_key,
         l.customer_id, l.email, l.segment, l.region_id, l.email_domain, l.full_name,
         f.create_date, f.update_date
  FROM customer_span f JOIN customer_last l ON f.customer_id = l.customer_id)"""

DIM_PRODUCTS_CTES = """
product_changes AS (
  SELECT DISTINCT product_id, changed_at, product_name, brand, price, category, discounted_price
  FROM silver_products WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
product_marked AS (
  SELECT *,
         row_number() OVER w AS rn,
         lag(product_name) OVER w AS p_name, lag(brand) OVER w AS p_brand, lag(price) OVER w AS p_price,
         lag(category) OVER w AS p_category, lag(discounted_price) OVER w AS p_discounted
  FROM product_changes WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)),
product_opens AS (
  SELECT * FROM product_marked
  WHERE rn = 1 OR product_name IS DISTINCT FROM p_name OR brand IS DISTINCT FROM p_brand
     OR price IS DISTINCT FROM p_price OR category IS DISTINCT FROM p_category
     OR discounted_price IS DISTINCT FROM p_discounted),
dim_products AS (
  SELECT product_id, product_name, brand, price, category, discounted_price,
         changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to
  FROM product_opens)"""

FACT_CTES = (
    SILVER_ORDERS_CTE
    + ","
    + SILVER_CUSTOMERS_CTE
    + ","
    + SILVER_PRODUCTS_CTE
    + ","
    + DIM_CUSTOMERS_CTES
    + ","
    + DIM_PRODUCTS_CTES
    + """,
latest_orders AS (
  SELECT * FROM silver_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1),
current_products AS (SELECT product_id, brand FROM dim_products WHERE valid_to IS NULL),
fact AS (
  SELECT o.order_id, c.customer_key, p.product_id AS product_key, o.order_date, o.year,
         o.total_amount, o.coupon_code, o.customer_id, o.product_id
  FROM latest_orders o
  LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN current_products p ON o.product_id = p.product_id)"""
)

CUSTOMERS_PER_DOMAIN = f"""WITH {SILVER_CUSTOMERS_CTE}
SELECT email_domain, count(DISTINCT customer_id) AS customers_count
FROM silver_customers GROUP BY email_domain
ORDER BY customers_count DESC, email_domain ASC NULLS LAST"""

CUSTOMERS_OF_DOMAIN = f"""WITH {SILVER_CUSTOMERS_CTE}
SELECT * FROM silver_customers WHERE email_domain = 'mailhub.example'"""

UNPARSED_ORDER_DATES = f"""
SELECT order_id, order_date, source_file, landed_at FROM landing_orders
WHERE order_date IS NOT NULL AND ({_parse('order_date')}) IS NULL"""

LATE_ORDER_ARRIVALS = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > {_LATE_US}) AS late_rows,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(ts)) / {_DAY_US})) AS BIGINT) AS max_delay_days
FROM (SELECT landed_at, {_parse('order_date')} AS ts FROM landing_orders)
WHERE ts IS NOT NULL GROUP BY 1"""

ORDERS_FILE_AUDIT = f"""
SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows,
       count(DISTINCT order_id) AS distinct_orders,
       timezone('UTC', min(ts)) AS min_order_date, timezone('UTC', max(ts)) AS max_order_date,
       count(*) FILTER (WHERE order_date IS NOT NULL AND ts IS NULL) AS unparsed_dates,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > {_LATE_US}) AS late_rows
FROM (SELECT *, {_parse('order_date')} AS ts FROM landing_orders)
GROUP BY source_file"""

DUPLICATE_ORDER_VERSIONS = """
WITH loads AS (
  SELECT order_id, count(DISTINCT landed_at) AS versions,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM landing_orders GROUP BY order_id HAVING count(DISTINCT landed_at) >= 2),
contents AS (
  SELECT order_id, count(*) AS contents FROM (
    SELECT DISTINCT order_id, customer_id, product_id, order_date, total_amount, coupon_code
    FROM landing_orders) GROUP BY order_id)
SELECT l.order_id, l.versions, c.contents, l.first_landed_at, l.last_landed_at
FROM loads l JOIN contents c ON l.order_id = c.order_id"""

CUSTOMER_CHANGE_CLASSES = """
WITH per_load AS (
  SELECT DISTINCT landed_at, customer_id, first_name, last_name, email, segment, region_id
  FROM landing_customers),
prev AS (
  SELECT *, lag(landed_at) OVER w AS p_load, lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2,
         lag(email) OVER w AS p3, lag(segment) OVER w AS p4, lag(region_id) OVER w AS p5
  FROM per_load WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at))
SELECT landed_at, customer_id,
       CASE WHEN p_load IS NULL THEN 'new'
            WHEN first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2 OR email IS DISTINCT FROM p3
              OR segment IS DISTINCT FROM p4 OR region_id IS DISTINCT FROM p5 THEN 'changed'
            ELSE 'unchanged' END AS change_class
FROM prev"""

CUSTOMER_LOAD_SUMMARY = f"""
WITH classes AS ({CUSTOMER_CHANGE_CLASSES}),
rows_per_load AS (SELECT landed_at, count(*) AS rows FROM landing_customers GROUP BY landed_at)
SELECT r.landed_at, r.rows,
       count(*) FILTER (WHERE c.change_class = 'new') AS new_customers,
       count(*) FILTER (WHERE c.change_class = 'changed') AS changed_customers,
       count(*) FILTER (WHERE c.change_class = 'unchanged') AS unchanged_customers
FROM rows_per_load r JOIN classes c ON r.landed_at = c.landed_at
GROUP BY r.landed_at, r.rows"""

ORDER_LOAD_SUMMARY = """
WITH per_load AS (
  SELECT DISTINCT landed_at, order_id, customer_id, product_id, order_date, total_amount, coupon_code
  FROM landing_orders),
prev AS (
  SELECT *, lag(landed_at) OVER w AS p_load, lag(customer_id) OVER w AS p1, lag(product_id) OVER w AS p2,
         lag(order_date) OVER w AS p3, lag(total_amount) OVER w AS p4, lag(coupon_code) OVER w AS p5
  FROM per_load WINDOW w AS (PARTITION BY order_id ORDER BY landed_at)),
classes AS (
  SELECT landed_at,
         CASE WHEN p_load IS NULL THEN 'new'
              WHEN customer_id IS DISTINCT FROM p1 OR product_id IS DISTINCT FROM p2
                OR order_date IS DISTINCT FROM p3 OR total_amount IS DISTINCT FROM p4
                OR coupon_code IS DISTINCT FROM p5 THEN 'updated'
              ELSE 'unchanged' END AS cls
  FROM prev),
rows_per_load AS (SELECT landed_at, count(*) AS rows FROM landing_orders GROUP BY landed_at)
SELECT r.landed_at, r.rows,
       count(*) FILTER (WHERE c.cls = 'new') AS new_orders,
       count(*) FILTER (WHERE c.cls = 'updated') AS updated_orders,
       count(*) FILTER (WHERE c.cls = 'unchanged') AS unchanged_orders
FROM rows_per_load r JOIN classes c ON r.landed_at = c.landed_at
GROUP BY r.landed_at, r.rows"""

LATE_ARRIVING_CUSTOMERS = f"""
WITH first_order AS (
  SELECT order_id, customer_id, landed_at FROM landing_orders
  WHERE customer_id IS NOT NULL AND customer_id <> -1
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at) = 1),
first_customer AS (
  SELECT customer_id, min(landed_at) AS customer_landed_at FROM landing_customers GROUP BY customer_id)
SELECT o.order_id, o.customer_id, o.landed_at AS order_landed_at, c.customer_landed_at,
       CAST(floor((epoch_us(c.customer_landed_at) - epoch_us(o.landed_at)) / {_DAY_US}) AS BIGINT) AS wait_days
FROM first_order o JOIN first_customer c ON o.customer_id = c.customer_id
WHERE c.customer_landed_at > o.landed_at"""

RULE_VIOLATION_COUNTS = """
SELECT 'rule1' AS rule, 'product_id IS NOT NULL' AS predicate,
       count(*) FILTER (WHERE product_id IS NULL) AS failed_rows FROM landing_products
UNION ALL
SELECT 'rule2', 'product_name IS NOT NULL', count(*) FILTER (WHERE product_name IS NULL) FROM landing_products
UNION ALL
SELECT 'all', 'all rules', count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL) FROM landing_products"""

# DuckDB upper-cases "ß" to "ẞ"; full Unicode upper case gives "SS".
BRAND_UPPER_NAMES = """
SELECT DISTINCT brand, upper(replace(brand, 'ß', 'ss')) AS brand_upper FROM landing_products"""

_ORDER_BY_AMOUNT = "PARTITION BY year ORDER BY total_amount DESC NULLS LAST"

ORDERS_DENSE_RANK_BY_YEAR = f"""WITH {SILVER_ORDERS_CTE}
SELECT order_id, landed_at, year, total_amount,
       CAST(dense_rank() OVER ({_ORDER_BY_AMOUNT}) AS INTEGER) AS flag
FROM silver_orders"""

ORDERS_RANK_BY_YEAR = f"""WITH {SILVER_ORDERS_CTE}
SELECT order_id, landed_at, year, total_amount,
       CAST(rank() OVER ({_ORDER_BY_AMOUNT}) AS INTEGER) AS rank_flag
FROM silver_orders"""

ORDERS_ROW_NUMBER_BY_YEAR = f"""WITH {SILVER_ORDERS_CTE}
SELECT order_id, landed_at, year, total_amount,
       CAST(row_number() OVER ({_ORDER_BY_AMOUNT}, order_id, landed_at) AS INTEGER) AS row_flag
FROM silver_orders"""

ORDERS_YEAR_RANKINGS = f"""WITH {SILVER_ORDERS_CTE}
SELECT *,
       CAST(dense_rank() OVER ({_ORDER_BY_AMOUNT}) AS INTEGER) AS flag,
       CAST(rank() OVER ({_ORDER_BY_AMOUNT}) AS INTEGER) AS rank_flag,
       CAST(row_number() OVER ({_ORDER_BY_AMOUNT}, order_id, landed_at) AS INTEGER) AS row_flag
FROM silver_orders"""

TOP_ORDERS_PER_YEAR = f"""WITH {SILVER_ORDERS_CTE}
SELECT year, order_id, landed_at, total_amount, rank_flag FROM (
  SELECT *, CAST(rank() OVER ({_ORDER_BY_AMOUNT}) AS INTEGER) AS rank_flag
  FROM silver_orders WHERE year IS NOT NULL)
WHERE rank_flag <= 3"""

STAR_SCHEMA_REPORT = f"""WITH {FACT_CTES}
SELECT f.year, p.brand, c.email_domain, count(*) AS order_count, {_cents_sum('f.total_amount')} AS revenue
FROM fact f
LEFT JOIN current_products p ON f.product_key = p.product_id
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.year, p.brand, c.email_domain"""

CUSTOMER_ORDER_SUMMARY = f"""WITH {FACT_CTES}
SELECT customer_key, count(*) AS orders, {_cents_sum('total_amount')} AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM fact WHERE customer_key IS NOT NULL GROUP BY customer_key"""

TOP_CUSTOMERS_BY_REVENUE = f"""WITH {FACT_CTES},
revenue AS (
  SELECT customer_key, {_cents_sum('total_amount')} AS revenue
  FROM fact WHERE customer_key IS NOT NULL GROUP BY customer_key),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
  FROM revenue WHERE revenue IS NOT NULL)
SELECT r.customer_key, c.customer_id, c.full_name, r.revenue, r.revenue_rank
FROM ranked r JOIN dim_customers c ON r.customer_key = c.customer_key
WHERE r.revenue_rank <= 10"""

MONTHLY_ORDER_TREND = f"""WITH {FACT_CTES}
SELECT CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS month, count(*) AS orders,
       {_cents_sum('total_amount')} AS revenue, count(DISTINCT customer_key) AS customers
FROM fact GROUP BY 1"""

REVENUE_BY_YEAR_BRAND_ROLLUP = f"""WITH {FACT_CTES}
SELECT CASE grouping(f.year, p.brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       f.year, p.brand, count(*) AS orders, {_cents_sum('f.total_amount')} AS revenue
FROM fact f LEFT JOIN current_products p ON f.product_key = p.product_id
GROUP BY ROLLUP (f.year, p.brand)"""

BRAND_PRICE_SUMMARY = f"""WITH {SILVER_PRODUCTS_CTE}, {DIM_PRODUCTS_CTES}
SELECT brand, count(*) AS products, min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
FROM dim_products WHERE valid_to IS NULL GROUP BY brand"""

REVENUE_BY_REGION = f"""WITH {FACT_CTES},
regions AS (SELECT DISTINCT region_id, region_name FROM landing_regions)
SELECT f.year, c.region_id, r.region_name, count(*) AS orders, {_cents_sum('f.total_amount')} AS revenue
FROM fact f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN regions r ON c.region_id = r.region_id
GROUP BY f.year, c.region_id, r.region_name"""

CUSTOMERS_PER_REGION = f"""WITH {SILVER_CUSTOMERS_CTE}, {DIM_CUSTOMERS_CTES},
counts AS (SELECT region_id, count(*) AS customers FROM dim_customers GROUP BY region_id),
regions AS (SELECT DISTINCT region_id, region_name FROM landing_regions)
SELECT coalesce(c.region_id, r.region_id) AS region_id, r.region_name,
       coalesce(c.customers, 0) AS customers
FROM counts c FULL OUTER JOIN regions r ON c.region_id = r.region_id"""

COUPON_USAGE_BY_YEAR = f"""WITH {FACT_CTES}
SELECT year, coupon_code, count(*) AS orders, {_cents_sum('total_amount')} AS revenue
FROM fact WHERE coupon_code IS NOT NULL GROUP BY year, coupon_code"""

CUSTOMER_COHORT_RETENTION = f"""WITH {FACT_CTES},
active AS (SELECT DISTINCT customer_key, year FROM fact WHERE customer_key IS NOT NULL AND year IS NOT NULL),
cohorts AS (SELECT customer_key, min(year) AS cohort_year FROM active GROUP BY customer_key),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY cohort_year)
SELECT c.cohort_year, a.year AS order_year, s.cohort_size, count(*) AS active_customers
FROM active a JOIN cohorts c ON a.customer_key = c.customer_key
JOIN sizes s ON c.cohort_year = s.cohort_year
GROUP BY c.cohort_year, a.year, s.cohort_size"""

TOP_PRODUCTS_PER_BRAND = f"""WITH {FACT_CTES},
revenue AS (
  SELECT f.year, p.brand, f.product_key, {_cents_sum('f.total_amount')} AS revenue
  FROM fact f JOIN current_products p ON f.product_key = p.product_id
  WHERE f.year IS NOT NULL AND p.brand IS NOT NULL
  GROUP BY f.year, p.brand, f.product_key),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year, brand ORDER BY revenue DESC) AS INTEGER) AS product_rank
  FROM revenue WHERE revenue IS NOT NULL)
SELECT year, brand, product_key, revenue, product_rank FROM ranked WHERE product_rank <= 3"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {FACT_CTES},
bought AS (
  SELECT DISTINCT customer_key, product_key FROM fact
  WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND customer_id <> 1000001),
buyers AS (SELECT product_key, count(*) AS n FROM bought GROUP BY product_key),
shared AS (
  SELECT a.product_key, b.product_key AS other_product_key, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_key = b.customer_key AND a.product_key <> b.product_key
  GROUP BY a.product_key, b.product_key),
scored AS (
  SELECT s.*, CAST(shared_buyers AS DOUBLE) / (a.n + b.n - shared_buyers) AS overlap
  FROM shared s JOIN buyers a ON s.product_key = a.product_key JOIN buyers b ON s.other_product_key = b.product_key)
SELECT product_key, CAST(row_number() OVER w AS INTEGER) AS position, other_product_key, shared_buyers, overlap
FROM scored WINDOW w AS (PARTITION BY product_key ORDER BY overlap DESC, other_product_key)
QUALIFY position <= 5"""

PRODUCTS_AS_OF = f"""WITH {SILVER_PRODUCTS_CTE}, {DIM_PRODUCTS_CTES}
SELECT product_id, product_name, brand, price, category, valid_from FROM dim_products
WHERE valid_from <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2023-01-01 00:00:00+00')"""

PRODUCT_PRICE_HISTORY = f"""WITH {SILVER_PRODUCTS_CTE}, {DIM_PRODUCTS_CTES},
steps AS (
  SELECT product_id, valid_from, price,
         lag(price) OVER w AS old_price, row_number() OVER w AS rn
  FROM dim_products WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, valid_from AS changed_at, old_price, price AS new_price,
       CASE WHEN old_price IS NOT NULL AND price IS NOT NULL AND old_price <> 0
            THEN 100.0 * (price - old_price) / old_price END AS change_pct
FROM steps WHERE rn > 1 AND price IS DISTINCT FROM old_price"""

FACT_ORDERS_POINT_IN_TIME = f"""WITH {FACT_CTES}
SELECT f.order_id, f.product_key, f.order_date, d.valid_from AS version_from,
       d.price AS price_at_order, d.brand AS brand_at_order
FROM fact f LEFT JOIN dim_products d
  ON f.product_key = d.product_id AND d.valid_from <= f.order_date
 AND (d.valid_to IS NULL OR f.order_date < d.valid_to)"""

ORPHAN_ORDER_KEYS = f"""WITH {FACT_CTES}
SELECT order_id, customer_id, product_id,
       CASE WHEN customer_id IS NULL THEN 'missing' WHEN customer_key IS NULL THEN 'unknown' END AS customer_issue,
       CASE WHEN product_id IS NULL THEN 'missing' WHEN product_key IS NULL THEN 'unknown' END AS product_issue
FROM fact WHERE customer_key IS NULL OR product_key IS NULL"""

REVENUE_BY_SEGMENT = f"""WITH {FACT_CTES}
SELECT f.year, c.segment, count(*) AS orders, {_cents_sum('f.total_amount')} AS revenue
FROM fact f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.year, c.segment"""

CATEGORY_REVENUE_BY_YEAR = f"""WITH {FACT_CTES},
current_categories AS (SELECT product_id, category FROM dim_products WHERE valid_to IS NULL)
SELECT f.year, p.category, count(*) AS orders, {_cents_sum('f.total_amount')} AS revenue
FROM fact f LEFT JOIN current_categories p ON f.product_key = p.product_id
GROUP BY f.year, p.category"""

# The fact as stored (published columns), for checking the stateful fact load.
FACT_ORDERS = f"""WITH {FACT_CTES}
SELECT order_id, customer_key, product_key, order_date, year, total_amount, coupon_code FROM fact"""

DIM_CUSTOMERS_SCD1 = f"""WITH {SILVER_CUSTOMERS_CTE}, {DIM_CUSTOMERS_CTES}
SELECT * FROM dim_customers"""

DIM_PRODUCTS_SCD2 = f"""WITH {SILVER_PRODUCTS_CTE}, {DIM_PRODUCTS_CTES}
SELECT * FROM dim_products"""
