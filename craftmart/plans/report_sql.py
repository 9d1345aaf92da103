"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each ``*_SQL`` constant is a self-contained query over the warehouse tables
registered as views under their names; the tests compare the Spark jobs with
them.  The report is written once, as a function of the relation holding the
order lines, so the same text also states the refresh queries.
"""



def order_lines_cte(name: str = "lines", fact: str = "f_order", customer: str = "d_customer",
                    craftsman: str = "d_craftsman", product: str = "d_product") -> str:
    """Order lines: facts whose three dimension rows exist, with days, period and stamps."""
    return f"""
{name} AS (
  SELECT f.order_id, f.customer_id, c.customer_name, c.customer_address, c.customer_birthday,
         c.customer_email, f.craftsman_id, f.product_id, p.product_price, p.product_type,
         f.order_created_date, f.order_completion_date, f.order_status,
         CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
         strftime(f.order_created_date, '%Y-%m') AS report_period,
         f.load_dttm AS order_load_dttm, c.load_dttm AS customer_load_dttm,
         k.load_dttm AS craftsman_load_dttm, p.load_dttm AS products_load_dttm
  FROM {fact} f
  JOIN {customer} c ON f.customer_id = c.customer_id
  JOIN {craftsman} k ON f.craftsman_id = k.craftsman_id
  JOIN {product} p ON f.product_id = p.product_id
)"""


ORDER_LINES_CTE = order_lines_cte()

REPORT_COLUMNS_SQL = """customer_id, customer_name, customer_address, customer_birthday, customer_email,
customer_money, platform_money, count_order, avg_price_order, median_time_order_completed,
top_product_category, top_craftsman_id, count_order_created, count_order_in_progress,
count_order_delivery, count_order_done, count_order_not_done, report_period"""

# Report rows the mart accepts: no NULL outside the median.
MART_VALID_SQL = """customer_name IS NOT NULL AND customer_address IS NOT NULL AND customer_birthday IS NOT NULL
AND customer_email IS NOT NULL AND customer_money IS NOT NULL AND platform_money IS NOT NULL
AND avg_price_order IS NOT NULL AND top_product_category IS NOT NULL AND top_craftsman_id IS NOT NULL
AND report_period IS NOT NULL"""


def report_ctes(src: str, name: str, all_months: bool = False) -> str:
    """CTEs computing the report over relation ``src`` (order-line columns) as ``name``.

    The favourite category is that of the month, or with ``all_months`` the customer's over all months.
    """
    scope = "customer_id" if all_months else "customer_id, report_period"
    same_month = "" if all_months else "AND t.report_period IS NOT DISTINCT FROM m.report_period"
    return f"""
{name}_measures AS (
  SELECT customer_id, report_period,
         SUM(product_price) AS money, COUNT(*) AS count_order, COUNT(product_price) AS n_priced,
         quantile_cont(days, 0.5) AS median_days,
         COUNT(*) FILTER (WHERE order_status = 'created') AS count_order_created,
         COUNT(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
         COUNT(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
         COUNT(*) FILTER (WHERE order_status = 'done') AS count_order_done,
         COUNT(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
  FROM {src} GROUP BY customer_id, report_period
),
{name}_cat AS (
  SELECT {scope}, product_type,
         row_number() OVER (PARTITION BY {scope} ORDER BY COUNT(*) DESC, product_type) AS rn
  FROM {src} WHERE product_type IS NOT NULL
  GROUP BY {scope}, product_type
),
{name}_craft AS (
  SELECT customer_id, craftsman_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, craftsman_id) AS rn
  FROM {src} GROUP BY customer_id, craftsman_id
),
{name}_people AS (
  SELECT DISTINCT customer_id, customer_name, customer_address, customer_birthday, customer_email FROM {src}
),
{name} AS (
  SELECT m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
         CAST(m.money AS DECIMAL(15,2)) AS customer_money,
         CAST(round(m.money * 0.1, 2) AS DECIMAL(10,2)) AS platform_money,
         m.count_order,
         CAST(CAST((2 * CAST(m.money * 100 AS HUGEINT) + m.n_priced) // (2 * m.n_priced) AS DECIMAL(18,0)) * 0.01
              AS DECIMAL(10,2)) AS avg_price_order,
         CAST(m.median_days AS DECIMAL(10,1)) AS median_time_order_completed,
         t.product_type AS top_product_category,
         k.craftsman_id AS top_craftsman_id,
         m.count_order_created, m.count_order_in_progress, m.count_order_delivery,
         m.count_order_done, m.count_order_not_done, m.report_period
  FROM {name}_measures m
  JOIN {name}_people c ON c.customer_id = m.customer_id
  JOIN {name}_craft k ON k.customer_id = m.customer_id AND k.rn = 1
  LEFT JOIN {name}_cat t ON t.customer_id = m.customer_id {same_month} AND t.rn = 1
)"""


ORDER_LINES_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
       craftsman_id, product_id, product_price, product_type, order_created_date,
       order_completion_date, order_status, days, report_period
FROM lines"""

CUSTOMER_REPORT_SQL = "WITH " + ORDER_LINES_CTE + "," + report_ctes("lines", "report") + "\nSELECT * FROM report"

ORDER_REPORT_SQL = CUSTOMER_REPORT_SQL + "\nORDER BY report_period NULLS LAST, customer_id"

CUSTOMER_REPORT_MONTH_SQL = CUSTOMER_REPORT_SQL + "\nWHERE report_period = '2024-06'"

TOP_CATEGORY_PER_CUSTOMER_SQL = "WITH " + ORDER_LINES_CTE + """,
freq AS (SELECT customer_id, product_type, COUNT(product_type) AS n FROM lines GROUP BY customer_id, product_type),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                        ORDER BY product_type IS NULL, n DESC, product_type) AS rn FROM freq)
SELECT customer_id, product_type AS top_product_category, n AS n_orders FROM ranked WHERE rn = 1"""

CUSTOMER_REPORT_ONE_ROW_SQL = "WITH " + ORDER_LINES_CTE + "," + report_ctes("lines", "report") + """,
freq AS (SELECT customer_id, product_type, COUNT(product_type) AS n FROM lines GROUP BY customer_id, product_type),
overall AS (SELECT customer_id, product_type FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY product_type IS NULL, n DESC, product_type) AS rn
    FROM freq) WHERE rn = 1),
latest AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY report_period DESC NULLS LAST) AS rn
           FROM report)
SELECT l.customer_id, l.customer_name, l.customer_address, l.customer_birthday, l.customer_email,
       l.customer_money, l.platform_money, l.count_order, l.avg_price_order, l.median_time_order_completed,
       o.product_type AS top_product_category, l.top_craftsman_id, l.count_order_created,
       l.count_order_in_progress, l.count_order_delivery, l.count_order_done, l.count_order_not_done,
       l.report_period
FROM latest l JOIN overall o ON o.customer_id = l.customer_id WHERE l.rn = 1"""

MONTHLY_SPEND_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT customer_id, report_period, CAST(SUM(product_price) AS DECIMAL(15,2)) AS customer_money,
       CAST(round(SUM(product_price) * 0.1, 2) AS DECIMAL(10,2)) AS platform_money
FROM lines GROUP BY customer_id, report_period"""

MONTHLY_ORDER_COUNT_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT customer_id, report_period, COUNT(*) AS count_order FROM lines GROUP BY customer_id, report_period"""

MONTHLY_AVG_PRICE_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT customer_id, report_period,
       CAST(CAST((2 * CAST(SUM(product_price) * 100 AS HUGEINT) + COUNT(product_price))
                 // (2 * COUNT(product_price)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price_order
FROM lines GROUP BY customer_id, report_period"""

MEDIAN_COMPLETION_DAYS_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT customer_id, report_period, CAST(quantile_cont(days, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed
FROM lines GROUP BY customer_id, report_period"""

STATUS_COUNTS_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT customer_id, report_period,
       COUNT(*) FILTER (WHERE order_status = 'created') AS count_order_created,
       COUNT(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
       COUNT(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
       COUNT(*) FILTER (WHERE order_status = 'done') AS count_order_done,
       COUNT(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
FROM lines GROUP BY customer_id, report_period"""

CATEGORY_FREQUENCY_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT customer_id, report_period, product_type, COUNT(product_type) AS n_orders
FROM lines GROUP BY customer_id, report_period, product_type"""

CRAFTSMAN_FREQUENCY_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT customer_id, craftsman_id, COUNT(*) AS n_orders FROM lines GROUP BY customer_id, craftsman_id"""

TOP_CATEGORY_PER_MONTH_SQL = "WITH " + ORDER_LINES_CTE + """,
freq AS (SELECT customer_id, report_period, product_type, COUNT(product_type) AS n
         FROM lines GROUP BY customer_id, report_period, product_type),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id, report_period
                                        ORDER BY product_type IS NULL, n DESC, product_type) AS rn FROM freq)
SELECT customer_id, report_period, product_type AS top_product_category, n AS n_orders FROM ranked WHERE rn = 1"""

TOP_CRAFTSMAN_PER_CUSTOMER_SQL = "WITH " + ORDER_LINES_CTE + """,
freq AS (SELECT customer_id, craftsman_id, COUNT(*) AS n FROM lines GROUP BY customer_id, craftsman_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, craftsman_id) AS rn FROM freq)
SELECT customer_id, craftsman_id AS top_craftsman_id, n AS n_orders FROM ranked WHERE rn = 1"""

RANK_CATEGORIES_SQL = "WITH " + ORDER_LINES_CTE + """,
freq AS (SELECT customer_id, report_period, product_type, COUNT(product_type) AS n_orders
         FROM lines GROUP BY customer_id, report_period, product_type)
SELECT *, CAST(rank() OVER (PARTITION BY customer_id, report_period ORDER BY n_orders DESC) AS INTEGER)
       AS category_rank FROM freq"""

NUMBER_CRAFTSMEN_SQL = "WITH " + ORDER_LINES_CTE + """,
freq AS (SELECT customer_id, craftsman_id, COUNT(*) AS n_orders FROM lines GROUP BY customer_id, craftsman_id)
SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY n_orders DESC, craftsman_id) AS INTEGER)
       AS craftsman_number FROM freq"""

RECONCILE_REPORT_TOTALS_SQL = "WITH " + ORDER_LINES_CTE + "," + report_ctes("lines", "report") + """,
l AS (SELECT report_period, CAST(SUM(product_price) AS DECIMAL(25,2)) AS lines_money, COUNT(*) AS lines_count
      FROM lines GROUP BY report_period),
r AS (SELECT report_period, CAST(SUM(customer_money) AS DECIMAL(25,2)) AS report_money,
             CAST(SUM(count_order) AS BIGINT) AS report_count, COUNT(*) AS n_customers
      FROM report GROUP BY report_period)
SELECT l.report_period, l.lines_money, r.report_money, l.lines_count, r.report_count, r.n_customers
FROM l JOIN r ON l.report_period IS NOT DISTINCT FROM r.report_period"""

# Rule violations of the unrounded report rows.
ENFORCE_MART_SCHEMA_SQL = "WITH " + ORDER_LINES_CTE + "," + report_ctes("lines", "report") + """,
raw AS (
  SELECT r.*, m.money, m.money * 0.1 AS platform_raw, m.money / NULLIF(m.n_priced, 0) AS avg_raw, m.median_days
  FROM report r JOIN report_measures m
    ON m.customer_id = r.customer_id AND m.report_period IS NOT DISTINCT FROM r.report_period
),
rules AS (
  SELECT customer_id, report_period, unnest([
    CASE WHEN customer_id IS NULL THEN 'null:customer_id' END,
    CASE WHEN customer_name IS NULL THEN 'null:customer_name' END,
    CASE WHEN customer_address IS NULL THEN 'null:customer_address' END,
    CASE WHEN customer_birthday IS NULL THEN 'null:customer_birthday' END,
    CASE WHEN customer_email IS NULL THEN 'null:customer_email' END,
    CASE WHEN money IS NULL THEN 'null:customer_money' END,
    CASE WHEN platform_raw IS NULL THEN 'null:platform_money' END,
    CASE WHEN count_order IS NULL THEN 'null:count_order' END,
    CASE WHEN avg_raw IS NULL THEN 'null:avg_price_order' END,
    CASE WHEN top_product_category IS NULL THEN 'null:top_product_category' END,
    CASE WHEN top_craftsman_id IS NULL THEN 'null:top_craftsman_id' END,
    CASE WHEN report_period IS NULL THEN 'null:report_period' END,
    CASE WHEN abs(round(money, 2)) >= 10000000000000 THEN 'overflow:customer_money' END,
    CASE WHEN abs(round(platform_raw, 2)) >= 100000000 THEN 'overflow:platform_money' END,
    CASE WHEN abs(round(avg_raw, 2)) >= 100000000 THEN 'overflow:avg_price_order' END,
    CASE WHEN abs(round(median_days, 1)) >= 1000000000 THEN 'overflow:median_time_order_completed' END
  ]) AS rule FROM raw
)
SELECT customer_id, report_period, rule FROM rules WHERE rule IS NOT NULL"""

CRAFTSMAN_REPORT_SQL = "WITH " + ORDER_LINES_CTE + """,
types AS (SELECT craftsman_id, report_period, product_type, COUNT(*) AS n FROM lines WHERE product_type IS NOT NULL GROUP BY ALL),
best AS (SELECT craftsman_id, report_period, product_type FROM types
         QUALIFY row_number() OVER (PARTITION BY craftsman_id, report_period ORDER BY n DESC, product_type) = 1),
months AS (
  SELECT craftsman_id, report_period, SUM(product_price) AS sales, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS people, median(days) AS days,
         COUNT(*) FILTER (WHERE order_status = 'done') AS done, COUNT(*) FILTER (WHERE order_status <> 'done') AS not_done
  FROM lines GROUP BY craftsman_id, report_period
)
SELECT m.craftsman_id, m.report_period, k.craftsman_name, k.craftsman_email, CAST(m.sales AS DECIMAL(15,2)) AS total_sales,
       CAST(ROUND(m.sales * 0.1, 2) AS DECIMAL(15,2)) AS platform_money, m.n AS count_order, m.people AS count_customer,
       CAST(m.days AS DECIMAL(10,1)) AS median_time_order_completed, b.product_type AS top_product_category,
       m.done AS count_order_done, m.not_done AS count_order_not_done
FROM months m JOIN d_craftsman k USING (craftsman_id)
LEFT JOIN best b ON b.craftsman_id = m.craftsman_id AND b.report_period IS NOT DISTINCT FROM m.report_period"""

CUSTOMER_COHORTS_SQL = "WITH " + ORDER_LINES_CTE + """,
dated AS (SELECT *, MIN(report_period) OVER (PARTITION BY customer_id) AS cohort FROM lines WHERE report_period IS NOT NULL),
sizes AS (SELECT cohort, COUNT(DISTINCT customer_id) AS n_cohort FROM dated GROUP BY cohort)
SELECT cohort, report_period,
       CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(report_period || '-01' AS DATE)) AS INTEGER) AS months_since,
       n_cohort, COUNT(DISTINCT customer_id) AS n_active, COUNT(*) AS count_order, CAST(SUM(product_price) AS DECIMAL(25,2)) AS customer_money
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, report_period, n_cohort"""
