"""Reference SQL (DuckDB dialect) for the bookmark, delta and mart-build queries."""

from craftmart.plans.report_sql import MART_VALID_SQL, ORDER_LINES_CTE, REPORT_COLUMNS_SQL, report_ctes

# The mark: the greatest logged date at 00:00:00, or 1900-01-01.
MARK_CTE = """
mark AS (SELECT COALESCE(CAST(MAX(load_dttm) AS TIMESTAMP), TIMESTAMP '1900-01-01 00:00:00') AS m FROM load_log)"""

# Delta lines: a fact, customer, craftsman or product stamp after the mark (NULL never after).
DELTA_CTE = """
delta AS (
  SELECT l.* FROM lines l, mark
  WHERE l.order_load_dttm > mark.m OR l.customer_load_dttm > mark.m
     OR l.craftsman_load_dttm > mark.m OR l.products_load_dttm > mark.m
)"""

BASE = "WITH " + ORDER_LINES_CTE + "," + MARK_CTE + "," + DELTA_CTE

READ_WATERMARK_SQL = "WITH " + MARK_CTE + "\nSELECT m AS mark FROM mark"

CHANGED_ROWS_SINCE_MARK_SQL = "WITH " + MARK_CTE + """
SELECT 'd_customer' AS table_name, customer_id AS row_id, load_dttm FROM d_customer, mark WHERE load_dttm > m
UNION ALL SELECT 'd_craftsman', craftsman_id, load_dttm FROM d_craftsman, mark WHERE load_dttm > m
UNION ALL SELECT 'd_product', product_id, load_dttm FROM d_product, mark WHERE load_dttm > m
UNION ALL SELECT 'f_order', order_id, load_dttm FROM f_order, mark WHERE load_dttm > m"""

EXTRACT_DELTA_SQL = BASE + """
SELECT order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
       product_id, product_price, product_type, days AS diff_order_date, order_status, craftsman_id,
       report_period, order_load_dttm, craftsman_load_dttm, customer_load_dttm, products_load_dttm
FROM delta"""

MAX_LOAD_STAMPS_SQL = BASE + """
SELECT MAX(order_load_dttm) AS max_order_load, MAX(craftsman_load_dttm) AS max_craftsman_load,
       MAX(customer_load_dttm) AS max_customer_load, MAX(products_load_dttm) AS max_product_load
FROM delta"""

ADVANCE_WATERMARK_SQL = BASE + """,
newest AS (
  SELECT greatest(MAX(order_load_dttm), MAX(craftsman_load_dttm), MAX(customer_load_dttm),
                  MAX(products_load_dttm)) AS load_dttm
  FROM delta
)
SELECT id, CAST(load_dttm AS TIMESTAMP) AS load_dttm FROM load_log
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM load_log) + 1 AS INTEGER), load_dttm
FROM newest WHERE load_dttm IS NOT NULL"""

ADVANCE_WATERMARK_DAILY_SQL = BASE + """,
newest AS (
  SELECT CAST(greatest(COALESCE(MAX(craftsman_load_dttm), TIMESTAMP '2024-07-01 03:00:00'),
                       COALESCE(MAX(customer_load_dttm), TIMESTAMP '2024-07-01 03:00:00'),
                       COALESCE(MAX(products_load_dttm), TIMESTAMP '2024-07-01 03:00:00')) AS DATE) AS load_dttm
  FROM delta
)
SELECT id, load_dttm FROM load_log
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM load_log) + 1 AS INTEGER), load_dttm FROM newest"""

RESTRICT_TO_KEYS_SQL = BASE + """
SELECT order_id, customer_id, report_period FROM lines
WHERE customer_id IN (SELECT customer_id FROM delta)"""

REOPENED_PERIODS_SQL = BASE + """
SELECT report_period, COUNT(*) AS n_lines, COUNT(DISTINCT customer_id) AS n_customers,
       COUNT(*) FILTER (WHERE order_load_dttm > (SELECT m FROM mark)) AS n_new_facts
FROM delta GROUP BY report_period"""

FIRST_MART_BUILD_SQL = "WITH " + ORDER_LINES_CTE + "," + report_ctes("lines", "report") + f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id, report_period) AS BIGINT) AS id, {REPORT_COLUMNS_SQL}
FROM report WHERE {MART_VALID_SQL}"""
