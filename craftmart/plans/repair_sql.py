"""Reference SQL (DuckDB dialect) for the repair jobs.  The run time is 2024-07-01 03:00:00."""

from craftmart.plans.warehouse_sql import RUN_TS


def _kept(table: str, id_col: str, same: str) -> str:
    return f"SELECT {id_col} AS id, MIN({id_col}) OVER (PARTITION BY {same}) AS kept FROM {table}"


REPAIR_STAR_SQL = f"""
WITH c AS ({_kept('d_customer', 'customer_id', 'customer_name, customer_address, customer_birthday, customer_email')}),
k AS ({_kept('d_craftsman', 'craftsman_id', 'craftsman_name, craftsman_address, craftsman_birthday, craftsman_email')}),
p AS ({_kept('d_product', 'product_id', 'product_name, product_description, product_type, product_price')}),
moved AS (
  SELECT f.order_id, COALESCE(p.kept, f.product_id) AS product_id, COALESCE(k.kept, f.craftsman_id) AS craftsman_id,
         COALESCE(c.kept, f.customer_id) AS customer_id, f.order_created_date, f.order_completion_date, f.order_status,
         CASE WHEN p.kept <> p.id OR k.kept <> k.id OR c.kept <> c.id THEN {RUN_TS} ELSE f.load_dttm END AS load_dttm
  FROM f_order f LEFT JOIN c ON f.customer_id = c.id LEFT JOIN k ON f.craftsman_id = k.id LEFT JOIN p ON f.product_id = p.id
)
SELECT MIN(order_id) AS order_id, product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status,
       CASE WHEN COUNT(*) > 1 THEN {RUN_TS} ELSE MIN(load_dttm) END AS load_dttm
FROM moved GROUP BY product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status"""

SETTLE_ORDER_VERSIONS_SQL = f"""
SELECT MIN(order_id) OVER same AS order_id, product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status,
       CASE WHEN COUNT(*) OVER same > 1 THEN {RUN_TS} ELSE load_dttm END AS load_dttm
FROM f_order
WINDOW same AS (PARTITION BY product_id, craftsman_id, customer_id, order_created_date)
QUALIFY row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date
                           ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) = 1"""
