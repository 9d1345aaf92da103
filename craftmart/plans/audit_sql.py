"""Reference SQL (DuckDB dialect) for the data-quality audits."""

ORPHAN_ORDERS_SQL = """
SELECT f.order_id,
       f.customer_id NOT IN (SELECT customer_id FROM d_customer) AS missing_customer,
       f.craftsman_id NOT IN (SELECT craftsman_id FROM d_craftsman) AS missing_craftsman,
       f.product_id NOT IN (SELECT product_id FROM d_product) AS missing_product
FROM f_order f
WHERE f.customer_id NOT IN (SELECT customer_id FROM d_customer)
   OR f.craftsman_id NOT IN (SELECT craftsman_id FROM d_craftsman)
   OR f.product_id NOT IN (SELECT product_id FROM d_product)"""

DUPLICATE_ORDER_FACTS_SQL = """
SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status,
       COUNT(*) AS n_facts, MIN(order_id) AS min_order_id, MAX(order_id) AS max_order_id
FROM f_order
GROUP BY product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status
HAVING COUNT(*) > 1"""

DIMENSION_KEY_DUPLICATES_SQL = """
SELECT 'customer' AS entity, customer_name AS key_name, customer_email AS key_detail,
       CAST(NULL AS DECIMAL(15,2)) AS key_price, COUNT(*) AS n_rows, list_sort(list(customer_id)) AS ids
FROM d_customer GROUP BY customer_name, customer_email HAVING COUNT(*) > 1
UNION ALL
SELECT 'craftsman', craftsman_name, craftsman_email, CAST(NULL AS DECIMAL(15,2)), COUNT(*),
       list_sort(list(craftsman_id))
FROM d_craftsman GROUP BY craftsman_name, craftsman_email HAVING COUNT(*) > 1
UNION ALL
SELECT 'product', product_name, product_description, product_price, COUNT(*), list_sort(list(product_id))
FROM d_product GROUP BY product_name, product_description, product_price HAVING COUNT(*) > 1"""

STATUS_PROFILE_SQL = """
SELECT order_status, COUNT(*) AS n_facts,
       CASE WHEN order_status IS NULL THEN NULL
            ELSE order_status IN ('created', 'in progress', 'delivery', 'done') END AS recognised
FROM f_order GROUP BY order_status"""

AUDIT_COUNTS_SQL = """
SELECT 'src_customers' AS table_name, COUNT(*) AS row_count FROM src_customers
UNION ALL SELECT 'src_craft_orders', COUNT(*) FROM src_craft_orders
UNION ALL SELECT 'd_customer', COUNT(*) FROM d_customer
UNION ALL SELECT 'd_craftsman', COUNT(*) FROM d_craftsman
UNION ALL SELECT 'd_product', COUNT(*) FROM d_product
UNION ALL SELECT 'f_order', COUNT(*) FROM f_order
UNION ALL SELECT 'load_log', COUNT(*) FROM load_log"""
