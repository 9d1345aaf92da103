"""Reference SQL (DuckDB dialect) for staging and loading a source batch.

The run time of the batch is 2024-07-01 03:00:00.  Natural keys compare with
plain ``=`` (a NULL part never matches); fact business columns compare with
``IS NOT DISTINCT FROM``.  New ids are the greatest id plus the rank of the
natural key, NULLs first.
"""

RUN_TS = "TIMESTAMP '2024-07-01 03:00:00'"

ORDER_COLS = """customer_id, order_created_date, order_completion_date, order_status, craftsman_name,
craftsman_address, craftsman_birthday, craftsman_email, product_name, product_description, product_type,
product_price"""

FACT_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date", "order_completion_date",
            "order_status"]

# entity: (dimension, id, natural key, attributes, source extract)
DIMENSIONS = {
    "customer": ("d_customer", "customer_id", ["customer_name", "customer_email"],
                 ["customer_address", "customer_birthday"], "src_customers"),
    "craftsman": ("d_craftsman", "craftsman_id", ["craftsman_name", "craftsman_email"],
                  ["craftsman_address", "craftsman_birthday"], "src_craft_orders"),
    "product": ("d_product", "product_id", ["product_name", "product_description", "product_price"],
                ["product_type"], "src_craft_orders"),
}


def _eq(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in cols)


def staged_ctes(entity: str) -> str:
    """CTEs ``<entity>_staged``, ``<entity>_ok`` (clean keys) and ``<entity>_conflict`` keys."""
    _, _, key, attrs, src = DIMENSIONS[entity]
    cols = ", ".join(key[:1] + attrs + key[1:]) if entity != "product" else ", ".join(
        ["product_name", "product_description", "product_type", "product_price"])
    k = ", ".join(key)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return f"""
{entity}_staged AS (SELECT DISTINCT {cols} FROM {src}),
{entity}_variants AS (SELECT {k}, COUNT(*) AS n FROM {entity}_staged GROUP BY {k}),
{entity}_ok AS (SELECT s.* FROM {entity}_staged s JOIN {entity}_variants v ON {_eq('s', 'v', key)}
                WHERE v.n = 1),
{entity}_conflict AS (SELECT {k}, n FROM {entity}_variants WHERE {not_null} AND n > 1)"""


def merged_cte(entity: str) -> str:
    """CTE ``<entity>_merged``: the dimension after the merge (needs :func:`staged_ctes`)."""
    table, id_col, key, attrs, _ = DIMENSIONS[entity]
    upd_cols = []
    for c in [id_col] + [c for c in _dim_cols(entity)] + ["load_dttm"]:
        if c in attrs:
            upd_cols.append(f"CASE WHEN o.{key[0]} IS NULL THEN d.{c} ELSE o.{c} END AS {c}")
        elif c == "load_dttm":
            upd_cols.append(f"CASE WHEN o.{key[0]} IS NULL THEN d.load_dttm ELSE {RUN_TS} END AS load_dttm")
        else:
            upd_cols.append(f"d.{c}")
    order = ", ".join(f"o.{c}" for c in key)
    ins_cols = ", ".join(f"o.{c}" for c in _dim_cols(entity))
    return f"""
{entity}_merged AS (
  SELECT {", ".join(upd_cols)}
  FROM {table} d LEFT JOIN {entity}_ok o ON {_eq('d', 'o', key)}
  UNION ALL
  SELECT (SELECT COALESCE(MAX({id_col}), 0) FROM {table}) + row_number() OVER (ORDER BY {order}) AS {id_col},
         {ins_cols}, {RUN_TS} AS load_dttm
  FROM {entity}_ok o WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE {_eq('d', 'o', key)})
)"""


def _dim_cols(entity: str) -> list[str]:
    return {
        "customer": ["customer_name", "customer_address", "customer_birthday", "customer_email"],
        "craftsman": ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"],
        "product": ["product_name", "product_description", "product_type", "product_price"],
    }[entity]


def upsert_sql(entity: str) -> str:
    return "WITH " + staged_ctes(entity) + "," + merged_cte(entity) + f"\nSELECT * FROM {entity}_merged"


UPSERT_CUSTOMERS_SQL = upsert_sql("customer")
UPSERT_CRAFTSMEN_SQL = upsert_sql("craftsman")
UPSERT_PRODUCTS_SQL = upsert_sql("product")

ASSIGN_SURROGATE_KEYS_SQL = "WITH " + staged_ctes("customer") + """
SELECT (SELECT COALESCE(MAX(customer_id), 0) FROM d_customer)
       + row_number() OVER (ORDER BY o.customer_name, o.customer_email) AS customer_id,
       o.customer_name, o.customer_email
FROM customer_ok o
WHERE NOT EXISTS (SELECT 1 FROM d_customer d
                  WHERE d.customer_name = o.customer_name AND d.customer_email = o.customer_email)"""

STAGE_DISTINCT_ORDERS_SQL = f"SELECT {ORDER_COLS}, COUNT(*) AS n_copies FROM src_craft_orders GROUP BY {ORDER_COLS}"

STAGE_DISTINCT_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, COUNT(*) AS n_copies
FROM src_customers GROUP BY customer_id, customer_name, customer_address, customer_birthday, customer_email"""


def _extract(cols: str, src: str) -> str:
    return f"SELECT {cols}, COUNT(*) AS n_rows FROM {src} GROUP BY {cols}"


EXTRACT_CUSTOMERS_SQL = _extract("customer_name, customer_address, customer_birthday, customer_email", "src_customers")
EXTRACT_CRAFTSMEN_SQL = _extract("craftsman_name, craftsman_address, craftsman_birthday, craftsman_email",
                                 "src_craft_orders")
EXTRACT_PRODUCTS_SQL = _extract("product_name, product_description, product_type, product_price", "src_craft_orders")

CONFLICTING_NATURAL_KEYS_SQL = "WITH " + ",".join(staged_ctes(e) for e in DIMENSIONS) + """
SELECT 'customer' AS entity, customer_name AS key_name, customer_email AS key_detail,
       CAST(NULL AS DECIMAL(15,2)) AS key_price, n AS n_variants FROM customer_conflict
UNION ALL SELECT 'craftsman', craftsman_name, craftsman_email, CAST(NULL AS DECIMAL(15,2)), n FROM craftsman_conflict
UNION ALL SELECT 'product', product_name, product_description, product_price, n FROM product_conflict"""

JOIN_SOURCE_CUSTOMERS_SQL = f"""
WITH o AS (SELECT DISTINCT {ORDER_COLS} FROM src_craft_orders),
c AS (SELECT DISTINCT customer_id, customer_name, customer_address, customer_birthday, customer_email FROM src_customers)
SELECT o.*, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
FROM o JOIN c ON o.customer_id = c.customer_id"""

# Per distinct source order row: one flag per rejection reason.
ORDER_FLAGS_CTES = ",".join(staged_ctes(e) for e in DIMENSIONS) + f""",
src_rows AS (SELECT DISTINCT customer_id, customer_name, customer_email FROM src_customers),
src_people AS (
  SELECT r.customer_id,
         COUNT(*) FILTER (WHERE r.customer_name IS NOT NULL AND r.customer_email IS NOT NULL AND x.customer_name IS NULL) AS n_people,
         bool_and(r.customer_name IS NULL OR r.customer_email IS NULL OR x.customer_name IS NOT NULL) AS all_rejected,
         MIN(r.customer_name) FILTER (WHERE r.customer_email IS NOT NULL AND x.customer_name IS NULL) AS customer_name,
         MIN(r.customer_email) FILTER (WHERE r.customer_name IS NOT NULL AND x.customer_name IS NULL) AS customer_email
  FROM src_rows r LEFT JOIN customer_conflict x
    ON r.customer_name = x.customer_name AND r.customer_email = x.customer_email
  GROUP BY r.customer_id
),
order_rows AS (SELECT DISTINCT {ORDER_COLS} FROM src_craft_orders),
order_flags AS (
  SELECT o.*,
         p.customer_id IS NULL AS unknown_customer,
         COALESCE(p.all_rejected, FALSE) AS customer_rejected,
         COALESCE(p.n_people > 1, FALSE) AS ambiguous_customer,
         (o.craftsman_name IS NULL OR o.craftsman_email IS NULL OR o.product_name IS NULL
          OR o.product_description IS NULL OR o.product_price IS NULL) AS null_key,
         EXISTS (SELECT 1 FROM craftsman_conflict k WHERE k.craftsman_name = o.craftsman_name
                 AND k.craftsman_email = o.craftsman_email) AS craftsman_conflict,
         EXISTS (SELECT 1 FROM product_conflict k WHERE k.product_name = o.product_name
                 AND k.product_description = o.product_description
                 AND k.product_price = o.product_price) AS product_conflict,
         p.customer_name AS person_name, p.customer_email AS person_email
  FROM order_rows o LEFT JOIN src_people p ON o.customer_id = p.customer_id
)"""

REJECTED_SOURCE_ROWS_SQL = "WITH " + ORDER_FLAGS_CTES + """,
cust_rows AS (SELECT DISTINCT * FROM src_customers),
cust_flags AS (
  SELECT (c.customer_name IS NULL OR c.customer_email IS NULL) AS null_key,
         EXISTS (SELECT 1 FROM customer_conflict x WHERE x.customer_name = c.customer_name
                 AND x.customer_email = c.customer_email) AS conflict
  FROM cust_rows c
),
reasons AS (
  SELECT 'customers' AS source, 'null_key' AS reason FROM cust_flags WHERE null_key
  UNION ALL SELECT 'customers', 'conflict' FROM cust_flags WHERE conflict
  UNION ALL SELECT 'orders', 'unknown_customer' FROM order_flags WHERE unknown_customer
  UNION ALL SELECT 'orders', 'customer_rejected' FROM order_flags WHERE customer_rejected
  UNION ALL SELECT 'orders', 'ambiguous_customer' FROM order_flags WHERE ambiguous_customer
  UNION ALL SELECT 'orders', 'null_key' FROM order_flags WHERE null_key
  UNION ALL SELECT 'orders', 'craftsman_conflict' FROM order_flags WHERE craftsman_conflict
  UNION ALL SELECT 'orders', 'product_conflict' FROM order_flags WHERE product_conflict
)
SELECT source, reason, COUNT(*) AS n_rows FROM reasons GROUP BY source, reason"""

# Accepted orders resolved against the merged dimensions, distinct on the six columns.
STAGED_FACTS_CTES = ORDER_FLAGS_CTES + "," + ",".join(merged_cte(e) for e in DIMENSIONS) + """,
staged AS (
  SELECT DISTINCT p.product_id, k.craftsman_id, c.customer_id, o.order_created_date, o.order_completion_date,
         o.order_status
  FROM order_flags o
  JOIN (SELECT customer_name, customer_email, MIN(customer_id) AS customer_id FROM customer_merged
        GROUP BY customer_name, customer_email) c
    ON o.person_name = c.customer_name AND o.person_email = c.customer_email
  JOIN (SELECT craftsman_name, craftsman_email, MIN(craftsman_id) AS craftsman_id FROM craftsman_merged
        GROUP BY craftsman_name, craftsman_email) k
    ON o.craftsman_name = k.craftsman_name AND o.craftsman_email = k.craftsman_email
  JOIN (SELECT product_name, product_description, product_price, MIN(product_id) AS product_id FROM product_merged
        GROUP BY product_name, product_description, product_price) p
    ON o.product_name = p.product_name AND o.product_description = p.product_description
   AND o.product_price = p.product_price
  WHERE NOT (o.unknown_customer OR o.customer_rejected OR o.ambiguous_customer OR o.null_key
             OR o.craftsman_conflict OR o.product_conflict)
)"""

# The same without the rule that a source customer id must name one person: the smallest customer id counts.
BUILD_ORDER_FACTS_SQL = "WITH " + STAGED_FACTS_CTES.replace(" OR o.ambiguous_customer", "").replace(
    """(SELECT customer_name, customer_email, MIN(customer_id) AS customer_id FROM customer_merged
        GROUP BY customer_name, customer_email) c
    ON o.person_name = c.customer_name AND o.person_email = c.customer_email""",
    """(SELECT r.customer_id AS src_id, MIN(m.customer_id) AS customer_id
        FROM src_rows r JOIN customer_ok k USING (customer_name, customer_email)
        JOIN customer_merged m USING (customer_name, customer_email) GROUP BY r.customer_id) c
    ON o.customer_id = c.src_id""") + "\nSELECT * FROM staged"

# Facts resolved against the dimensions as they stand, without merging.
RESOLVED_CTES = """
r_cust AS (SELECT customer_name, customer_email, MIN(customer_id) AS id FROM d_customer
           GROUP BY customer_name, customer_email),
r_map AS (SELECT s.customer_id AS src_id, MIN(c.id) AS customer_id
          FROM (SELECT DISTINCT customer_id, customer_name, customer_email FROM src_customers) s
          JOIN r_cust c ON s.customer_name = c.customer_name AND s.customer_email = c.customer_email
          GROUP BY s.customer_id),
r_craft AS (SELECT craftsman_name, craftsman_email, MIN(craftsman_id) AS id FROM d_craftsman
            GROUP BY craftsman_name, craftsman_email),
r_prod AS (SELECT product_name, product_description, product_price, MIN(product_id) AS id FROM d_product
           GROUP BY product_name, product_description, product_price),
resolved AS (
  SELECT p.id AS product_id, k.id AS craftsman_id, m.customer_id, o.order_created_date,
         o.order_completion_date, o.order_status
  FROM src_craft_orders o
  JOIN r_map m ON o.customer_id = m.src_id
  JOIN r_craft k ON o.craftsman_name = k.craftsman_name AND o.craftsman_email = k.craftsman_email
  JOIN r_prod p ON o.product_name = p.product_name AND o.product_description = p.product_description
               AND o.product_price = p.product_price
)"""

RESOLVE_ORDER_KEYS_SQL = "WITH " + RESOLVED_CTES + """
SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status,
       COUNT(*) AS n_rows
FROM resolved
GROUP BY product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status"""


def fact_merge_sql(staged: str) -> str:
    """``f_order`` after merging relation ``staged`` (six columns, distinct) on all six columns."""
    match = " AND ".join(f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in FACT_KEY)
    order = ", ".join(f"s.{c} NULLS FIRST" for c in FACT_KEY)
    return f"""
SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date, f.order_completion_date,
       f.order_status,
       CASE WHEN EXISTS (SELECT 1 FROM {staged} s WHERE {match}) THEN {RUN_TS} ELSE f.load_dttm END AS load_dttm
FROM f_order f
UNION ALL
SELECT (SELECT COALESCE(MAX(order_id), 0) FROM f_order) + row_number() OVER (ORDER BY {order}) AS order_id,
       s.product_id, s.craftsman_id, s.customer_id, s.order_created_date, s.order_completion_date, s.order_status,
       {RUN_TS} AS load_dttm
FROM {staged} s
WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE {match})"""


MERGE_ORDER_FACTS_SQL = "WITH " + RESOLVED_CTES + ", staged_resolved AS (SELECT DISTINCT * FROM resolved)" + \
    fact_merge_sql("staged_resolved")

LOAD_SOURCE_SQL = "WITH " + STAGED_FACTS_CTES + fact_merge_sql("staged")

_FOUR = ["product_id", "craftsman_id", "customer_id", "order_created_date"]



def order_merge_sql(staged: str) -> str:
    """``f_order`` after merging relation ``staged`` on the four columns that identify an order."""
    match = " AND ".join(f"w.{c} IS NOT DISTINCT FROM f.{c}" for c in _FOUR)
    return f""",
winners AS (
  SELECT * FROM {staged}
  QUALIFY row_number() OVER (PARTITION BY {", ".join(_FOUR)}
                             ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) = 1
)
SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date,
       CASE WHEN w.product_id IS NULL THEN f.order_completion_date ELSE w.order_completion_date END AS order_completion_date,
       CASE WHEN w.product_id IS NULL THEN f.order_status ELSE w.order_status END AS order_status,
       CASE WHEN w.product_id IS NULL THEN f.load_dttm ELSE {RUN_TS} END AS load_dttm
FROM f_order f LEFT JOIN winners w ON {match}
UNION ALL
SELECT (SELECT COALESCE(MAX(order_id), 0) FROM f_order) + row_number() OVER (ORDER BY {", ".join(f"w.{c} NULLS FIRST" for c in _FOUR)}) AS order_id,
       w.product_id, w.craftsman_id, w.customer_id, w.order_created_date, w.order_completion_date, w.order_status, {RUN_TS} AS load_dttm
FROM winners w WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE {match})"""


MERGE_ORDER_FACTS_FOUR_KEY_SQL = "WITH " + RESOLVED_CTES + order_merge_sql("resolved")
LOAD_SOURCE_IN_PLACE_SQL = "WITH " + STAGED_FACTS_CTES + order_merge_sql("staged")

NEAR_MATCH_CUSTOMERS_SQL = """
WITH fresh AS (SELECT DISTINCT s.customer_name, s.customer_email FROM src_customers s
               WHERE s.customer_name IS NOT NULL AND s.customer_email IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = s.customer_name AND d.customer_email = s.customer_email))
SELECT s.customer_name, s.customer_email, d.customer_id
FROM fresh s JOIN d_customer d
  ON trim(s.customer_name, ' ') = trim(d.customer_name, ' ')
 AND translate(trim(s.customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(d.customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def _overwritten(entity: str) -> str:
    table, id_col, key, attrs, _ = DIMENSIONS[entity]
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, d.{id_col} AS row_id, '{c}' AS column_name, CAST(d.{c} AS VARCHAR) AS old_value,
       CAST(o.{c} AS VARCHAR) AS new_value, {RUN_TS} AS changed_at
FROM {table} d JOIN {entity}_ok o ON {_eq('d', 'o', key)} WHERE d.{c} IS DISTINCT FROM o.{c}""" for c in attrs)


OVERWRITTEN_VALUES_SQL = "WITH " + ",".join(staged_ctes(e) for e in DIMENSIONS) + " UNION ALL ".join(_overwritten(e) for e in DIMENSIONS)


def _preview_dimension(entity: str) -> str:
    table, _, key, attrs, _ = DIMENSIONS[entity]
    same = " AND ".join(f"d.{c} IS NOT DISTINCT FROM o.{c}" for c in attrs)
    k = ", ".join(f"o.{c}" for c in key)
    return f"""
SELECT '{entity}' AS entity,
       CASE WHEN COUNT(d.{key[0]}) = 0 THEN 'insert' WHEN bool_and({same}) THEN 'restamp' ELSE 'update' END AS action
FROM {entity}_ok o LEFT JOIN {table} d ON {_eq('d', 'o', key)}
GROUP BY {k}
UNION ALL
SELECT '{entity}', 'reject' FROM {entity}_variants WHERE {" OR ".join(f"{c} IS NULL" for c in key)} OR n > 1"""


# What a load would do, per entity and action, without writing.
LOAD_PREVIEW_SQL = "WITH " + STAGED_FACTS_CTES + """,
actions AS (""" + "\nUNION ALL".join(_preview_dimension(e) for e in DIMENSIONS) + """
  UNION ALL
  SELECT 'fact', CASE WHEN EXISTS (SELECT 1 FROM f_order f WHERE """ + " AND ".join(
    f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in FACT_KEY) + """) THEN 'restamp' ELSE 'insert' END
  FROM staged s
  UNION ALL
  SELECT 'fact', 'reject' FROM order_flags
  WHERE unknown_customer OR customer_rejected OR ambiguous_customer OR null_key OR craftsman_conflict
     OR product_conflict
)
SELECT entity, action, COUNT(*) AS n FROM actions GROUP BY entity, action"""

# Loading the same batch again one day later: the same facts and ids, and every fact the batch
# resolves to carries the second run time.
REPLAY_LOAD_SQL = LOAD_SOURCE_SQL.replace(RUN_TS, "TIMESTAMP '2024-07-02 03:00:00'")
