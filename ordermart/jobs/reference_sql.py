"""Reference SQL (DuckDB dialect) stating what queries return, for testing the Spark jobs.

Each constant is one statement over the shop's tables registered as views
under their names.  They are written independently of the DataFrame code,
sharing only common table expressions for the layers (visible rows, staging,
history, dimensions, facts).  Averages use integer cents because DuckDB
divides decimals as doubles.
"""

from __future__ import annotations

RUNS = """
ok_runs AS (SELECT * FROM load_runs WHERE run_status = 'succeeded'),
run_now AS (SELECT max(started_at) AS r FROM ok_runs),
vis_batches AS (
  SELECT batch_id FROM ok_runs
  WHERE started_at >= coalesce((SELECT max(started_at) FROM ok_runs WHERE load_mode = 'full_refresh'),
                               TIMESTAMPTZ '0001-01-01 00:00:00+00'))"""


def _visible(entity: str) -> str:
    return f"""
vis_{entity} AS (SELECT * FROM raw_{entity}
  WHERE batch_id IS NULL OR batch_id IN (SELECT batch_id FROM vis_batches))"""


def _txt(c: str) -> str:
    return f"nullif(trim({c}), '')"


def _enum(c: str, values: tuple[str, ...]) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"CASE WHEN lower(trim({c})) IN ({vals}) THEN lower(trim({c})) END"


def _dedup(name: str, src: str, key: str, ties: list[str], cols: list[str]) -> str:
    order = ", ".join(["updated_at DESC NULLS LAST", "ingested_at DESC NULLS LAST"]
                      + [f"{t} DESC NULLS LAST" for t in ties])
    return f"""
{name} AS (SELECT {", ".join(cols)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM {src} WHERE {key} IS NOT NULL) WHERE rn = 1)"""


CUSTOMER_COLS = ["customer_id", "customer_name", "email", "phone", "city", "country", "customer_status",
                 "created_at", "updated_at", "ingested_at"]
PRODUCT_COLS = ["product_id", "product_name", "category", "brand", "unit_price", "cost", "product_status",
                "created_at", "updated_at", "ingested_at"]
ORDER_COLS = ["order_id", "customer_id", "order_date", "order_timestamp", "order_status", "payment_method",
              "shipping_city", "shipping_country", "subtotal", "discount_amount", "shipping_fee", "total_amount",
              "created_at", "updated_at", "ingested_at"]
ITEM_COLS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount", "line_amount",
             "calculated_line_amount", "line_amount_diff", "created_at", "updated_at", "ingested_at"]


def _ties(cols: list[str]) -> list[str]:
    return [c for c in cols[1:] if c not in ("updated_at", "ingested_at")]


STG_CUSTOMERS_CTE = _visible("customers") + f""",
cl_customers AS (SELECT {_txt('customer_id')} AS customer_id, {_txt('customer_name')} AS customer_name,
  lower({_txt('email')}) AS email, {_txt('phone')} AS phone, {_txt('city')} AS city, {_txt('country')} AS country,
  {_enum('customer_status', ('active', 'inactive', 'churned'))} AS customer_status,
  created_at, updated_at, ingested_at FROM vis_customers),""" + _dedup(
    "stg_customers", "cl_customers", "customer_id", _ties(CUSTOMER_COLS), CUSTOMER_COLS)

STG_PRODUCTS_CTE = _visible("products") + f""",
cl_products AS (SELECT {_txt('product_id')} AS product_id, {_txt('product_name')} AS product_name,
  {_txt('category')} AS category, {_txt('brand')} AS brand, unit_price, cost,
  {_enum('product_status', ('active', 'inactive', 'discontinued'))} AS product_status,
  created_at, updated_at, ingested_at FROM vis_products),""" + _dedup(
    "stg_products", "cl_products", "product_id", _ties(PRODUCT_COLS), PRODUCT_COLS)

STG_ORDERS_CTE = _visible("orders") + f""",
cl_orders AS (SELECT {_txt('order_id')} AS order_id, {_txt('customer_id')} AS customer_id,
  CAST(timezone('UTC', order_date) AS DATE) AS order_date, order_date AS order_timestamp,
  {_enum('order_status', ('pending', 'paid', 'shipped', 'completed', 'cancelled', 'refunded'))} AS order_status,
  {_enum('payment_method', ('credit_card', 'bank_transfer', 'e_wallet', 'cod'))} AS payment_method,
  {_txt('shipping_city')} AS shipping_city, {_txt('shipping_country')} AS shipping_country,
  subtotal, CAST(coalesce(discount_amount, 0) AS DECIMAL(12,2)) AS discount_amount,
  CAST(coalesce(shipping_fee, 0) AS DECIMAL(12,2)) AS shipping_fee, total_amount,
  created_at, updated_at, ingested_at FROM vis_orders),""" + _dedup(
    "stg_orders", "cl_orders", "order_id", _ties(ORDER_COLS), ORDER_COLS)

STG_ORDER_ITEMS_CTE = _visible("order_items") + f""",
cl_items0 AS (SELECT {_txt('order_item_id')} AS order_item_id, {_txt('order_id')} AS order_id,
  {_txt('product_id')} AS product_id, quantity, unit_price,
  CAST(coalesce(discount_amount, 0) AS DECIMAL(12,2)) AS discount_amount, line_amount,
  created_at, updated_at, ingested_at FROM vis_order_items),
cl_items AS (SELECT *, CAST(round(quantity * unit_price - discount_amount, 2) AS DECIMAL(24,2)) AS calculated_line_amount
  FROM cl_items0),
cl_order_items AS (SELECT *, CAST(line_amount - calculated_line_amount AS DECIMAL(24,2)) AS line_amount_diff
  FROM cl_items),""" + _dedup(
    "stg_order_items", "cl_order_items", "order_item_id", _ties(ITEM_COLS), ITEM_COLS)


def _snapshot(entity: str, key: str, cols: list[str], tracked: list[str]) -> str:
    stg, hist = f"stg_{entity}", f"{entity[:-1]}_history"
    same = " AND ".join(f"h.{c} IS NOT DISTINCT FROM c.{c}" for c in tracked)
    hcols = ", ".join(f"h.{c}" for c in cols + ["scd_id", "valid_from"])
    ccols = ", ".join(f"c.{c}" for c in cols)
    return f"""
{entity}_info AS (SELECT {key}, max(greatest(valid_from, valid_to)) AS hmax,
  count(*) FILTER (WHERE valid_to IS NULL) AS open_n FROM {hist} GROUP BY {key}),
{entity}_cur AS (SELECT s.*, greatest(coalesce(s.updated_at, (SELECT r FROM run_now)), i.hmax) AS b,
  coalesce(i.open_n, 0) AS open_n FROM {stg} s LEFT JOIN {entity}_info i ON s.{key} = i.{key}),
{entity}_o AS (SELECT {hcols}, h.valid_to, c.b, c.{key} IS NOT NULL AS present,
  (c.{key} IS NOT NULL AND NOT ({same})) AS diff
  FROM (SELECT * FROM {hist} WHERE valid_to IS NULL) h LEFT JOIN {entity}_cur c ON h.{key} = c.{key}),
{entity}_anyd AS (SELECT {key}, max(CAST(diff AS INT)) AS any_diff FROM {entity}_o GROUP BY {key}),
snap_{entity} AS (
  SELECT {", ".join(cols)}, scd_id, valid_from, valid_to FROM {hist} WHERE valid_to IS NOT NULL
  UNION ALL
  SELECT {", ".join(cols)}, scd_id, valid_from,
    CASE WHEN NOT present THEN (SELECT r FROM run_now) WHEN diff THEN b ELSE valid_to END FROM {entity}_o
  UNION ALL
  SELECT {ccols}, md5(c.{key} || '|' || CAST(epoch_us(c.b) AS VARCHAR) || '|'
                      || CAST(epoch_us((SELECT r FROM run_now)) AS VARCHAR)),
    c.b, CAST(NULL AS TIMESTAMPTZ)
  FROM {entity}_cur c LEFT JOIN {entity}_anyd a ON c.{key} = a.{key}
  WHERE c.open_n = 0 OR a.any_diff = 1)"""


SNAP_CUSTOMERS_CTE = _snapshot("customers", "customer_id", CUSTOMER_COLS,
                               ["city", "country", "customer_status", "email"])
SNAP_PRODUCTS_CTE = _snapshot("products", "product_id", PRODUCT_COLS,
                              ["category", "brand", "unit_price", "cost", "product_status"])


def _dim(entity: str, key: str, cols: list[str]) -> str:
    stem = key[:-3]
    return f"""
num_{entity} AS (SELECT *, CAST(row_number() OVER (PARTITION BY {key} ORDER BY valid_from ASC NULLS LAST,
  valid_to ASC NULLS LAST, updated_at ASC NULLS LAST, scd_id ASC NULLS LAST) AS BIGINT) AS vn FROM snap_{entity}),
dim_{stem} AS (SELECT scd_id AS {stem}_version_sk, {", ".join(cols)},
  CASE WHEN vn = 1 THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS valid_from,
  coalesce(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
  valid_to IS NULL AS is_current, vn AS {stem}_version_number FROM num_{entity})"""


DIM_CUSTOMER_CTE = _dim("customers", "customer_id", CUSTOMER_COLS)
DIM_PRODUCT_CTE = _dim("products", "product_id", PRODUCT_COLS)

MIDNIGHT = "timezone('UTC', CAST({d} AS TIMESTAMP))"

FCT_ORDERS_CTE = f"""
fo_match AS (SELECT o.order_id, d.customer_version_sk, row_number() OVER (PARTITION BY o.order_id
    ORDER BY d.customer_version_number DESC) AS rn
  FROM stg_orders o JOIN dim_customer d ON o.customer_id = d.customer_id
   AND d.valid_from <= {MIDNIGHT.format(d='o.order_date')} AND {MIDNIGHT.format(d='o.order_date')} < d.valid_to),
fct_orders AS (SELECT o.order_id, o.customer_id, m.customer_version_sk, o.order_date, o.order_status,
  o.payment_method, o.shipping_city, o.shipping_country, o.subtotal, o.discount_amount, o.shipping_fee,
  o.total_amount, o.created_at AS order_created_at, o.updated_at AS order_updated_at, o.ingested_at
  FROM stg_orders o LEFT JOIN (SELECT * FROM fo_match WHERE rn = 1) m ON o.order_id = m.order_id)"""

FCT_ORDER_ITEMS_CTE = f"""
fi_lines AS (SELECT i.*, f.customer_id AS h_customer_id, f.customer_version_sk, f.order_date, f.order_status,
  f.payment_method, f.shipping_city, f.shipping_country
  FROM stg_order_items i LEFT JOIN fct_orders f ON i.order_id = f.order_id),
fi_match AS (SELECT l.order_item_id, d.product_version_sk, d.unit_price AS p_price, d.cost AS p_cost,
  row_number() OVER (PARTITION BY l.order_item_id ORDER BY d.product_version_number DESC) AS rn
  FROM fi_lines l JOIN dim_product d ON l.product_id = d.product_id
   AND d.valid_from <= {MIDNIGHT.format(d='l.order_date')} AND {MIDNIGHT.format(d='l.order_date')} < d.valid_to),
fct_order_items AS (SELECT l.order_item_id, l.order_id, l.h_customer_id AS customer_id, l.customer_version_sk,
  l.product_id, m.product_version_sk, l.order_date, l.order_status, l.payment_method, l.shipping_city,
  l.shipping_country, l.quantity, l.unit_price AS sold_unit_price, l.discount_amount AS item_discount_amount,
  l.line_amount, m.p_price AS product_unit_price_at_order, m.p_cost AS product_cost_at_order,
  CAST(l.quantity * m.p_cost AS DECIMAL(12,2)) AS estimated_cost_amount,
  CAST(l.line_amount - CAST(l.quantity * m.p_cost AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS estimated_gross_margin_amount,
  l.created_at AS order_item_created_at, l.updated_at AS order_item_updated_at, l.ingested_at
  FROM fi_lines l LEFT JOIN (SELECT * FROM fi_match WHERE rn = 1) m ON l.order_item_id = m.order_item_id)"""

RECOGNISED = "order_status IN ('paid', 'shipped', 'completed')"


def _avg_cents(total: str, n: str, dtype: str) -> str:
    """total / n rounded half away from zero to cents, in integer arithmetic."""
    cents = f"CAST(round({total} * 100) AS HUGEINT)"
    return (f"CAST(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes)


CORE_CUSTOMERS = (RUNS, STG_CUSTOMERS_CTE, SNAP_CUSTOMERS_CTE, DIM_CUSTOMER_CTE)
CORE_ORDERS = CORE_CUSTOMERS + (STG_ORDERS_CTE, FCT_ORDERS_CTE)
CORE_ITEMS = CORE_ORDERS + (STG_PRODUCTS_CTE, SNAP_PRODUCTS_CTE, DIM_PRODUCT_CTE, STG_ORDER_ITEMS_CTE,
                            FCT_ORDER_ITEMS_CTE)

DAILY_REVENUE_CTE = f"""
daily AS (SELECT order_date, count(DISTINCT order_id) AS n, count(DISTINCT customer_id) AS c,
  sum(subtotal) AS g, sum(total_amount) AS t FROM fct_orders WHERE {RECOGNISED} GROUP BY order_date),
mart_daily_revenue AS (SELECT order_date, CAST(n AS BIGINT) AS order_count, CAST(c AS BIGINT) AS customer_count,
  CAST(g AS DECIMAL(12,2)) AS gross_revenue, CAST(t AS DECIMAL(12,2)) AS net_revenue,
  CAST({_avg_cents('t', 'n', 'DECIMAL(12,2)')} AS DECIMAL(12,2)) AS avg_order_value FROM daily)"""

RETENTION_CTE = f"""
mart_customer_retention AS (SELECT customer_id, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_revenue, count(DISTINCT order_id) >= 2 AS is_repeat_customer
  FROM fct_orders WHERE {RECOGNISED} GROUP BY customer_id)"""

CHURN_CTE = """
mart_customer_churn AS (SELECT customer_id, last_order_date,
  CAST(date_diff('day', last_order_date, (SELECT max(last_order_date) FROM mart_customer_retention)) AS INT)
    AS days_since_last_order,
  coalesce(date_diff('day', last_order_date, (SELECT max(last_order_date) FROM mart_customer_retention)) > 30, false)
    AS churn_flag_30d,
  coalesce(date_diff('day', last_order_date, (SELECT max(last_order_date) FROM mart_customer_retention)) > 60, false)
    AS churn_flag_60d,
  coalesce(date_diff('day', last_order_date, (SELECT max(last_order_date) FROM mart_customer_retention)) > 90, false)
    AS churn_flag_90d,
  total_orders AS lifetime_orders, total_revenue AS lifetime_revenue FROM mart_customer_retention)"""

PRODUCT_ATTRS_CTE = """
product_attrs AS (SELECT DISTINCT ON (product_version_sk) product_version_sk, product_name, category
  FROM dim_product WHERE product_version_sk IS NOT NULL
  ORDER BY product_version_sk, product_name DESC NULLS LAST, category DESC NULLS LAST)"""

CUSTOMER_ATTRS_CTE = """
customer_attrs AS (SELECT DISTINCT ON (customer_version_sk) customer_version_sk, city, country
  FROM dim_customer WHERE customer_version_sk IS NOT NULL
  ORDER BY customer_version_sk, city DESC NULLS LAST, country DESC NULLS LAST)"""

TOP_PRODUCTS_CTE = PRODUCT_ATTRS_CTE + ",\n" + f"""
mart_top_products AS (SELECT f.product_id, coalesce(d.product_name, 'unknown') AS product_name,
  coalesce(d.category, 'unknown') AS category, CAST(sum(f.quantity) AS INT) AS units_sold,
  CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count, CAST(sum(f.line_amount) AS DECIMAL(12,2)) AS revenue
  FROM fct_order_items f LEFT JOIN product_attrs d ON f.product_version_sk = d.product_version_sk
  WHERE f.{RECOGNISED} GROUP BY 1, 2, 3)"""


def _select(cols: list[str], src: str) -> str:
    return f"\nSELECT {', '.join(cols)} FROM {src}"


COMMITTED_RAW_ORDERS_SQL = _with(RUNS, _visible("orders")) + "\nSELECT * FROM vis_orders"
STG_CUSTOMERS_SQL = _with(RUNS, STG_CUSTOMERS_CTE) + "\nSELECT * FROM stg_customers"
STG_PRODUCTS_SQL = _with(RUNS, STG_PRODUCTS_CTE) + "\nSELECT * FROM stg_products"
STG_ORDERS_SQL = _with(RUNS, STG_ORDERS_CTE) + "\nSELECT * FROM stg_orders"
STG_ORDER_ITEMS_SQL = _with(RUNS, STG_ORDER_ITEMS_CTE) + "\nSELECT * FROM stg_order_items"
SNAPSHOT_CUSTOMERS_SQL = _with(RUNS, STG_CUSTOMERS_CTE, SNAP_CUSTOMERS_CTE) + "\nSELECT * FROM snap_customers"
SNAPSHOT_PRODUCTS_SQL = _with(RUNS, STG_PRODUCTS_CTE, SNAP_PRODUCTS_CTE) + "\nSELECT * FROM snap_products"
DIM_CUSTOMER_SQL = _with(*CORE_CUSTOMERS) + "\nSELECT * FROM dim_customer"
DIM_PRODUCT_SQL = _with(RUNS, STG_PRODUCTS_CTE, SNAP_PRODUCTS_CTE, DIM_PRODUCT_CTE) + "\nSELECT * FROM dim_product"
FCT_ORDERS_SQL = _with(*CORE_ORDERS) + "\nSELECT * FROM fct_orders"
FCT_ORDER_ITEMS_SQL = _with(*CORE_ITEMS) + "\nSELECT * FROM fct_order_items"
MART_DAILY_REVENUE_SQL = _with(*CORE_ORDERS, DAILY_REVENUE_CTE) + "\nSELECT * FROM mart_daily_revenue"
MART_CUSTOMER_RETENTION_SQL = _with(*CORE_ORDERS, RETENTION_CTE) + "\nSELECT * FROM mart_customer_retention"
MART_CUSTOMER_CHURN_SQL = _with(*CORE_ORDERS, RETENTION_CTE, CHURN_CTE) + "\nSELECT * FROM mart_customer_churn"
MART_TOP_PRODUCTS_SQL = _with(*CORE_ITEMS, TOP_PRODUCTS_CTE) + "\nSELECT * FROM mart_top_products"

MONTHLY_REVENUE_SQL = _with(*CORE_ORDERS, f"""
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS n,
  count(DISTINCT customer_id) AS c, sum(subtotal) AS g, sum(total_amount) AS t
  FROM fct_orders WHERE {RECOGNISED} AND order_date IS NOT NULL GROUP BY 1)""") + f"""
SELECT month, CAST(n AS BIGINT) AS order_count, CAST(c AS BIGINT) AS customer_count,
  CAST(g AS DECIMAL(22,2)) AS gross_revenue, CAST(t AS DECIMAL(22,2)) AS net_revenue,
  CAST({_avg_cents('t', 'n', 'DECIMAL(22,2)')} AS DECIMAL(22,2)) AS avg_order_value FROM m"""

TOP_PRODUCTS_SQL = _with(*CORE_ITEMS, TOP_PRODUCTS_CTE, """
p AS (SELECT product_id, CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
  FROM mart_top_products GROUP BY product_id)""") + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INT) AS rank,
  product_id, units_sold, revenue FROM p ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10"""

TOP_CATEGORIES_SQL = _with(*CORE_ITEMS, TOP_PRODUCTS_CTE, """
p AS (SELECT category, CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
  FROM mart_top_products GROUP BY category)""") + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS INT) AS rank,
  category, units_sold, revenue FROM p ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST LIMIT 10"""

NEW_VS_RETURNING_SQL = _with(*CORE_ORDERS, RETENTION_CTE, f"""
b AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fct_orders
  WHERE {RECOGNISED} AND customer_id IS NOT NULL AND order_date IS NOT NULL)""") + """
SELECT b.month, CAST(count(*) AS BIGINT) AS buyers,
  CAST(count(*) FILTER (WHERE CAST(date_trunc('month', r.first_order_date) AS DATE) = b.month) AS BIGINT) AS new_buyers,
  CAST(count(*) - count(*) FILTER (WHERE CAST(date_trunc('month', r.first_order_date) AS DATE) = b.month) AS BIGINT)
    AS returning_buyers
FROM b LEFT JOIN mart_customer_retention r ON b.customer_id = r.customer_id GROUP BY b.month"""

HIGH_WATER_MARKS_SQL = _with(RUNS, *[_visible(e) for e in ("customers", "products", "orders", "order_items")]) + """
SELECT 'customers' AS dataset, max(updated_at) AS high_water_mark FROM vis_customers
UNION ALL SELECT 'products', max(updated_at) FROM vis_products
UNION ALL SELECT 'orders', max(updated_at) FROM vis_orders
UNION ALL SELECT 'order_items', max(updated_at) FROM vis_order_items"""

PAYLOAD_FIELD_CHANGES_SQL = "WITH " + ", ".join(f"""
p_{d} AS (SELECT ingested_at, json_keys(raw_payload) AS sent FROM raw_{d}
  WHERE CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' ELSE false END),
d_{d} AS (SELECT column_name AS field FROM (DESCRIBE raw_{d})
  WHERE column_name NOT IN ('ingested_at', 'batch_id', 'source_system', 'raw_payload')),
c_{d} AS (SELECT '{d}' AS dataset, field, 'added' AS change, ingested_at
    FROM (SELECT ingested_at, unnest(list_distinct(sent)) AS field FROM p_{d}) WHERE field NOT IN (SELECT field FROM d_{d})
  UNION ALL SELECT '{d}', field, 'missing', ingested_at FROM p_{d}, d_{d} WHERE NOT list_contains(sent, field))"""
    for d in ("customers", "products", "orders", "order_items")) + """
SELECT dataset, field, change, count(*) AS record_count, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (FROM c_customers UNION ALL FROM c_products UNION ALL FROM c_orders UNION ALL FROM c_order_items) GROUP BY ALL"""

LOAD_AUDIT_SQL = """
WITH c AS (
  SELECT batch_id, 'customers' AS dataset, count(*) AS n FROM raw_customers GROUP BY 1
  UNION ALL SELECT batch_id, 'products', count(*) FROM raw_products GROUP BY 1
  UNION ALL SELECT batch_id, 'orders', count(*) FROM raw_orders GROUP BY 1
  UNION ALL SELECT batch_id, 'order_items', count(*) FROM raw_order_items GROUP BY 1)
SELECT batch_id, dataset, CAST(n AS BIGINT) AS row_count,
  CAST(sum(n) OVER (PARTITION BY batch_id) AS BIGINT) AS batch_row_count FROM c"""

STAGING_ROW_COUNTS_SQL = _with(RUNS, STG_CUSTOMERS_CTE, STG_PRODUCTS_CTE, STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE) + """
SELECT 'stg_customers' AS model, CAST(count(*) AS BIGINT) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_products', CAST(count(*) AS BIGINT) FROM stg_products
UNION ALL SELECT 'stg_orders', CAST(count(*) AS BIGINT) FROM stg_orders
UNION ALL SELECT 'stg_order_items', CAST(count(*) AS BIGINT) FROM stg_order_items"""

STATUS_VALUE_COUNTS_SQL = _with(RUNS, STG_CUSTOMERS_CTE, STG_PRODUCTS_CTE, STG_ORDERS_CTE, """
c AS (SELECT 'customers' AS entity, customer_status AS status, count(*) AS n FROM stg_customers GROUP BY 2
  UNION ALL SELECT 'products', product_status, count(*) FROM stg_products GROUP BY 2
  UNION ALL SELECT 'orders', order_status, count(*) FROM stg_orders GROUP BY 2)""") + """
SELECT entity, status, CAST(n AS BIGINT) AS row_count,
  CAST(row_number() OVER (PARTITION BY entity ORDER BY n DESC, status ASC NULLS LAST) AS INT) AS position FROM c"""

DUPLICATE_KEYS_SQL = _with(RUNS, _visible("order_items")) + """
SELECT trim(order_item_id) AS order_item_id, CAST(count(*) AS BIGINT) AS row_count FROM vis_order_items
WHERE order_item_id IS NOT NULL AND trim(order_item_id) <> '' GROUP BY 1 HAVING count(*) > 1"""

LINE_MISMATCH_SAMPLE_SQL = _with(RUNS, STG_ORDER_ITEMS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY order_item_id) AS INT) AS position, order_item_id, quantity, unit_price,
  discount_amount, line_amount, calculated_line_amount, line_amount_diff
FROM stg_order_items WHERE abs(line_amount_diff) > 0.01 ORDER BY order_item_id LIMIT 20"""

FILTER_CHANGED_SINCE_SQL = _with(RUNS, STG_ORDERS_CTE) + """
SELECT * FROM stg_orders WHERE updated_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'"""

FILTER_CUSTOMERS_SQL = _with(RUNS, STG_CUSTOMERS_CTE) + """
SELECT * FROM stg_customers WHERE customer_status = 'churned' AND lower(country) = lower('MARLIIA')"""

FILTER_PRODUCTS_SQL = _with(RUNS, STG_PRODUCTS_CTE) + """
SELECT * FROM stg_products WHERE lower(category) = 'audio' AND product_status = 'active'"""

FILTER_ORDERS_SQL = _with(RUNS, STG_ORDERS_CTE) + """
SELECT * FROM stg_orders WHERE customer_id = 'CUST0000000001' AND order_status = 'completed'"""

FILTER_ORDER_ITEMS_SQL = _with(RUNS, STG_ORDER_ITEMS_CTE) + """
SELECT * FROM stg_order_items WHERE product_id = 'PROD0000000001'"""

LOOKUP_CURRENT_CUSTOMER_SQL = _with(RUNS, STG_CUSTOMERS_CTE) + """
SELECT * FROM stg_customers WHERE customer_id = 'CUST0000000001'"""

PAGE_SLICE_SQL = _with(RUNS, STG_CUSTOMERS_CTE, """
f AS (SELECT * FROM stg_customers WHERE customer_status = 'active'),
p AS (SELECT * FROM f ORDER BY customer_id LIMIT 50 OFFSET 100)""") + f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INT) AS position, {", ".join(CUSTOMER_COLS)},
  (SELECT CAST(count(*) AS BIGINT) FROM f) AS total, 50 AS page_limit, 100 AS page_offset,
  CAST(count(*) OVER () AS INT) AS returned FROM p"""

ORPHAN_ORDER_LINES_SQL = _with(RUNS, STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE) + """
SELECT order_item_id, order_id, product_id, line_amount FROM stg_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)"""

PRODUCT_SALES_SQL = _with(RUNS, STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE) + f"""
SELECT i.product_id, CAST(sum(i.quantity) AS BIGINT) AS units_sold, count(DISTINCT i.order_id) AS order_count,
  CAST(sum(i.line_amount) AS DECIMAL(22,2)) AS revenue
FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id WHERE o.{RECOGNISED} GROUP BY i.product_id"""

HISTORY_VERSION_SUMMARY_SQL = """
WITH s AS (SELECT customer_id, count(*) AS version_count, min(valid_from) AS first_version_from,
  max(valid_from) AS latest_version_from, count(*) FILTER (WHERE valid_to IS NULL) AS current_version_count
  FROM customer_history GROUP BY customer_id HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY version_count DESC, customer_id) AS INT) AS position, customer_id,
  CAST(version_count AS BIGINT) AS version_count, first_version_from, latest_version_from,
  CAST(current_version_count AS BIGINT) AS current_version_count FROM s"""

HISTORY_INTEGRITY_SQL = """
WITH h AS (
  SELECT 'customer_history' AS history, customer_id AS k, valid_from, valid_to FROM customer_history
  UNION ALL SELECT 'product_history', product_id, valid_from, valid_to FROM product_history),
g AS (SELECT history, k, count(*) FILTER (WHERE valid_to IS NULL) AS o, count(*) FILTER (WHERE valid_from IS NULL) AS m
  FROM h GROUP BY 1, 2)
SELECT history, 'multiple_open_versions' AS check_name, k AS key_value, CAST(o AS BIGINT) AS fault_rows FROM g WHERE o > 1
UNION ALL SELECT history, 'missing_valid_from', k, CAST(m AS BIGINT) FROM g WHERE m > 0"""

ORDER_SUBTOTAL_RECONCILIATION_SQL = _with(RUNS, STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, """
l AS (SELECT order_id, sum(line_amount) AS s, count(*) AS n FROM stg_order_items GROUP BY order_id),
j AS (SELECT o.order_id, o.subtotal, CAST(coalesce(l.s, 0) AS DECIMAL(22,2)) AS lines_total,
  CAST(coalesce(l.n, 0) AS BIGINT) AS line_count FROM stg_orders o LEFT JOIN l ON o.order_id = l.order_id)""") + """
SELECT order_id, subtotal, lines_total, line_count, CAST(subtotal - lines_total AS DECIMAL(22,2)) AS difference
FROM j WHERE subtotal IS NULL OR abs(subtotal - lines_total) > 0.01"""

LANDING_LATENCY_SQL = """
WITH r AS (
  SELECT 'customers' AS dataset, batch_id, updated_at, ingested_at FROM raw_customers
  UNION ALL SELECT 'products', batch_id, updated_at, ingested_at FROM raw_products
  UNION ALL SELECT 'orders', batch_id, updated_at, ingested_at FROM raw_orders
  UNION ALL SELECT 'order_items', batch_id, updated_at, ingested_at FROM raw_order_items),
l AS (SELECT *, (epoch_us(ingested_at) - epoch_us(updated_at)) / 3600000000.0 AS lag FROM r WHERE batch_id IS NOT NULL)
SELECT dataset, batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lag > 24) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE updated_at > ingested_at) AS BIGINT) AS future_rows,
  CAST(max(lag) AS DOUBLE) AS max_lag_hours FROM l GROUP BY 1, 2"""

CHECK_STATUS_DOMAINS_SQL = _with(RUNS, *[_visible(e) for e in ("customers", "products", "orders")]) + """
SELECT 'raw_customers_status_valid' AS check_name, CAST(count(*) FILTER (WHERE customer_status IS NULL
  OR customer_status NOT IN ('active', 'inactive', 'churned')) AS BIGINT) AS violation_count FROM vis_customers
UNION ALL SELECT 'raw_products_status_valid', CAST(count(*) FILTER (WHERE product_status IS NULL
  OR product_status NOT IN ('active', 'inactive', 'discontinued')) AS BIGINT) FROM vis_products
UNION ALL SELECT 'raw_orders_status_valid', CAST(count(*) FILTER (WHERE order_status IS NULL
  OR order_status NOT IN ('pending', 'paid', 'shipped', 'completed', 'cancelled', 'refunded')) AS BIGINT) FROM vis_orders"""

CHECK_SURPLUS_ROWS_SQL = _with(RUNS, *[_visible(e) for e in ("customers", "products", "orders", "order_items")]) + """
SELECT 'raw_customers_duplicate_customer_id' AS check_name, CAST(count(*) - count(DISTINCT customer_id) AS BIGINT)
  AS violation_count FROM vis_customers WHERE trim(customer_id) <> ''
UNION ALL SELECT 'raw_products_duplicate_product_id', CAST(count(*) - count(DISTINCT product_id) AS BIGINT)
  FROM vis_products WHERE trim(product_id) <> ''
UNION ALL SELECT 'raw_orders_duplicate_order_id', CAST(count(*) - count(DISTINCT order_id) AS BIGINT)
  FROM vis_orders WHERE trim(order_id) <> ''
UNION ALL SELECT 'raw_order_items_duplicate_order_item_id', CAST(count(*) - count(DISTINCT order_item_id) AS BIGINT)
  FROM vis_order_items WHERE trim(order_item_id) <> ''"""

CHECK_REFERENCES_SQL = _with(RUNS, *[_visible(e) for e in ("customers", "products", "orders", "order_items")]) + """
SELECT 'raw_orders_customer_id_exists_in_customers' AS check_name, CAST(count(*) AS BIGINT) AS violation_count
  FROM vis_orders o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vis_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'raw_order_items_order_id_exists_in_orders', CAST(count(*) AS BIGINT) FROM vis_order_items i
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vis_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'raw_order_items_product_id_exists_in_products', CAST(count(*) AS BIGINT) FROM vis_order_items i
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vis_products p WHERE p.product_id = i.product_id)"""

CHECK_LINE_AMOUNTS_SQL = _with(RUNS, _visible("order_items")) + """
SELECT 'raw_order_items_line_amount_valid' AS check_name, CAST(count(*) FILTER (WHERE quantity IS NULL
  OR unit_price IS NULL OR discount_amount IS NULL OR line_amount IS NULL OR line_amount < 0
  OR abs(line_amount - (quantity * unit_price - discount_amount)) > 0.01) AS BIGINT) AS violation_count
FROM vis_order_items"""

CHECK_ORDER_TOTALS_SQL = _with(RUNS, _visible("orders")) + """
SELECT 'raw_orders_total_amount_valid' AS check_name, CAST(count(*) FILTER (WHERE subtotal IS NULL
  OR discount_amount IS NULL OR shipping_fee IS NULL OR total_amount IS NULL OR subtotal < 0 OR discount_amount < 0
  OR shipping_fee < 0 OR total_amount < 0
  OR abs(total_amount - (subtotal - discount_amount + shipping_fee)) > 0.01) AS BIGINT) AS violation_count
FROM vis_orders"""

CHECK_ORDER_DATES_SQL = _with(RUNS, _visible("orders")) + """
SELECT 'raw_orders_order_date_valid' AS check_name, CAST(count(*) FILTER (WHERE order_date IS NULL
  OR order_date < TIMESTAMPTZ '2020-01-01 00:00:00+00'
  OR order_date > (SELECT r FROM run_now) + INTERVAL 1 DAY) AS BIGINT) AS violation_count FROM vis_orders"""

CHECK_KEYS_PRESENT_SQL = _with(RUNS, *[_visible(e) for e in ("customers", "products", "orders", "order_items")]) + """
SELECT 'raw_customers_customer_id_not_null' AS check_name,
  CAST(count(*) FILTER (WHERE coalesce(trim(customer_id), '') = '') AS BIGINT) AS violation_count FROM vis_customers
UNION ALL SELECT 'raw_products_product_id_not_null',
  CAST(count(*) FILTER (WHERE coalesce(trim(product_id), '') = '') AS BIGINT) FROM vis_products
UNION ALL SELECT 'raw_orders_keys_not_null', CAST(count(*) FILTER (WHERE coalesce(trim(order_id), '') = ''
  OR coalesce(trim(customer_id), '') = '') AS BIGINT) FROM vis_orders
UNION ALL SELECT 'raw_order_items_keys_not_null', CAST(count(*) FILTER (WHERE coalesce(trim(order_item_id), '') = ''
  OR coalesce(trim(order_id), '') = '' OR coalesce(trim(product_id), '') = '') AS BIGINT) FROM vis_order_items"""

CHECK_NON_EMPTY_SQL = _with(RUNS, *[_visible(e) for e in ("customers", "products", "orders", "order_items")]) + """
SELECT check_name, row_count, CAST(CASE WHEN row_count = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count FROM (
  SELECT 'raw_customers_row_count_gt_0' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM vis_customers
  UNION ALL SELECT 'raw_products_row_count_gt_0', CAST(count(*) AS BIGINT) FROM vis_products
  UNION ALL SELECT 'raw_orders_row_count_gt_0', CAST(count(*) AS BIGINT) FROM vis_orders
  UNION ALL SELECT 'raw_order_items_row_count_gt_0', CAST(count(*) AS BIGINT) FROM vis_order_items)"""

CHECK_NUMERIC_BOUNDS_SQL = _with(RUNS, _visible("products"), _visible("order_items")) + """
SELECT 'raw_products_price_and_cost_valid' AS check_name, CAST(count(*) FILTER (WHERE unit_price IS NULL
  OR cost IS NULL OR unit_price < 0 OR cost < 0) AS BIGINT) AS violation_count FROM vis_products
UNION ALL SELECT 'raw_order_items_quantity_positive',
  CAST(count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS BIGINT) FROM vis_order_items
UNION ALL SELECT 'raw_order_items_price_and_discount_valid', CAST(count(*) FILTER (WHERE unit_price IS NULL
  OR discount_amount IS NULL OR unit_price < 0 OR discount_amount < 0) AS BIGINT) FROM vis_order_items"""

CHECK_LINEAGE_PRESENT_SQL = _with(RUNS, *[_visible(e) for e in ("customers", "products", "orders", "order_items")]) + """
SELECT 'raw_technical_metadata_not_null' AS check_name, CAST(count(*) FILTER (WHERE ingested_at IS NULL
  OR batch_id IS NULL OR source_system IS NULL OR raw_payload IS NULL) AS BIGINT) AS violation_count FROM (
  SELECT ingested_at, batch_id, source_system, raw_payload FROM vis_customers
  UNION ALL SELECT ingested_at, batch_id, source_system, raw_payload FROM vis_products
  UNION ALL SELECT ingested_at, batch_id, source_system, raw_payload FROM vis_orders
  UNION ALL SELECT ingested_at, batch_id, source_system, raw_payload FROM vis_order_items)"""

CUSTOMERS_AS_OF_SQL = _with(*CORE_CUSTOMERS) + """
SELECT customer_id, customer_version_number, email, city, country, customer_status FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_version_number DESC) AS rn
  FROM dim_customer WHERE valid_from <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
    AND TIMESTAMPTZ '2025-06-30 00:00:00+00' < valid_to) WHERE rn = 1"""

REVENUE_BY_CITY_AT_ORDER_SQL = _with(*CORE_ORDERS, CUSTOMER_ATTRS_CTE) + f"""
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, coalesce(d.country, 'unknown') AS country,
  coalesce(d.city, 'unknown') AS city, CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
  CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS net_revenue
FROM fct_orders f LEFT JOIN customer_attrs d ON f.customer_version_sk = d.customer_version_sk
WHERE f.{RECOGNISED} AND f.order_date IS NOT NULL GROUP BY 1, 2, 3"""

PAYMENT_METHOD_MIX_SQL = _with(*CORE_ORDERS, f"""
g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, payment_method,
  count(DISTINCT order_id) AS n, sum(total_amount) AS t FROM fct_orders
  WHERE {RECOGNISED} AND order_date IS NOT NULL GROUP BY 1, 2)""") + """
SELECT month, payment_method, CAST(n AS BIGINT) AS order_count, CAST(t AS DECIMAL(22,2)) AS net_revenue,
  CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY month) AS order_share FROM g"""

CATEGORY_MARGIN_BY_MONTH_SQL = _with(*CORE_ITEMS, PRODUCT_ATTRS_CTE, f"""
g AS (SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, coalesce(d.category, 'unknown') AS category,
  CAST(sum(f.line_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.estimated_cost_amount) AS DECIMAL(22,2))
  AS estimated_cost, CAST(sum(f.estimated_gross_margin_amount) AS DECIMAL(22,2)) AS gross_margin
  FROM fct_order_items f LEFT JOIN product_attrs d ON f.product_version_sk = d.product_version_sk
  WHERE f.{RECOGNISED} AND f.order_date IS NOT NULL AND f.product_version_sk IS NOT NULL GROUP BY 1, 2)""") + """
SELECT month, category, revenue, estimated_cost, gross_margin,
  CASE WHEN revenue <> 0 THEN CAST(gross_margin AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_ratio FROM g"""

HARD_DELETED_KEYS_SQL = _with(RUNS, STG_CUSTOMERS_CTE, SNAP_CUSTOMERS_CTE, STG_PRODUCTS_CTE, SNAP_PRODUCTS_CTE) + """
SELECT 'customers' AS entity, customer_id AS key_value, max(valid_to) AS closed_at FROM snap_customers s
WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = s.customer_id)
GROUP BY customer_id HAVING count(*) FILTER (WHERE valid_to IS NULL) = 0
UNION ALL
SELECT 'products', product_id, max(valid_to) FROM snap_products s
WHERE NOT EXISTS (SELECT 1 FROM stg_products c WHERE c.product_id = s.product_id)
GROUP BY product_id HAVING count(*) FILTER (WHERE valid_to IS NULL) = 0"""

CURRENT_VS_STAGING_COUNTS_SQL = _with(RUNS, STG_CUSTOMERS_CTE, SNAP_CUSTOMERS_CTE, STG_PRODUCTS_CTE,
                                      SNAP_PRODUCTS_CTE, """
c AS (SELECT 'customers' AS entity, (SELECT count(*) FROM snap_customers WHERE valid_to IS NULL) AS o,
  (SELECT count(*) FROM stg_customers) AS s
  UNION ALL SELECT 'products', (SELECT count(*) FROM snap_products WHERE valid_to IS NULL),
  (SELECT count(*) FROM stg_products))""") + """
SELECT entity, CAST(o AS BIGINT) AS open_versions, CAST(s AS BIGINT) AS staged_rows, o = s AS agree FROM c"""

_NO_SPACE_AT = "[^@ \\t\\n\\x0B\\f\\r]"
CUSTOMER_RECORD_FAULTS_SQL = _with(RUNS, _visible("customers")) + f"""
SELECT customer_id, batch_id, updated_at, faults FROM (
  SELECT customer_id, batch_id, updated_at, list_filter([
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN customer_name IS NULL THEN 'missing_customer_name' END,
    CASE WHEN email IS NULL THEN 'missing_email' END,
    CASE WHEN city IS NULL THEN 'missing_city' END,
    CASE WHEN country IS NULL THEN 'missing_country' END,
    CASE WHEN customer_status IS NULL THEN 'missing_customer_status' END,
    CASE WHEN created_at IS NULL THEN 'missing_created_at' END,
    CASE WHEN updated_at IS NULL THEN 'missing_updated_at' END,
    CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email,
      '{_NO_SPACE_AT}+@{_NO_SPACE_AT}*\\.{_NO_SPACE_AT}*') THEN 'bad_email' END,
    CASE WHEN length(customer_id) > 50 THEN 'too_long_customer_id' END,
    CASE WHEN length(customer_status) > 30 THEN 'too_long_customer_status' END], lambda x: x IS NOT NULL) AS faults
  FROM vis_customers) WHERE len(faults) > 0"""

def _record_faults_sql(entity: str, fields: list[str], non_negative: tuple[str, ...], positive: tuple[str, ...],
                       lengths: tuple[tuple[str, int], ...]) -> str:
    cases = [f"CASE WHEN {c} IS NULL THEN 'missing_{c}' END" for c in fields]
    cases += [f"CASE WHEN {c} < 0 THEN 'negative_{c}' END" for c in non_negative]
    cases += [f"CASE WHEN {c} <= 0 THEN 'non_positive_{c}' END" for c in positive]
    cases += [f"CASE WHEN length({c}) > {n} THEN 'too_long_{c}' END" for c, n in lengths]
    return _with(RUNS, _visible(entity)) + f"""
SELECT {fields[0]}, batch_id, updated_at, faults FROM (
  SELECT {fields[0]}, batch_id, updated_at, list_filter([{", ".join(cases)}], lambda x: x IS NOT NULL) AS faults
  FROM vis_{entity}) WHERE len(faults) > 0"""


PRODUCT_RECORD_FAULTS_SQL = _record_faults_sql(
    "products", ["product_id", "product_name", "category", "brand", "unit_price", "cost", "product_status",
                 "created_at", "updated_at"], ("unit_price", "cost"), (), (("product_id", 50), ("product_status", 30)))
ORDER_RECORD_FAULTS_SQL = _record_faults_sql(
    "orders", ["order_id", "customer_id", "order_date", "order_status", "payment_method", "shipping_city",
               "shipping_country", "subtotal", "discount_amount", "shipping_fee", "total_amount", "created_at",
               "updated_at"], ("subtotal", "discount_amount", "shipping_fee", "total_amount"), (),
    (("order_id", 50), ("customer_id", 50), ("order_status", 30), ("payment_method", 50)))
ORDER_ITEM_RECORD_FAULTS_SQL = _record_faults_sql(
    "order_items", ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
                    "line_amount", "created_at", "updated_at"], ("unit_price", "discount_amount", "line_amount"),
    ("quantity",), (("order_item_id", 80), ("order_id", 50), ("product_id", 50)))

PRODUCT_PRICE_CHANGES_SQL = _with(RUNS, STG_PRODUCTS_CTE, SNAP_PRODUCTS_CTE, DIM_PRODUCT_CTE) + """
SELECT c.product_id, c.product_version_number, c.valid_from AS changed_at, p.unit_price AS old_price,
  c.unit_price AS new_price,
  CASE WHEN p.unit_price <> 0 THEN CAST((c.unit_price - p.unit_price) / p.unit_price AS DOUBLE) END AS change_ratio
FROM dim_product c JOIN dim_product p
  ON c.product_id = p.product_id AND p.product_version_number = c.product_version_number - 1
WHERE c.unit_price IS DISTINCT FROM p.unit_price"""

CUSTOMER_STATUS_TRANSITIONS_SQL = _with(*CORE_CUSTOMERS) + """
SELECT CAST(date_trunc('month', timezone('UTC', c.valid_from)) AS DATE) AS month, p.customer_status AS from_status,
  c.customer_status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM dim_customer c JOIN dim_customer p
  ON c.customer_id = p.customer_id AND p.customer_version_number = c.customer_version_number - 1
WHERE c.customer_status IS DISTINCT FROM p.customer_status GROUP BY 1, 2, 3"""

KEY_HISTORY_SQL = _with(RUNS, STG_CUSTOMERS_CTE, SNAP_CUSTOMERS_CTE) + f"""
SELECT CAST(row_number() OVER (ORDER BY valid_from ASC NULLS LAST, valid_to ASC NULLS LAST,
  updated_at ASC NULLS LAST, scd_id ASC NULLS LAST) AS INT) AS position, {", ".join(CUSTOMER_COLS)},
  valid_from, valid_to
FROM snap_customers WHERE customer_id = 'CUST0000000001'"""

ORDER_FULFILMENT_TIMES_SQL = _with(RUNS, STG_ORDERS_CTE, """
done AS (SELECT order_id, min(updated_at) AS completed_at FROM cl_orders
  WHERE order_status = 'completed' AND order_id IS NOT NULL GROUP BY order_id),
h AS (SELECT o.order_date, (epoch_us(d.completed_at) - epoch_us(o.order_timestamp)) / 3600000000.0 AS hours
  FROM stg_orders o JOIN done d ON o.order_id = d.order_id
  WHERE o.order_status = 'completed' AND o.order_timestamp IS NOT NULL AND d.completed_at IS NOT NULL)""") + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS completed_orders,
  CAST(avg(hours) AS DOUBLE) AS avg_hours_to_complete, CAST(max(hours) AS DOUBLE) AS max_hours_to_complete
FROM h GROUP BY 1"""

CUSTOMER_COHORT_REVENUE_SQL = _with(*CORE_ORDERS, RETENTION_CTE, f"""
c AS (SELECT f.customer_id, f.order_id, f.total_amount,
  CAST(date_trunc('month', r.first_order_date) AS DATE) AS cohort_month,
  CAST(date_trunc('month', f.order_date) AS DATE) AS order_month
  FROM fct_orders f JOIN mart_customer_retention r ON f.customer_id = r.customer_id
  WHERE f.{RECOGNISED} AND f.customer_id IS NOT NULL AND f.order_date IS NOT NULL)""") + """
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INT) AS months_since_first,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers, CAST(count(order_id) AS BIGINT) AS orders,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue
FROM c GROUP BY 1, 2"""

ORDER_STATUS_TRANSITIONS_SQL = _with(RUNS, STG_ORDERS_CTE, """
m AS (SELECT order_id, order_status,
  lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at ASC NULLS LAST, ingested_at ASC NULLS LAST,
    order_status ASC NULLS LAST) AS prev,
  row_number() OVER (PARTITION BY order_id ORDER BY updated_at ASC NULLS LAST, ingested_at ASC NULLS LAST,
    order_status ASC NULLS LAST) AS i
  FROM cl_orders WHERE order_id IS NOT NULL)""") + """
SELECT prev AS from_status, order_status AS to_status, CAST(count(*) AS BIGINT) AS transitions,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM m WHERE i > 1 AND order_status IS DISTINCT FROM prev GROUP BY 1, 2"""

RAW_CUSTOMER_COLS = ["customer_id", "customer_name", "email", "phone", "city", "country", "customer_status",
                     "created_at", "updated_at", "ingested_at", "batch_id", "source_system", "raw_payload"]
RAW_PRODUCT_COLS = ["product_id", "product_name", "category", "brand", "unit_price", "cost", "product_status",
                    "created_at", "updated_at", "ingested_at", "batch_id", "source_system", "raw_payload"]

NEWEST_CUSTOMERS_CTE = f"""
c_tagged AS (SELECT v.*, {_txt('v.customer_id')} AS k, {_txt('v.customer_name')} AS c_name,
  lower({_txt('v.email')}) AS c_email, {_txt('v.phone')} AS c_phone, {_txt('v.city')} AS c_city,
  {_txt('v.country')} AS c_country, {_enum('v.customer_status', ('active', 'inactive', 'churned'))} AS c_status
  FROM vis_customers v),
c_newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC NULLS LAST,
  ingested_at DESC NULLS LAST, c_name DESC NULLS LAST, c_email DESC NULLS LAST, c_phone DESC NULLS LAST,
  c_city DESC NULLS LAST, c_country DESC NULLS LAST, c_status DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM c_tagged WHERE k IS NOT NULL) WHERE rn = 1)"""

NEWEST_PRODUCTS_CTE = f"""
p_tagged AS (SELECT v.*, {_txt('v.product_id')} AS k, {_txt('v.product_name')} AS c_name,
  {_txt('v.category')} AS c_category, {_txt('v.brand')} AS c_brand,
  {_enum('v.product_status', ('active', 'inactive', 'discontinued'))} AS c_status FROM vis_products v),
p_newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC NULLS LAST,
  ingested_at DESC NULLS LAST, c_name DESC NULLS LAST, c_category DESC NULLS LAST, c_brand DESC NULLS LAST,
  unit_price DESC NULLS LAST, cost DESC NULLS LAST, c_status DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM p_tagged WHERE k IS NOT NULL) WHERE rn = 1)"""

NEWEST_RAW_ROW_SQL = _with(RUNS, _visible("products"), NEWEST_PRODUCTS_CTE) + f"""
SELECT {", ".join(RAW_PRODUCT_COLS)} FROM p_newest WHERE k = 'PROD0000000001'"""

AMEND_PRODUCT_PRICE_SQL = _with(RUNS, _visible("products"), NEWEST_PRODUCTS_CTE) + """
SELECT product_id, product_name, category, brand, CAST(unit_price + 10 AS DECIMAL(12,2)) AS unit_price,
  CAST(cost + 3 AS DECIMAL(12,2)) AS cost, 'inactive' AS product_status, created_at,
  updated_at + INTERVAL 1 DAY AS updated_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingested_at,
  'manual_amend_20260101_000000' AS batch_id, source_system, raw_payload
FROM p_newest WHERE k = 'PROD0000000001'"""

AMEND_CHURNED_CUSTOMERS_SQL = _with(RUNS, STG_CUSTOMERS_CTE, NEWEST_CUSTOMERS_CTE) + """
SELECT customer_id, customer_name, email, phone, city, country, 'active' AS customer_status, created_at,
  updated_at + INTERVAL 1 DAY AS updated_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingested_at,
  'manual_amend_20260101_000000' AS batch_id, source_system, raw_payload
FROM c_newest WHERE k IN (SELECT customer_id FROM stg_customers WHERE customer_status = 'churned')"""

ORACLES = {
    "committed_raw_orders": COMMITTED_RAW_ORDERS_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "snapshot_customers": SNAPSHOT_CUSTOMERS_SQL,
    "snapshot_products": SNAPSHOT_PRODUCTS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "fct_orders": FCT_ORDERS_SQL,
    "fct_order_items": FCT_ORDER_ITEMS_SQL,
    "mart_daily_revenue": MART_DAILY_REVENUE_SQL,
    "mart_top_products": MART_TOP_PRODUCTS_SQL,
    "mart_customer_retention": MART_CUSTOMER_RETENTION_SQL,
    "mart_customer_churn": MART_CUSTOMER_CHURN_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "new_vs_returning": NEW_VS_RETURNING_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "payload_field_changes": PAYLOAD_FIELD_CHANGES_SQL,
    "staging_row_counts": STAGING_ROW_COUNTS_SQL,
    "status_value_counts": STATUS_VALUE_COUNTS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "line_mismatch_sample": LINE_MISMATCH_SAMPLE_SQL,
    "filter_changed_since": FILTER_CHANGED_SINCE_SQL,
    "filter_customers": FILTER_CUSTOMERS_SQL,
    "filter_products": FILTER_PRODUCTS_SQL,
    "filter_orders": FILTER_ORDERS_SQL,
    "filter_order_items": FILTER_ORDER_ITEMS_SQL,
    "lookup_current_customer": LOOKUP_CURRENT_CUSTOMER_SQL,
    "page_slice": PAGE_SLICE_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "history_version_summary": HISTORY_VERSION_SUMMARY_SQL,
    "history_integrity": HISTORY_INTEGRITY_SQL,
    "order_subtotal_reconciliation": ORDER_SUBTOTAL_RECONCILIATION_SQL,
    "landing_latency": LANDING_LATENCY_SQL,
    "check_status_domains": CHECK_STATUS_DOMAINS_SQL,
    "check_surplus_rows": CHECK_SURPLUS_ROWS_SQL,
    "check_references": CHECK_REFERENCES_SQL,
    "check_line_amounts": CHECK_LINE_AMOUNTS_SQL,
    "check_order_totals": CHECK_ORDER_TOTALS_SQL,
    "check_order_dates": CHECK_ORDER_DATES_SQL,
    "check_keys_present": CHECK_KEYS_PRESENT_SQL,
    "check_non_empty": CHECK_NON_EMPTY_SQL,
    "check_numeric_bounds": CHECK_NUMERIC_BOUNDS_SQL,
    "check_lineage_present": CHECK_LINEAGE_PRESENT_SQL,
    "customers_as_of": CUSTOMERS_AS_OF_SQL,
    "revenue_by_city_at_order": REVENUE_BY_CITY_AT_ORDER_SQL,
    "payment_method_mix": PAYMENT_METHOD_MIX_SQL,
    "category_margin_by_month": CATEGORY_MARGIN_BY_MONTH_SQL,
    "hard_deleted_keys": HARD_DELETED_KEYS_SQL,
    "current_vs_staging_counts": CURRENT_VS_STAGING_COUNTS_SQL,
    "customer_record_faults": CUSTOMER_RECORD_FAULTS_SQL,
    "product_record_faults": PRODUCT_RECORD_FAULTS_SQL,
    "order_record_faults": ORDER_RECORD_FAULTS_SQL,
    "order_item_record_faults": ORDER_ITEM_RECORD_FAULTS_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "customer_status_transitions": CUSTOMER_STATUS_TRANSITIONS_SQL,
    "key_history": KEY_HISTORY_SQL,
    "order_fulfilment_times": ORDER_FULFILMENT_TIMES_SQL,
    "customer_cohort_revenue": CUSTOMER_COHORT_REVENUE_SQL,
    "order_status_transitions": ORDER_STATUS_TRANSITIONS_SQL,
    "newest_raw_row": NEWEST_RAW_ROW_SQL,
    "stream_latest_orders": STG_ORDERS_SQL,
    "stream_daily_revenue": MART_DAILY_REVENUE_SQL,
    "stream_product_sales": PRODUCT_SALES_SQL,
}
