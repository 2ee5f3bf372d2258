"""Reference SQL for the jobs, written for DuckDB over the source tables.

Each statement restates what a job returns in plain SQL over views named
after the source tables. The tests run both and compare the rows; they are
not used by the jobs. Statements are kept as files under ``sql/``; the ones
below compose those files where one result is built on another.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CUT = "TIMESTAMPTZ '2025-02-20 00:00:00+00'"


@cache
def sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _before_cut(name: str, table: str) -> str:
    """A dimension statement over the rows of ``table`` landed before the cut."""
    return sql(name).replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE landed_at < {CUT})")


def _fact() -> str:
    return f"""
WITH silver AS ({sql('cleaned_orders')}),
valid AS (SELECT * FROM silver WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
          AND quantity > 0 AND total_amount > 0),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, src_file DESC,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST,
             total_amount DESC NULLS LAST, coupon_code DESC NULLS LAST) AS rn FROM valid) WHERE rn = 1),
cust AS ({sql('customer_dimension')}),
prod AS ({sql('product_dimension')})
SELECT l.order_id, c.DimCustomerKey, p.DimProductsKey, l.order_date, l.quantity, l.total_amount, l.coupon_code,
       l.src_file, l.landed_at, l.year
FROM latest l LEFT JOIN cust c ON l.customer_id = c.customer_id LEFT JOIN prod p ON l.product_id = p.product_id
"""


def fact_orders() -> str:
    """The gold orders fact of one load of every drop."""
    return _fact()


def restated_months() -> str:
    """Order months at their close and now."""
    return sql("restated_months").replace("valid_silver", f"({sql('valid_orders')})")


def revenue_by_year() -> str:
    return f"""SELECT year, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity, sum(total_amount) AS amount
FROM ({_fact()}) GROUP BY year"""


def top_orders() -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id) AS INTEGER) AS position,
       order_id, total_amount, quantity, year
FROM ({_fact()}) ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 20"""


def top_customers() -> str:
    return f"""WITH f AS ({_fact()}),
cust AS ({sql('customer_dimension')}),
per AS (SELECT DimCustomerKey, count(*) AS orders, sum(total_amount) AS amount FROM f
        WHERE DimCustomerKey IS NOT NULL GROUP BY DimCustomerKey ORDER BY amount DESC, DimCustomerKey LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, DimCustomerKey) AS INTEGER) AS position, per.DimCustomerKey,
       cust.customer_id, orders, amount
FROM per JOIN cust USING (DimCustomerKey)"""


def _gate(by_file: bool) -> str:
    first = "min(landed_at)"
    cond_c = "(c.first_at IS NULL OR c.first_at > o.landed_at)" if by_file else "c.first_at IS NULL"
    cond_p = "(p.first_at IS NULL OR p.first_at > o.landed_at)" if by_file else "p.first_at IS NULL"
    return f"""
WITH o AS (SELECT *, order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
           AND total_amount > 0 AS valid FROM order_drops),
c AS (SELECT customer_id, {first} AS first_at FROM cust_drops WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT product_id, {first} AS first_at FROM product_drops WHERE product_id IS NOT NULL GROUP BY product_id),
j AS (SELECT o.*, o.valid AND {cond_c} AS miss_c, o.valid AND {cond_p} AS miss_p
      FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.product_id = p.product_id)"""


def file_gates() -> str:
    return _gate(True) + """
SELECT src_file, max(landed_at) AS landed_at, count(*) AS input_rows,
       count(*) FILTER (WHERE miss_c) AS unresolved_customers, count(*) FILTER (WHERE miss_p) AS unresolved_products,
       (count(*) FILTER (WHERE miss_c) + count(*) FILTER (WHERE miss_p)) / (2.0 * count(*)) AS ratio,
       (count(*) FILTER (WHERE miss_c) + count(*) FILTER (WHERE miss_p)) / (2.0 * count(*)) <= 0.05 AS passed
FROM j GROUP BY src_file"""


VALID = "order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND total_amount > 0"


def _fact_of(files: str) -> str:
    """The fact over the order files that a statement names."""
    kept = f"FROM (SELECT * FROM order_drops WHERE src_file IN ({files}))"
    return _fact().replace(sql("cleaned_orders"), sql("cleaned_orders").replace("FROM order_drops", kept))


def fact_orders_by_file() -> str:
    """The fact of files that passed their gate when they landed, with the keys known by then."""
    fact = _fact_of(f"SELECT src_file FROM ({file_gates()}) WHERE passed")
    for key in ("c.DimCustomerKey", "p.DimProductsKey"):
        fact = fact.replace(key, f"CASE WHEN {key[0]}.create_date <= l.landed_at THEN {key} END AS {key[2:]}", 1)
    return fact


def fact_orders_caught_up() -> str:
    """The fact of files that passed their gate when they landed or pass it now, with all keys known now."""
    now = _gate(False) + """
SELECT src_file FROM j GROUP BY src_file HAVING (count(*) FILTER (WHERE miss_c) + count(*) FILTER (WHERE miss_p)) / (2.0 * count(*)) <= 0.05"""
    return _fact_of(f"SELECT src_file FROM ({file_gates()}) WHERE passed UNION ({now})")


def load_reconciliation() -> str:
    """Every delivered row by outcome, per order file and per date of the order feed."""
    return f"""WITH fact AS ({fact_orders_by_file()}), gates AS ({file_gates()}),
sales AS (SELECT * FROM order_feed WHERE order_date IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, last_updated DESC NULLS LAST) = 1),
rows AS (
  SELECT 'files' AS flow, src_file AS batch, order_id, NOT coalesce({VALID}, false) AS rejected, NOT passed AS held,
         order_id NOT IN (SELECT order_id FROM fact) AS missing
  FROM order_drops JOIN gates USING (src_file)
  UNION ALL SELECT 'feed', strftime(order_date, '%Y-%m-%d'), order_id, order_date IS NULL, false, order_id NOT IN (SELECT order_id FROM sales) FROM order_feed),
stored AS (
  SELECT 'files' AS flow, src_file AS batch, count(*) AS stored FROM fact GROUP BY ALL
  UNION ALL SELECT 'feed', strftime(order_date, '%Y-%m-%d'), count(*) FROM sales GROUP BY ALL),
counted AS (
  SELECT flow, batch, count(*) AS rows, count(*) FILTER (WHERE rejected) AS rejected, count(*) FILTER (WHERE held AND NOT rejected) AS gated,
         count(DISTINCT order_id) FILTER (WHERE missing) AS missing_orders FROM rows GROUP BY flow, batch)
SELECT flow, batch, rows, rejected, gated, coalesce(stored, 0) AS stored, rows - rejected - gated - coalesce(stored, 0) AS replaced, missing_orders
FROM counted LEFT JOIN stored USING (flow, batch)"""


def unresolved_report() -> str:
    return _gate(False) + """
SELECT count(*) AS input_rows, count(*) FILTER (WHERE valid) AS valid_rows,
       count(*) FILTER (WHERE miss_c) AS unresolved_customers, count(*) FILTER (WHERE miss_p) AS unresolved_products,
       coalesce((count(*) FILTER (WHERE miss_c) + count(*) FILTER (WHERE miss_p)) / nullif(2.0 * count(*), 0), 0) AS ratio,
       coalesce((count(*) FILTER (WHERE miss_c) + count(*) FILTER (WHERE miss_p)) / nullif(2.0 * count(*), 0), 0) <= 0.05 AS passed
FROM j"""


def resolved_orders() -> str:
    return f"""WITH cust AS ({sql('customer_dimension')}), prod AS ({sql('product_dimension')})
SELECT o.order_id, o.customer_id, o.product_id, o.src_file, o.landed_at, c.DimCustomerKey, p.DimProductsKey
FROM order_drops o LEFT JOIN cust c ON o.customer_id = c.customer_id LEFT JOIN prod p ON o.product_id = p.product_id
WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL AND o.product_id IS NOT NULL AND o.quantity > 0 AND o.total_amount > 0"""


def stage_counts() -> str:
    return f"""WITH r AS ({resolved_orders()})
SELECT 'bronze' AS stage, (SELECT count(*) FROM order_drops) AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM order_drops)
UNION ALL SELECT 'valid', (SELECT count(*) FROM r)
UNION ALL SELECT 'resolved', (SELECT count(*) FROM r WHERE DimCustomerKey IS NOT NULL AND DimProductsKey IS NOT NULL)
UNION ALL SELECT 'fact', (SELECT count(*) FROM ({_fact()}))"""


def product_lookup() -> str:
    return f"""WITH stored AS ({_before_cut('product_dimension', 'product_drops')}),
incoming AS (SELECT DISTINCT product_id FROM product_drops WHERE landed_at >= {CUT} AND product_id IS NOT NULL)
SELECT i.product_id, s.DimProductsKey, s.create_date, s.update_date FROM incoming i LEFT JOIN stored s USING (product_id)"""


def customer_split() -> str:
    return f"""WITH stored AS ({_before_cut('customer_dimension', 'cust_drops')}),
incoming AS (SELECT DISTINCT customer_id FROM cust_drops WHERE landed_at >= {CUT} AND customer_id IS NOT NULL)
SELECT i.customer_id, s.DimCustomerKey IS NULL AS is_new, s.DimCustomerKey, s.create_date
FROM incoming i LEFT JOIN stored s USING (customer_id)"""


def new_member_keys() -> str:
    return f"""WITH stored AS ({_before_cut('customer_dimension', 'cust_drops')}),
incoming AS (SELECT DISTINCT customer_id FROM cust_drops WHERE landed_at >= {CUT} AND customer_id IS NOT NULL),
fresh AS (SELECT customer_id FROM incoming WHERE customer_id NOT IN (SELECT customer_id FROM stored))
SELECT customer_id, CAST((SELECT coalesce(max(DimCustomerKey), 0) FROM stored)
       + row_number() OVER (ORDER BY customer_id) AS BIGINT) AS DimCustomerKey FROM fresh"""


def key_stability() -> str:
    return f"""WITH b AS ({_before_cut('customer_dimension', 'cust_drops')}), a AS ({sql('customer_dimension')})
SELECT b.customer_id, b.DimCustomerKey AS key_before, a.DimCustomerKey AS key_after
FROM b LEFT JOIN a USING (customer_id) WHERE a.DimCustomerKey IS NULL OR a.DimCustomerKey <> b.DimCustomerKey"""


def customer_versions() -> str:
    return f"""SELECT customer_id, version, operation, changed_at, first_name, last_name, email
FROM ({sql('customer_changes')}) WHERE kind <> 'unchanged'"""


def customer_as_of(version: int = 14) -> str:
    return f"""SELECT customer_id, first_name, last_name, email, version FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY version DESC) AS rn
  FROM ({customer_versions()}) WHERE version <= {version}) WHERE rn = 1"""


def customer_change_history() -> str:
    return f"""WITH files AS (SELECT src_file, max(landed_at) AS landed_at FROM cust_drops GROUP BY src_file),
v AS (SELECT src_file, landed_at, CAST(row_number() OVER (ORDER BY landed_at, src_file) - 1 AS BIGINT) AS version FROM files),
ch AS ({customer_versions()})
SELECT v.version, v.src_file, v.landed_at,
       (SELECT count(*) FROM ch WHERE ch.version = v.version AND operation = 'INSERT') AS inserted,
       (SELECT count(*) FROM ch WHERE ch.version = v.version AND operation = 'UPDATE') AS updated
FROM v"""


def redelivery_audit() -> str:
    return f"""WITH k AS ({sql('customer_changes')}),
sizes AS (SELECT src_file, max(landed_at) AS landed_at, count(*) AS rows FROM cust_drops GROUP BY src_file),
dist AS (SELECT src_file, count(*) AS d FROM (SELECT DISTINCT * FROM cust_drops) GROUP BY src_file),
kinds AS (SELECT src_file, count(*) FILTER (WHERE kind = 'new') AS n, count(*) FILTER (WHERE kind = 'changed') AS c,
                 count(*) FILTER (WHERE kind = 'unchanged') AS u FROM k GROUP BY src_file)
SELECT s.src_file, s.landed_at, s.rows, s.rows - d.d AS repeated_rows, coalesce(n, 0) AS new_members,
       coalesce(c, 0) AS changed_members, coalesce(u, 0) AS unchanged_members
FROM sizes s JOIN dist d USING (src_file) LEFT JOIN kinds USING (src_file)"""


def _ranked(func: str, name: str, extra_order: str = "", extra_cols: str = "") -> str:
    return f"""SELECT order_id, year, total_amount, src_file{extra_cols},
       CAST({func}() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST{extra_order}) AS INTEGER) AS {name}
FROM ({sql('cleaned_orders')})"""


def dense_rank_by_year() -> str:
    return _ranked("dense_rank", "flag")


def rank_by_year() -> str:
    return _ranked("rank", "rank_flag")


def row_number_by_year() -> str:
    return _ranked("row_number", "row_flag", ", order_id ASC NULLS FIRST, landed_at, src_file", ", landed_at")


def sales_by_country_payment() -> str:
    return f"""SELECT country, payment_type, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM ({sql('latest_sales')}) GROUP BY country, payment_type"""


def _star_dim(cols: list[str], key: str) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return f"""SELECT {', '.join(cols)}, CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}
FROM (SELECT DISTINCT {', '.join(cols)} FROM ({sql('latest_sales')}))"""


def star_dim_products() -> str:
    return _star_dim(["product_id", "product_name", "product_category"], "DimProductKey")


def star_dim_payment() -> str:
    return _star_dim(["payment_type"], "DimPaymentKey")


def star_dim_country() -> str:
    return _star_dim(["country"], "DimCountryKey")


def conflicting_members() -> str:
    return f"""WITH s AS ({sql('latest_sales')}),
c AS (SELECT DISTINCT customer_id, customer_email, customer_name FROM s),
p AS (SELECT DISTINCT product_id, product_name, product_category FROM s)
SELECT 'customer' AS dimension, customer_id AS natural_key, count(*) AS dim_rows FROM c GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_id, count(*) FROM p GROUP BY product_id HAVING count(*) > 1"""
