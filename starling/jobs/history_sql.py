"""Reference SQL (DuckDB dialect) for the jobs in `history_jobs`."""

from starling.jobs.snowflake_sql import ARRIVAL
from starling.jobs.star_marts_sql import REVENUE
from starling.schema import CUSTOMER_ATTRS

STAGING_DEDUPLICATE_SQL = """
SELECT * FROM sale_records
QUALIFY row_number() OVER (PARTITION BY source_file, id ORDER BY loaded_at DESC) = 1
"""

_ATTRIBUTES = ", ".join(CUSTOMER_ATTRS)

CUSTOMER_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, row({_ATTRIBUTES}) IS DISTINCT FROM lag(row({_ATTRIBUTES})) OVER arrival AS changed
    FROM sale_records WHERE sale_customer_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY sale_customer_id ORDER BY {ARRIVAL}, source_file)),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY sale_customer_id ORDER BY {ARRIVAL}, source_file
                                      ROWS UNBOUNDED PRECEDING) AS version
    FROM marked),
versions AS (
    SELECT sale_customer_id, version, {_ATTRIBUTES}, min(loaded_at) AS valid_from, count(*) AS sales
    FROM numbered GROUP BY ALL)
SELECT sale_customer_id, version::INT, {_ATTRIBUTES}, valid_from,
       lead(valid_from) OVER following AS valid_to,
       lead(valid_from) OVER following IS NULL AS is_current, sales
FROM versions WINDOW following AS (PARTITION BY sale_customer_id ORDER BY version)
"""

REVENUE_RESTATEMENT_SQL = f"""
SELECT year, month, loaded_at, added_sales, added_revenue,
       sum(added_sales) OVER so_far AS sales_to_date,
       sum(added_revenue) OVER so_far AS revenue_to_date
FROM (SELECT year(sale_date) AS year, month(sale_date) AS month, loaded_at,
             count(*) AS added_sales, sum(coalesce({REVENUE}, 0)) AS added_revenue
      FROM sale_records WHERE sale_date IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY year, month ORDER BY loaded_at)
"""

CUSTOMER_COHORTS_SQL = f"""
WITH sales AS (
    SELECT sale_customer_id AS customer, date_trunc('month', sale_date)::DATE AS month,
           {REVENUE} AS revenue
    FROM sale_records WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
cohorts AS (SELECT customer, min(month) AS cohort_month FROM sales GROUP BY customer),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later,
       count(DISTINCT customer) AS customers, count(DISTINCT customer) / any_value(size) AS share,
       sum(revenue) AS revenue
FROM sales JOIN cohorts USING (customer) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH customers AS (
    SELECT sale_customer_id AS customer_id, max(sale_date) AS last_sale, count(*) AS sales,
           coalesce(sum({REVENUE}), 0) AS revenue
    FROM sale_records WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_sale NULLS FIRST) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ()
FROM customers
"""

PRODUCT_ALSO_BOUGHT_SQL = """
WITH purchases AS (
    SELECT DISTINCT sale_product_id AS product, sale_customer_id AS buyer FROM sale_records
    WHERE sale_product_id IS NOT NULL AND sale_customer_id IS NOT NULL),
sizes AS (SELECT product, count(*) AS size FROM purchases GROUP BY product),
pairs AS (
    SELECT p.product, o.product AS other, count(*) AS common
    FROM purchases p JOIN purchases o ON p.buyer = o.buyer AND p.product != o.product GROUP BY ALL),
scored AS (
    SELECT pairs.*, common / (s.size + t.size - common) AS similarity
    FROM pairs JOIN sizes s USING (product) JOIN sizes t ON t.product = other)
SELECT product, row_number() OVER best AS rank, other, common, similarity FROM scored
WINDOW best AS (PARTITION BY product ORDER BY similarity DESC, other) QUALIFY rank <= 5
"""

ORACLE_SQL = {
    "staging_deduplicate": STAGING_DEDUPLICATE_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "revenue_restatement": REVENUE_RESTATEMENT_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "product_also_bought": PRODUCT_ALSO_BOUGHT_SQL,
}
