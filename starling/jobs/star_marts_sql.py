"""Reference SQL (DuckDB dialect) for the star, mart and report jobs in `star_marts`.

Each constant states what one job returns, over the input tables registered as views under
their own names. The tests run them with DuckDB and compare with the Spark results. Sums are
exact decimals converted to DOUBLE at the end; means are that sum over the count; DuckDB's
`corr` returns NaN where the job returns NULL, so the SQL maps those cases to NULL.
"""

REVENUE = "coalesce(sale_total_price, product_price * sale_quantity)"

CAST_COLUMNS_SQL = """
SELECT * REPLACE (product_price::DOUBLE AS product_price,
                  sale_total_price::DOUBLE AS sale_total_price,
                  product_rating::DOUBLE AS product_rating)
FROM sale_records
"""

TOTAL_PRICE_FALLBACK_SQL = f"""
SELECT source_file, id, loaded_at, {REVENUE} AS sale_total_price FROM sale_records
"""

FULL_NAME_SQL = """
SELECT DISTINCT customer_first_name, customer_last_name,
       customer_first_name || ' ' || customer_last_name AS customer_name
FROM sale_records
"""

SURROGATE_KEY_ASSIGN_SQL = """
SELECT *, row_number() OVER (ORDER BY store_name NULLS FIRST, store_location NULLS FIRST,
       store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST,
       store_phone NULLS FIRST, store_email NULLS FIRST) AS store_key
FROM (SELECT DISTINCT store_name, store_location, store_city, store_state, store_country,
             store_phone, store_email FROM sale_records)
"""

MART_SALES_BY_PRODUCTS_SQL = f"""
SELECT product_name, product_category,
       sum({REVENUE})::DOUBLE AS total_revenue,
       sum(sale_quantity)::BIGINT AS total_quantity,
       sum(product_rating)::DOUBLE / count(product_rating) AS avg_rating,
       count(product_rating) AS review_count
FROM sale_records GROUP BY ALL
"""

MART_SALES_BY_CUSTOMERS_SQL = f"""
SELECT customer_first_name || ' ' || customer_last_name AS customer_name, customer_country,
       sum({REVENUE})::DOUBLE AS total_purchases,
       count(*) AS num_orders,
       sum({REVENUE})::DOUBLE / count({REVENUE}) AS avg_order_value,
       count(DISTINCT customer_pet_type) AS pet_types_count
FROM sale_records GROUP BY 1, 2
"""

MART_SALES_BY_TIME_SQL = f"""
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       sum({REVENUE})::DOUBLE AS monthly_revenue,
       count(*) AS num_orders,
       sum({REVENUE})::DOUBLE / count({REVENUE}) AS avg_order_amount
FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""

MART_SALES_BY_STORES_SQL = f"""
SELECT store_name, store_city, store_country,
       sum({REVENUE})::DOUBLE AS total_revenue,
       count(*) AS num_orders,
       sum({REVENUE})::DOUBLE / count({REVENUE}) AS avg_order_value
FROM sale_records GROUP BY ALL
"""

MART_SALES_BY_SUPPLIERS_SQL = f"""
SELECT supplier_name, supplier_country,
       sum({REVENUE})::DOUBLE AS total_revenue,
       sum({REVENUE})::DOUBLE / nullif(sum(sale_quantity), 0)::DOUBLE AS avg_price
FROM sale_records GROUP BY ALL
"""

MART_PRODUCT_QUALITY_SQL = """
SELECT product_name,
       sum(product_rating)::DOUBLE / count(product_rating) AS avg_rating,
       count(product_rating) AS review_count,
       sum(sale_quantity)::BIGINT AS sales_volume,
       CASE WHEN regr_count(sale_quantity, product_rating) < 2
              OR regr_sxx(sale_quantity, product_rating) = 0
              OR regr_syy(sale_quantity, product_rating) = 0 THEN NULL
            ELSE corr(sale_quantity::DOUBLE, product_rating::DOUBLE) END
         AS rating_sales_correlation
FROM sale_records GROUP BY product_name
"""

REPORT_CATEGORY_REVENUE_SQL = f"""
SELECT product_category, sum({REVENUE})::DOUBLE AS revenue FROM sale_records GROUP BY 1
"""

REPORT_SUPPLIER_COUNTRIES_SQL = f"""
WITH g AS (SELECT supplier_country, sum({REVENUE}) AS revenue FROM sale_records GROUP BY 1)
SELECT supplier_country, revenue::DOUBLE AS revenue,
       revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS share
FROM g
"""

REPORT_CUSTOMERS_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT customer_country, count(*) AS customers
  FROM (SELECT DISTINCT customer_country, customer_first_name, customer_last_name,
               customer_email FROM sale_records)
  GROUP BY 1)
SELECT customer_country, customers, customers::DOUBLE / sum(customers) OVER () AS share FROM c
"""

REPORT_SALES_TRENDS_SQL = f"""
SELECT 'month' AS level, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       sum({REVENUE})::DOUBLE AS revenue, count(*) AS orders
FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'year', year(sale_date)::INT, NULL::INT, sum({REVENUE})::DOUBLE, count(*)
FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 2
"""

REPORT_PERIOD_COMPARISON_SQL = f"""
WITH m AS (
  SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
         sum({REVENUE})::DOUBLE AS revenue
  FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_month_revenue,
       y.revenue AS prev_year_revenue,
       m.revenue - p.revenue AS mom_change, m.revenue - y.revenue AS yoy_change
FROM m
LEFT JOIN m p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
LEFT JOIN m y ON y.year = m.year - 1 AND y.month = m.month
"""

REPORT_SALES_BY_GEOGRAPHY_SQL = f"""
SELECT 'city' AS level, store_country, store_city, sum({REVENUE})::DOUBLE AS revenue,
       count(*) AS orders
FROM sale_records GROUP BY 2, 3
UNION ALL
SELECT 'country', store_country, NULL, sum({REVENUE})::DOUBLE, count(*)
FROM sale_records GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, sum({REVENUE})::DOUBLE, count(*) FROM sale_records
"""


def _top(inner: str, measure: str, groups: list[str], k: int, output: list[str]) -> str:
    order = ", ".join([f"{measure} DESC NULLS LAST"] + [f"{g} ASC NULLS FIRST" for g in groups])
    return (f"SELECT * FROM (SELECT (row_number() OVER (ORDER BY {order}))::INT AS rank, "
            f"{', '.join(output)} FROM ({inner})) WHERE rank <= {k}")


REPORT_TOP_PRODUCTS_SQL = _top(MART_SALES_BY_PRODUCTS_SQL, "total_quantity",
                               ["product_name", "product_category"], 10,
                               ["product_name", "product_category", "total_quantity",
                                "total_revenue"])
REPORT_TOP_CUSTOMERS_SQL = _top(MART_SALES_BY_CUSTOMERS_SQL, "total_purchases",
                                ["customer_name", "customer_country"], 10,
                                ["customer_name", "customer_country", "total_purchases",
                                 "num_orders"])
REPORT_TOP_STORES_SQL = _top(MART_SALES_BY_STORES_SQL, "total_revenue",
                             ["store_name", "store_city", "store_country"], 5,
                             ["store_name", "store_city", "store_country", "total_revenue",
                              "num_orders"])
REPORT_TOP_SUPPLIERS_SQL = _top(MART_SALES_BY_SUPPLIERS_SQL, "total_revenue",
                                ["supplier_name", "supplier_country"], 5,
                                ["supplier_name", "supplier_country", "total_revenue",
                                 "avg_price"])

REPORT_RATING_EXTREMES_SQL = f"""
WITH q AS ({MART_PRODUCT_QUALITY_SQL}),
     r AS (SELECT * FROM q WHERE avg_rating IS NOT NULL)
SELECT 'highest' AS side, product_name, avg_rating FROM r
WHERE avg_rating = (SELECT max(avg_rating) FROM r)
UNION ALL
SELECT 'lowest', product_name, avg_rating FROM r
WHERE avg_rating = (SELECT min(avg_rating) FROM r)
"""

REPORT_MOST_REVIEWED_SQL = _top(
    """SELECT product_name, sum(product_reviews)::BIGINT AS reviews FROM (
         SELECT DISTINCT product_name, product_category, product_price, product_quantity,
           product_weight, product_color, product_size, product_brand, product_material,
           product_description, product_rating, product_reviews, product_release_date,
           product_expiry_date, pet_category FROM sale_records) GROUP BY product_name""",
    "reviews", ["product_name"], 10, ["product_name", "reviews"])

DIMENSION_VARIANT_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT customer_first_name, customer_last_name, customer_age,
             customer_email, customer_country, customer_postal_code, customer_pet_type,
             customer_pet_name, customer_pet_breed FROM sale_records),
     s AS (SELECT DISTINCT seller_first_name, seller_last_name, seller_email, seller_country,
             seller_postal_code FROM sale_records),
     p AS (SELECT DISTINCT product_name, product_category, product_price, product_quantity,
             product_weight, product_color, product_size, product_brand, product_material,
             product_description, product_rating, product_reviews, product_release_date,
             product_expiry_date, pet_category FROM sale_records),
     su AS (SELECT DISTINCT supplier_name, supplier_contact, supplier_email, supplier_phone,
             supplier_address, supplier_city, supplier_country FROM sale_records),
     st AS (SELECT DISTINCT store_name, store_location, store_city, store_state,
             store_country, store_phone, store_email FROM sale_records),
     k AS (
       SELECT 'customer' AS dimension, count(*) AS n FROM c
       WHERE customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL
         AND customer_email IS NOT NULL
       GROUP BY customer_first_name, customer_last_name, customer_email
       UNION ALL
       SELECT 'seller', count(*) FROM s
       WHERE seller_first_name IS NOT NULL AND seller_last_name IS NOT NULL
         AND seller_email IS NOT NULL
       GROUP BY seller_first_name, seller_last_name, seller_email
       UNION ALL
       SELECT 'product', count(*) FROM p
       WHERE product_name IS NOT NULL AND product_category IS NOT NULL
       GROUP BY product_name, product_category
       UNION ALL
       SELECT 'supplier', count(*) FROM su
       WHERE supplier_name IS NOT NULL AND supplier_email IS NOT NULL
       GROUP BY supplier_name, supplier_email
       UNION ALL
       SELECT 'store', count(*) FROM st
       WHERE store_name IS NOT NULL AND store_city IS NOT NULL AND store_country IS NOT NULL
       GROUP BY store_name, store_city, store_country)
SELECT dimension, count(*) AS partial_keys, count(*) FILTER (WHERE n > 1) AS multi_variant_keys,
       max(n) AS max_variants
FROM k GROUP BY dimension
"""

MART_REVENUE_RECONCILE_SQL = f"""
WITH t AS (SELECT sum({REVENUE})::DOUBLE AS fact FROM sale_records),
     d AS (SELECT sum({REVENUE})::DOUBLE AS dated FROM sale_records
           WHERE sale_date IS NOT NULL)
SELECT source, revenue, revenue - fact AS difference FROM (
  SELECT 'fact' AS source, fact AS revenue FROM t
  UNION ALL SELECT 'mart_sales_by_products', fact FROM t
  UNION ALL SELECT 'mart_sales_by_customers', fact FROM t
  UNION ALL SELECT 'mart_sales_by_stores', fact FROM t
  UNION ALL SELECT 'mart_sales_by_suppliers', fact FROM t
  UNION ALL SELECT 'mart_sales_by_time', dated FROM d), t
"""

STAR_DIM_DATE_COUNT_SQL = """
SELECT DISTINCT sale_date, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       day(sale_date)::INT AS day FROM sale_records
"""

STAR_FACT_SALES_PARTIAL_COUNT_SQL = """
WITH p AS (SELECT product_name, product_category, count(*) AS n FROM (
             SELECT DISTINCT product_name, product_category, product_price, product_quantity,
               product_weight, product_color, product_size, product_brand, product_material,
               product_description, product_rating, product_reviews, product_release_date,
               product_expiry_date, pet_category FROM sale_records) GROUP BY ALL)
SELECT count(*) FROM sale_records s LEFT JOIN p
  ON s.product_name = p.product_name AND s.product_category = p.product_category
"""

_DIMENSION_COLUMNS = {
    "dim_customer": "customer_first_name, customer_last_name, customer_age, customer_email, "
                    "customer_country, customer_postal_code, customer_pet_type, "
                    "customer_pet_name, customer_pet_breed",
    "dim_seller": "seller_first_name, seller_last_name, seller_email, seller_country, "
                  "seller_postal_code",
    "dim_product": "product_name, product_category, product_price, product_quantity, "
                   "product_weight, product_color, product_size, product_brand, "
                   "product_material, product_description, product_rating, product_reviews, "
                   "product_release_date, product_expiry_date, pet_category",
    "dim_supplier": "supplier_name, supplier_contact, supplier_email, supplier_phone, "
                    "supplier_address, supplier_city, supplier_country",
    "dim_store": "store_name, store_location, store_city, store_state, store_country, "
                 "store_phone, store_email",
    "dim_date": "sale_date",
}

STAR_LOAD_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) AS rows FROM (SELECT DISTINCT {c} FROM sale_records)"
     for t, c in _DIMENSION_COLUMNS.items()]
    + ["SELECT 'fact_sales', count(*) FROM sale_records"])

MART_REFRESH_SQL = f"""
SELECT 'mart_sales_by_products' AS mart, count(*) AS rows, sum(total_revenue) AS revenue
FROM ({MART_SALES_BY_PRODUCTS_SQL})
UNION ALL SELECT 'mart_sales_by_customers', count(*), sum(total_purchases)
FROM ({MART_SALES_BY_CUSTOMERS_SQL})
UNION ALL SELECT 'mart_sales_by_time', count(*), sum(monthly_revenue) FROM ({MART_SALES_BY_TIME_SQL})
UNION ALL SELECT 'mart_sales_by_stores', count(*), sum(total_revenue)
FROM ({MART_SALES_BY_STORES_SQL})
UNION ALL SELECT 'mart_sales_by_suppliers', count(*), sum(total_revenue)
FROM ({MART_SALES_BY_SUPPLIERS_SQL})
UNION ALL SELECT 'mart_product_quality', count(*), NULL::DOUBLE FROM ({MART_PRODUCT_QUALITY_SQL})
"""

_PARTIAL_KEYS = {
    "customer": "customer_first_name, customer_last_name, customer_email",
    "seller": "seller_first_name, seller_last_name, seller_email",
    "product": "product_name, product_category",
    "supplier": "supplier_name, supplier_email",
    "store": "store_name, store_city, store_country",
}
_VARIANTS = ", ".join(
    f"{name} AS (SELECT {key}, count(*) AS n_{name} FROM (SELECT DISTINCT "
    f"{_DIMENSION_COLUMNS['dim_' + name]} FROM sale_records) GROUP BY {key})"
    for name, key in _PARTIAL_KEYS.items())
_FACTOR = {**{name: f"coalesce(n_{name}, 1)" for name in _PARTIAL_KEYS}, "date": "1"}
_FACTOR["all"] = " * ".join(_FACTOR.values())

# How far the partial-match fact multiplies sales, per dimension and for all together.
STAR_FANOUT_SQL = f"""
WITH {_VARIANTS}, matched AS (
  SELECT *, coalesce(sale_total_price, product_price * sale_quantity) AS revenue FROM sale_records
  {" ".join(f"LEFT JOIN {name} USING ({key})" for name, key in _PARTIAL_KEYS.items())})
{" UNION ALL ".join(f"SELECT '{name}' AS dimension, count(*) AS sales, sum({factor})::DECIMAL(38,0) AS facts, "
                    f"sum(revenue)::DECIMAL(38,2) AS sales_revenue, "
                    f"sum(revenue * ({factor}))::DECIMAL(38,2) AS fact_revenue FROM matched"
                    for name, factor in _FACTOR.items())}
"""

ORACLE_SQL = {
    "star_fanout": STAR_FANOUT_SQL,
    "cast_columns": CAST_COLUMNS_SQL,
    "total_price_fallback": TOTAL_PRICE_FALLBACK_SQL,
    "full_name": FULL_NAME_SQL,
    "surrogate_key_assign": SURROGATE_KEY_ASSIGN_SQL,
    "mart_sales_by_products": MART_SALES_BY_PRODUCTS_SQL,
    "mart_sales_by_customers": MART_SALES_BY_CUSTOMERS_SQL,
    "mart_sales_by_time": MART_SALES_BY_TIME_SQL,
    "mart_sales_by_stores": MART_SALES_BY_STORES_SQL,
    "mart_sales_by_suppliers": MART_SALES_BY_SUPPLIERS_SQL,
    "mart_product_quality": MART_PRODUCT_QUALITY_SQL,
    "report_category_revenue": REPORT_CATEGORY_REVENUE_SQL,
    "report_supplier_countries": REPORT_SUPPLIER_COUNTRIES_SQL,
    "report_customers_by_country": REPORT_CUSTOMERS_BY_COUNTRY_SQL,
    "report_sales_trends": REPORT_SALES_TRENDS_SQL,
    "report_period_comparison": REPORT_PERIOD_COMPARISON_SQL,
    "report_sales_by_geography": REPORT_SALES_BY_GEOGRAPHY_SQL,
    "report_top_products": REPORT_TOP_PRODUCTS_SQL,
    "report_top_customers": REPORT_TOP_CUSTOMERS_SQL,
    "report_top_stores": REPORT_TOP_STORES_SQL,
    "report_top_suppliers": REPORT_TOP_SUPPLIERS_SQL,
    "report_rating_extremes": REPORT_RATING_EXTREMES_SQL,
    "report_most_reviewed": REPORT_MOST_REVIEWED_SQL,
    "dimension_variant_audit": DIMENSION_VARIANT_AUDIT_SQL,
    "mart_revenue_reconcile": MART_REVENUE_RECONCILE_SQL,
    "star_load": STAR_LOAD_SQL,
    "mart_refresh": MART_REFRESH_SQL,
}
