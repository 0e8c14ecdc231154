"""Reference SQL (DuckDB dialect) for the snowflake, merge, check and sink jobs.

Arrival order of staging rows: loaded_at, then the number in source_file, then id.
"""

ARRIVAL = ("loaded_at, TRY_CAST(regexp_extract(source_file, '(\\d+)\\D*$', 1) AS BIGINT), id")
LATEST_FIRST = ("loaded_at DESC, TRY_CAST(regexp_extract(source_file, '(\\d+)\\D*$', 1) AS BIGINT) "
                "DESC, id DESC")

ROW_ID_ASSIGN_SQL = f"""
SELECT row_number() OVER (ORDER BY {ARRIVAL}) AS sale_id, source_file, id, loaded_at
FROM sale_records
"""

SNOW_DIM_CUSTOMER_SQL = f"""
SELECT sale_customer_id AS customer_id, customer_first_name AS first_name,
       customer_last_name AS last_name, customer_age AS age, customer_email AS email,
       customer_country AS country, customer_postal_code AS postal_code,
       customer_pet_type AS pet_type, customer_pet_name AS pet_name,
       customer_pet_breed AS pet_breed
FROM sale_records WHERE sale_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_customer_id ORDER BY {ARRIVAL}) = 1
"""

SNOW_DIM_SELLER_SQL = f"""
SELECT sale_seller_id AS seller_id, seller_first_name AS first_name,
       seller_last_name AS last_name, seller_email AS email, seller_country AS country,
       seller_postal_code AS postal_code
FROM sale_records WHERE sale_seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_seller_id ORDER BY {ARRIVAL}) = 1
"""

INSERT_IF_ABSENT_SQL = f"""
SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name,
       customer_age, customer_email, customer_country, customer_postal_code,
       customer_pet_type, customer_pet_name, customer_pet_breed
FROM sale_records WHERE sale_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_customer_id ORDER BY {ARRIVAL}) = 1
"""

SCD1_UPSERT_ATTRIBUTES_SQL = f"""
SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name,
       customer_age, customer_email, customer_country, customer_postal_code,
       customer_pet_type, customer_pet_name, customer_pet_breed
FROM sale_records WHERE sale_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_customer_id ORDER BY {LATEST_FIRST}) = 1
"""

CHECK_NOT_NULL_SQL = """
SELECT source_file, id, loaded_at, column_name FROM (
  UNPIVOT (SELECT source_file, id, loaded_at,
                  sale_customer_id IS NULL AS sale_customer_id,
                  sale_seller_id IS NULL AS sale_seller_id,
                  sale_product_id IS NULL AS sale_product_id,
                  product_name IS NULL AS product_name,
                  store_name IS NULL AS store_name,
                  supplier_name IS NULL AS supplier_name FROM sale_records)
  ON sale_customer_id, sale_seller_id, sale_product_id, product_name, store_name,
     supplier_name INTO NAME column_name VALUE missing)
WHERE missing
"""

CHECK_UNIQUE_SQL = """
SELECT source_file, id, count(*) AS rows FROM sale_records
WHERE source_file IS NOT NULL AND id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

STAGING_SCAN_SQL = "SELECT * FROM sale_records"

TABLE_OVERWRITE_SQL = """
SELECT DISTINCT store_name, store_location, store_city, store_state, store_country,
       store_phone, store_email FROM sale_records
"""

SNOW_LOOKUP_VALUES_SQL = """
SELECT lookup, name FROM (
  SELECT DISTINCT 'product_category' AS lookup, product_category AS name FROM sale_records
  UNION SELECT 'pet_category', pet_category FROM sale_records
  UNION SELECT 'brand', product_brand FROM sale_records
  UNION SELECT 'material', product_material FROM sale_records
  UNION SELECT 'color', product_color FROM sale_records
  UNION SELECT 'size', product_size FROM sale_records)
WHERE name IS NOT NULL
"""

STAR_SNOWFLAKE_RECONCILE_SQL = """
WITH store AS (SELECT DISTINCT store_name, store_location, store_city, store_state,
                 store_country, store_phone, store_email FROM sale_records),
     star AS (SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
                count(*) AS star_sales,
                sum(coalesce(sale_total_price, product_price * sale_quantity))::DOUBLE
                  AS star_revenue
              FROM sale_records GROUP BY 1, 2),
     snow AS (SELECT year(s.sale_date)::INT AS year, month(s.sale_date)::INT AS month,
                count(*) AS snow_sales, sum(s.sale_total_price)::DOUBLE AS snow_revenue
              FROM sale_records s JOIN store d
                ON s.store_name = d.store_name AND s.store_location = d.store_location
               AND s.store_city = d.store_city AND s.store_state = d.store_state
               AND s.store_country = d.store_country AND s.store_phone = d.store_phone
               AND s.store_email = d.store_email
              GROUP BY 1, 2)
SELECT star.year, star.month, star_sales, star_revenue, coalesce(snow_sales, 0) AS snow_sales,
       snow_revenue, star_sales - coalesce(snow_sales, 0) AS dropped
FROM star LEFT JOIN snow ON star.year IS NOT DISTINCT FROM snow.year
                        AND star.month IS NOT DISTINCT FROM snow.month
"""


def _type_bound_sql() -> str:
    from starling.schema import MONEY_FIELDS, MONEY_LIMIT, RATING_LIMIT, TEXT_LIMITS
    parts = [f"SELECT source_file, id, loaded_at, '{c}' AS column_name, {c} AS value "
             f"FROM sale_records WHERE length({c}) > {n}"
             for c, n in TEXT_LIMITS.items() if n is not None]
    parts += [f"SELECT source_file, id, loaded_at, '{c}', {c}::VARCHAR FROM sale_records "
              f"WHERE abs({c}) > {MONEY_LIMIT}" for c in MONEY_FIELDS]
    parts.append(f"SELECT source_file, id, loaded_at, 'product_rating', "
                 f"product_rating::VARCHAR FROM sale_records "
                 f"WHERE round(abs(product_rating), 1) >= {RATING_LIMIT}")
    return "\nUNION ALL\n".join(parts)


CHECK_TYPE_BOUNDS_SQL = _type_bound_sql()

# A product reaches the snowflake product dimension when at least one of its rows has every
# supplier and lookup column present; fact rows of any other product are orphans.
_LINKED = " AND ".join(f"{c} IS NOT NULL" for c in [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country", "product_category",
    "pet_category", "product_brand", "product_material", "product_color", "product_size"])

CHECK_FOREIGN_KEY_SQL = f"""
WITH store AS (SELECT DISTINCT store_name, store_location, store_city, store_state,
                 store_country, store_phone, store_email FROM sale_records),
     fact AS (SELECT s.sale_product_id AS product_id FROM sale_records s JOIN store d
                ON s.store_name = d.store_name AND s.store_location = d.store_location
               AND s.store_city = d.store_city AND s.store_state = d.store_state
               AND s.store_country = d.store_country AND s.store_phone = d.store_phone
               AND s.store_email = d.store_email),
     products AS (SELECT DISTINCT sale_product_id AS product_id FROM sale_records
                  WHERE sale_product_id IS NOT NULL AND {_LINKED})
SELECT product_id, count(*) AS rows FROM fact
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
"""

SNOW_DIM_PRODUCT_VALUES_SQL = f"""
SELECT sale_product_id AS product_id, product_name AS name, product_price AS price,
       product_quantity AS quantity, product_weight AS weight,
       product_description AS description, product_rating AS rating,
       product_reviews AS reviews, product_release_date AS release_date,
       product_expiry_date AS expiry_date
FROM sale_records WHERE sale_product_id IS NOT NULL AND {_LINKED}
QUALIFY row_number() OVER (PARTITION BY sale_product_id ORDER BY {ARRIVAL}) = 1
"""

def _append_twice() -> str:
    from starling.jobs.star_marts_sql import MART_SALES_BY_TIME_SQL
    return f"{MART_SALES_BY_TIME_SQL}\nUNION ALL\n{MART_SALES_BY_TIME_SQL}"


TABLE_APPEND_BATCHED_SQL = _append_twice()

ORACLE_SQL = {
    "row_id_assign": ROW_ID_ASSIGN_SQL,
    "snow_dim_customer": SNOW_DIM_CUSTOMER_SQL,
    "snow_dim_seller": SNOW_DIM_SELLER_SQL,
    "insert_if_absent": INSERT_IF_ABSENT_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "staging_scan": STAGING_SCAN_SQL,
    "table_overwrite": TABLE_OVERWRITE_SQL,
    "star_snowflake_reconcile": STAR_SNOWFLAKE_RECONCILE_SQL,
    "check_type_bounds": CHECK_TYPE_BOUNDS_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "table_append_batched": TABLE_APPEND_BATCHED_SQL,
}
