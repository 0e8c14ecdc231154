"""Jobs whose output SQL cannot state exactly (open keys, parsers, estimates), checked against
brute-force versions: SQL on the non-key columns, Python's own CSV reader, exact counts."""

from __future__ import annotations

import csv
import io
import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duckdb_rows
from starling.jobs import snowflake_jobs, snowflake_sql, star_marts, stream_jobs
from starling.schema import (CUSTOMER_ATTRS, PRODUCT_ATTRS, RECORD_COLUMNS, SELLER_ATTRS,
                             STORE_ATTRS, SUPPLIER_ATTRS)

STAR_DIMS = [("star_dim_customer", CUSTOMER_ATTRS, "customer_key"),
             ("star_dim_seller", SELLER_ATTRS, "seller_key"),
             ("star_dim_product", PRODUCT_ATTRS, "product_key"),
             ("star_dim_supplier", SUPPLIER_ATTRS, "supplier_key"),
             ("star_dim_store", STORE_ATTRS, "store_key")]


@pytest.mark.parametrize("name,attrs,key", STAR_DIMS, ids=[d[0] for d in STAR_DIMS])
def test_star_dimension_rows_and_unique_keys(spark, odd, name, attrs, key):
    dim = getattr(star_marts, name)(spark, odd)
    rows = dim.select(*attrs).collect()
    assert_same_rows(rows, duckdb_rows(odd, f"SELECT DISTINCT {', '.join(attrs)} "
                                            f"FROM sale_records"))
    assert dim.select(key).distinct().count() == dim.count()
    assert dim.where(F.col(key).isNull()).count() == 0


def test_star_fact_points_at_equal_rows(spark, odd):
    sales = spark.read.parquet(f"{odd}/sale_records.parquet")
    fact = star_marts.star_fact_sales(spark, odd)
    assert fact.count() == sales.count()
    for name, attrs, key in STAR_DIMS:
        dim = getattr(star_marts, name)(spark, odd)
        assert fact.join(dim, key, "left_anti").count() == 0
    got = fact.agg(F.sum("sale_total_price")).first()[0]
    want = duckdb_rows(odd, "SELECT sum(coalesce(sale_total_price, "
                            "product_price * sale_quantity)) FROM sale_records")[0][0]
    assert got == want


def test_star_fact_partial_count(spark, small):
    got = star_marts.star_fact_sales_partial(spark, small).count()
    sql = """
    WITH p AS (SELECT product_name a, product_category b, count(*) n FROM (
                 SELECT DISTINCT product_name, product_category, product_price, product_quantity,
                   product_weight, product_color, product_size, product_brand, product_material,
                   product_description, product_rating, product_reviews, product_release_date,
                   product_expiry_date, pet_category FROM sale_records) GROUP BY ALL),
         c AS (SELECT customer_first_name a, customer_last_name b, customer_email e, count(*) n
               FROM (SELECT DISTINCT customer_first_name, customer_last_name, customer_age,
                       customer_email, customer_country, customer_postal_code,
                       customer_pet_type, customer_pet_name, customer_pet_breed
                     FROM sale_records) GROUP BY ALL),
         s AS (SELECT seller_first_name a, seller_last_name b, seller_email e, count(*) n
               FROM (SELECT DISTINCT seller_first_name, seller_last_name, seller_email,
                       seller_country, seller_postal_code FROM sale_records) GROUP BY ALL),
         su AS (SELECT supplier_name a, supplier_email e, count(*) n FROM (
                 SELECT DISTINCT supplier_name, supplier_contact, supplier_email,
                   supplier_phone, supplier_address, supplier_city, supplier_country
                 FROM sale_records) GROUP BY ALL),
         st AS (SELECT store_name a, store_city b, store_country e, count(*) n FROM (
                 SELECT DISTINCT store_name, store_location, store_city, store_state,
                   store_country, store_phone, store_email FROM sale_records) GROUP BY ALL)
    SELECT sum(coalesce(p.n, 1) * coalesce(c.n, 1) * coalesce(s.n, 1) * coalesce(su.n, 1)
               * coalesce(st.n, 1))::BIGINT
    FROM sale_records r
    LEFT JOIN p ON r.product_name = p.a AND r.product_category = p.b
    LEFT JOIN c ON r.customer_first_name = c.a AND r.customer_last_name = c.b
                AND r.customer_email = c.e
    LEFT JOIN s ON r.seller_first_name = s.a AND r.seller_last_name = s.b
                AND r.seller_email = s.e
    LEFT JOIN su ON r.supplier_name = su.a AND r.supplier_email = su.e
    LEFT JOIN st ON r.store_name = st.a AND r.store_city = st.b AND r.store_country = st.e
    """
    assert got == duckdb_rows(small, sql)[0][0]


def test_snowflake_tables_without_their_ids(spark, odd):
    stores = snowflake_jobs.snow_dim_store(spark, odd).drop("store_id").collect()
    assert_same_rows(stores, duckdb_rows(odd, snowflake_sql.TABLE_OVERWRITE_SQL))
    suppliers = snowflake_jobs.snow_dim_supplier(spark, odd).drop("supplier_id").collect()
    assert_same_rows(suppliers, duckdb_rows(odd, """
        SELECT DISTINCT supplier_name, supplier_contact, supplier_email, supplier_phone,
               supplier_address, supplier_city, supplier_country
        FROM sale_records WHERE supplier_name IS NOT NULL"""))
    lookups = snowflake_jobs.snow_lookups(spark, odd)
    assert_same_rows(lookups.select("lookup", "name").collect(),
                     duckdb_rows(odd, snowflake_sql.SNOW_LOOKUP_VALUES_SQL))
    per_lookup = lookups.groupBy("lookup").agg(F.count("*").alias("n"),
                                               F.count_distinct("lookup_id").alias("ids"))
    assert all(r["n"] == r["ids"] for r in per_lookup.collect())


def test_snowflake_fact_without_store_ids(spark, odd):
    fact = snowflake_jobs.snow_fact_sales(spark, odd)
    ids = snowflake_jobs.row_id_assign(spark, odd)
    got = fact.join(ids, "sale_id").select("source_file", "id", "loaded_at", "quantity",
                                           "total_price").collect()
    want = duckdb_rows(odd, """
        WITH d AS (SELECT DISTINCT store_name, store_location, store_city, store_state,
                     store_country, store_phone, store_email FROM sale_records)
        SELECT s.source_file, s.id, s.loaded_at, s.sale_quantity, s.sale_total_price
        FROM sale_records s JOIN d USING (store_name, store_location, store_city,
                                           store_state, store_country, store_phone,
                                           store_email)""")
    assert_same_rows(got, want)


def test_scd1_attributes_and_keys(spark, odd):
    out = snowflake_jobs.scd1_upsert(spark, odd)
    assert_same_rows(out.drop("customer_sk").collect(),
                     duckdb_rows(odd, snowflake_sql.SCD1_UPSERT_ATTRIBUTES_SQL))
    assert out.select("customer_sk").distinct().count() == out.count()


def test_approximate_customers_within_bound(spark, data_sf01):
    approx = {r["customer_country"]: r["customers"] for r in
              star_marts.approx_customers_by_country(spark, data_sf01).collect()}
    exact = {r["customer_country"]: r["customers"] for r in
             star_marts.report_customers_by_country(spark, data_sf01).collect()}
    assert approx.keys() == exact.keys()
    for country, n in exact.items():
        if n < 1000:
            assert approx[country] == n
        else:
            assert abs(approx[country] - n) <= 0.05 * n


def test_sorted_write_order(spark, odd):
    rows = snowflake_jobs.mart_sorted_write(spark, odd).orderBy("row_no").collect()
    names = [r["customer_name"] for r in rows]
    nulls = [n for n in names if n is None]
    assert names[:len(nulls)] == nulls
    rest = [n.encode("utf-8") for n in names[len(nulls):]]
    assert rest == sorted(rest)
    assert [r["row_no"] for r in rows] == list(range(1, len(rows) + 1))


def test_full_refresh_replaces_every_table(spark, small):
    out = star_marts.warehouse_full_refresh(spark, small).collect()
    assert len(out) == 7
    assert all(r["same"] and r["rows_first"] == r["rows_second"] for r in out)


def test_mart_refresh_reports_star_revenue(spark, small):
    out = {r["mart"]: r for r in star_marts.mart_refresh(spark, small).collect()}
    fact = duckdb_rows(small, "SELECT sum(coalesce(sale_total_price, "
                              "product_price * sale_quantity))::DOUBLE FROM sale_records")[0][0]
    for mart in ["mart_sales_by_products", "mart_sales_by_customers", "mart_sales_by_stores",
                 "mart_sales_by_suppliers"]:
        assert abs(out[mart]["revenue"] - fact) < 1e-6 * abs(fact)
    assert out["mart_product_quality"]["revenue"] is None


def _python_csv(content: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(content, newline="")))


def _typed(text, dtype):
    if text is None or text == "" and dtype.typeName() != "string":
        return None
    name = dtype.typeName()
    if name in ("integer", "long"):
        return int(text)
    if name == "decimal":
        return Decimal(text)
    if name == "date":
        if "-" in text:
            return date(*map(int, text.split("-")))
        m, d, y = text.split("/")
        return date(int(y), int(m), int(d))
    return text


def test_strict_load_matches_python_csv_on_accepted_files(spark, small):
    rows = snowflake_jobs.staging_load(spark, small)
    accepted = {r[0] for r in rows.select("source_file").distinct().collect()}
    files = spark.read.parquet(f"{small}/sale_csv_files.parquet").collect()
    want = []
    for f in files:
        if f["file_name"] not in accepted:
            continue
        for rec in _python_csv(f["content"])[1:]:
            want.append(tuple(_typed(v, t) for v, (_, t) in zip(rec, RECORD_COLUMNS))
                        + (f["file_name"],))
    cols = [n for n, _ in RECORD_COLUMNS] + ["source_file"]
    got = rows.select(*cols).collect()
    # The Python reader cannot tell a quoted empty field from an unquoted one; compare
    # with empty text and NULL treated alike.
    norm = [tuple(None if v == "" else v for v in r) for r in got]
    assert_same_rows(norm, [tuple(None if v == "" else v for v in r) for r in want])


def test_messages_match_python_dict_reader(spark, small):
    got = {(r["file_name"], r["record_no"]): json.loads(r["payload"])
           for r in stream_jobs.csv_to_messages(spark, small).collect()}
    files = spark.read.parquet(f"{small}/sale_csv_files.parquet").collect()
    want = {}
    for f in files:
        for i, row in enumerate(csv.DictReader(io.StringIO(f["content"], newline="")), 1):
            want[(f["file_name"], i)] = {("null" if k is None else k): v for k, v in row.items()}
    assert got == want


@pytest.fixture(scope="session")
def data_sf01():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")





def test_snowflake_product_values_without_ids(spark, odd):
    got = snowflake_jobs.snow_dim_product(spark, odd).select(
        "product_id", "name", "price", "quantity", "weight", "description", "rating",
        "reviews", "release_date", "expiry_date").collect()
    assert_same_rows(got, duckdb_rows(odd, snowflake_sql.SNOW_DIM_PRODUCT_VALUES_SQL))


def test_refreshed_marts_equal_direct_marts(spark, odd):
    from starling.operators import marts as M
    from starling.plans.star_build import write_star
    from starling.session import scratch_path
    root = scratch_path(spark, "t-refresh")
    sales = spark.read.parquet(f"{odd}/sale_records.parquet")
    paths = write_star(spark, sales, f"{root}/star")
    written = star_marts.refresh_marts(spark, paths, root)
    for mart, (builder, _, _) in M.MARTS.items():
        direct = builder(M.with_revenue(sales))
        stored = spark.read.parquet(written[mart]).select(*direct.columns)
        assert_same_rows(stored.collect(), direct.collect())
