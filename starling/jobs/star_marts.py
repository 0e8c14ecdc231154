"""Star schema, marts and reports as jobs over a folder of input tables.

Every function takes the session and the folder holding the input tables and returns a lazy
DataFrame (or, for jobs that write tables, a small summary of what was written).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.columns import cast_columns as cast_to_working_types
from starling.functions.columns import full_name as full_name_expr
from starling.functions.columns import revenue
from starling.functions.keys import surrogate_key_assign as dense_keys
from starling.operators import marts as M
from starling.operators import reports as R
from starling.operators.star import (CUSTOMER, PRODUCT, SELLER, STAR_DIMENSIONS, STORE,
                                     SUPPLIER, dimension_variant_audit as variant_audit,
                                     star_dim_date as date_dimension, star_dimension,
                                     star_fact_sales as narrow_star_fact,
                                     star_fanout as fanout,
                                     star_fact_sales_partial as partial_fact)
from starling.plans.star_build import STAR_TABLES, checked_dimension, write_star
from starling.plans.star_increment import finished_runs, load_increment
from starling.schema import STORE_ATTRS
from starling.session import scratch_path
from starling.sources.sinks import sorted_write
from starling.sources.csv_load import store_exports
from starling.sources.tables import sale_csv_files, sale_records


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sale_records(spark, folder)


def _sales_with_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return M.with_revenue(_sales(spark, folder))


# ---- transforms -------------------------------------------------------------------------

def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows in the star job's working types (money and rating as double)."""
    return cast_to_working_types(_sales(spark, folder))


def total_price_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale's total, filled with price × quantity where missing."""
    return _sales(spark, folder).select("source_file", "id", "loaded_at",
                                        revenue().alias("sale_total_price"))


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Display names for every distinct (first name, last name) pair."""
    pairs = _sales(spark, folder).select("customer_first_name", "customer_last_name").distinct()
    return pairs.withColumn("customer_name",
                            full_name_expr("customer_first_name", "customer_last_name"))


def surrogate_key_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Dense store keys 1..n in attribute order, independent of partitioning."""
    stores = _sales(spark, folder).select(*STORE_ATTRS).distinct()
    return dense_keys(stores, STORE_ATTRS, "store_key")


# ---- star dimensions and fact ---------------------------------------------------------------

def _dimension(spark: SparkSession, folder: str, spec) -> DataFrame:
    path = os.path.join(scratch_path(spark, "star"), f"dim_{spec.name}")
    checked_dimension(_sales(spark, folder), spec, path)
    return spark.read.parquet(path)


def star_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, CUSTOMER)


def star_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, SELLER)


def star_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, PRODUCT)


def star_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, SUPPLIER)


def star_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, STORE)


def star_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return date_dimension(_sales(spark, folder))


def star_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per sale, keys matched on all attributes."""
    paths = write_star(spark, _sales(spark, folder), scratch_path(spark, "star"))
    return spark.read.parquet(paths["fact_sales"])


def star_fact_sales_partial(spark: SparkSession, folder: str) -> DataFrame:
    """The partial-key fact that repeats a sale once per matching dimension variant."""
    sales = _sales(spark, folder)
    dims = {spec.name: star_dimension(sales, spec).checkpoint(eager=True)
            for spec in STAR_DIMENSIONS}
    return partial_fact(sales, dims, date_dimension(sales))


def dimension_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per star dimension, how many partial keys match several variants."""
    sales = _sales(spark, folder)
    dims = {spec.name: star_dimension(sales, spec) for spec in STAR_DIMENSIONS}
    return variant_audit(dims)


def star_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per star dimension: sales, and the facts and revenue that partial-key joins make of them."""
    return fanout(_sales(spark, folder))


def star_incremental_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the staging rows year by year (of loading) into a stored star; report what each run
    added and each table's rows after it."""
    target, sales = target or scratch_path(spark, "star-increments"), _sales(spark, folder)
    year = F.year("loaded_at")
    for row in sales.select(year.alias("year")).distinct().orderBy("year").collect():
        load_increment(spark, sales.where(year == row["year"]), target, row["year"])
    runs = finished_runs(spark, target)
    if runs is None:
        return spark.createDataFrame([], "load_year int, table_name string, rows_added long, rows_total long")
    # A handful of rows: one for each run and table.
    so_far = Window.partitionBy("table_name").orderBy("run")
    return runs.select(F.col("run").alias("load_year"), "table_name", "rows_added",
                       F.sum("rows_added").over(so_far).alias("rows_total"))


def star_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build and overwrite the seven star tables; report each table's row count."""
    target = target or scratch_path(spark, "star")
    paths = write_star(spark, _sales(spark, folder), target)
    return _table_counts(spark, paths)


def _table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    frames = [spark.read.parquet(p).agg(F.lit(name).alias("table_name"),
                                        F.count(F.lit(1)).alias("rows"))
              for name, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star twice into one target; show each reload replaces every table."""
    target = scratch_path(spark, "refresh")
    sales = _sales(spark, folder)
    first = write_star(spark, sales, target)
    snapshot = {name: spark.read.parquet(p).checkpoint(eager=True) for name, p in first.items()}
    second = write_star(spark, sales, target)
    rows = []
    for name in STAR_TABLES:
        before, after = snapshot[name], spark.read.parquet(second[name])
        same = before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
        rows.append((name, before.count(), after.count(), same))
    return spark.createDataFrame(
        rows, "table_name string, rows_first bigint, rows_second bigint, same boolean")


# ---- marts -------------------------------------------------------------------------------

def _stored_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A mart built from the staging rows, stored by its sort key and read back."""
    builder, _, sort_key = M.MARTS[name]
    path = os.path.join(scratch_path(spark, "mart"), name)
    sorted_write(builder(_sales_with_revenue(spark, folder)), path, sort_key)
    return spark.read.parquet(path)


def mart_sales_by_products(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_mart(spark, folder, "mart_sales_by_products")


def mart_sales_by_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_mart(spark, folder, "mart_sales_by_customers")


def mart_sales_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_mart(spark, folder, "mart_sales_by_time")


def mart_sales_by_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_mart(spark, folder, "mart_sales_by_stores")


def mart_sales_by_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_mart(spark, folder, "mart_sales_by_suppliers")


def mart_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_mart(spark, folder, "mart_product_quality")


def mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star, then write the six marts from it, each sorted by its sort key."""
    root = scratch_path(spark, "marts")
    paths = write_star(spark, _sales(spark, folder), os.path.join(root, "star"))
    return mart_summary(spark, refresh_marts(spark, paths, root))


def mart_summary(spark: SparkSession, marts: dict[str, str]) -> DataFrame:
    """Rows and revenue of each written mart."""
    rows = []
    for mart, (_, revenue_col, _) in M.MARTS.items():
        # Whole cents held as doubles are added exactly.
        rev = (F.sum(F.col(revenue_col).cast("decimal(28,2)")).cast("double") if revenue_col
               else F.lit(None).cast("double"))
        rows.append(spark.read.parquet(marts[mart]).agg(
            F.lit(mart).alias("mart"), F.count(F.lit(1)).alias("rows"), rev.alias("revenue")))
    return reduce(DataFrame.union, rows)


def exports_to_marts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the CSV exports into staging, build the star from staging and the marts from the star;
    report rows and revenue of every written table.

    Each layer is stored and read back by the next. Rejected exports are listed in the table
    `rejected`. A rerun with the same target replaces all tables.
    """
    root = target or scratch_path(spark, "exports")
    staging, _ = store_exports(spark, sale_csv_files(spark, folder), root, "overwrite")
    paths = write_star(spark, staging, os.path.join(root, "star"))
    marts = mart_summary(spark, refresh_marts(spark, paths, os.path.join(root, "marts")))
    total, count = F.sum("sale_total_price").cast("double"), F.count(F.lit(1))
    rows = [staging.agg(F.lit("staging"), F.lit("staging"), count, total)]
    for name, path in paths.items():
        rows.append(spark.read.parquet(path).agg(
            F.lit("star"), F.lit(name), count, total if name == "fact_sales" else F.lit(None).cast("double")))
    rows.append(marts.select(F.lit("mart"), "mart", "rows", "revenue"))
    return reduce(DataFrame.union, rows).toDF("layer", "table_name", "rows", "revenue")


def refresh_marts(spark: SparkSession, paths: dict[str, str], root: str) -> dict[str, str]:
    """Write the six marts from the written star tables; return their paths.

    Each aggregates the fact per dimension key first and joins only those key totals to the
    dimension, so the fact is never shuffled into a join.
    """
    fact = spark.read.parquet(paths["fact_sales"]).withColumnRenamed("sale_total_price",
                                                                    M.REVENUE)
    out = {}
    for mart, (_, _, sort_key) in M.MARTS.items():
        if mart in M.MARTS_FROM_TOTALS:
            dim_name, builder = M.MARTS_FROM_TOTALS[mart]
            key = f"{dim_name}_key"
            dim = spark.read.parquet(paths[f"dim_{dim_name}"])
            if dim_name == "date":
                dim = dim.select("date_key", "sale_date")
            else:
                dim = dim.drop("product_rating")
            frame = builder(M.key_totals(fact, key).join(dim, key, "inner"))
        else:
            names = spark.read.parquet(paths["dim_product"]).select("product_key", "product_name")
            frame = M.quality_from_totals(M.quality_totals(fact, "product_key").join(names, "product_key"))
        path = os.path.join(root, mart)
        sorted_write(frame, path, sort_key)
        out[mart] = path
    return out


# ---- reports -------------------------------------------------------------------------------

def report_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_top_products(M.mart_sales_by_products(_sales_with_revenue(spark, folder)))


def report_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_top_customers(M.mart_sales_by_customers(_sales_with_revenue(spark, folder)))


def report_top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_top_stores(M.mart_sales_by_stores(_sales_with_revenue(spark, folder)))


def report_top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_top_suppliers(M.mart_sales_by_suppliers(_sales_with_revenue(spark, folder)))


def report_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_category_revenue(_sales_with_revenue(spark, folder))


def report_supplier_countries(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_supplier_countries(_sales_with_revenue(spark, folder))


def report_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_customers_by_country(_sales(spark, folder))


def approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_customers_by_country(_sales(spark, folder))


def report_sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_sales_trends(_sales_with_revenue(spark, folder))


def report_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_period_comparison(M.mart_sales_by_time(_sales_with_revenue(spark, folder)))


def report_sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_sales_by_geography(_sales_with_revenue(spark, folder))


def report_rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_rating_extremes(M.mart_product_quality(_sales_with_revenue(spark, folder)))


def report_most_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    dim = star_dimension(_sales(spark, folder), PRODUCT)
    return R.report_most_reviewed(dim)


def mart_revenue_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of the star fact against the five sales marts built from it.

    A mart's revenue is a whole number of cents held as a double; it is summed as a decimal, so
    equal revenues differ by exactly 0.
    """
    sales = _sales(spark, folder)
    # Only the fact's revenue is used, so its keys need no dimension check.
    fact = narrow_star_fact(sales)
    with_rev = M.with_revenue(sales)
    sources = [("fact", fact.agg(F.sum("sale_total_price").cast("decimal(38,2)").alias("revenue")))]
    for mart, (builder, col, _) in M.MARTS.items():
        if col is None:
            continue
        sources.append((mart, builder(with_rev).agg(
            F.sum(F.col(col).cast("decimal(28,2)")).alias("revenue"))))
    frames = [df.select(F.lit(name).alias("source"), "revenue") for name, df in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    fact_rev = F.first(F.when(F.col("source") == "fact", F.col("revenue")), ignorenulls=True)
    difference = F.col("revenue") - fact_rev.over(Window.partitionBy())
    return out.select("source", F.col("revenue").cast("double"),
                      difference.cast("double").alias("difference"))
