"""Snowflake model, merges, constraint checks, loaders and table sinks as jobs over a folder."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import file_number, staging_arrival_order
from starling.functions.keys import row_id_assign as number_rows
from starling.operators import checks as C
from starling.operators import marts as M
from starling.operators import snowflake as S
from starling.operators.merge import first_per_key
from starling.operators.merge import insert_if_absent as merge_insert_if_absent
from starling.operators.merge import scd1_upsert as merge_scd1_upsert
from starling.operators.star import star_fact_sales as narrow_star_fact
from starling.schema import CUSTOMER_ATTRS, STORE_ATTRS
from starling.session import scratch_path
from starling.sources.csv_load import lenient_report, load_lenient, load_strict, store_exports
from starling.sources.sinks import (append_table, overwrite_table, publish_version,
                                    published_version, read_in_storage_order, sorted_write)
from starling.sources.tables import parallel_range_scan, sale_csv_files, sale_records

# The split between the existing customer table and newly loaded rows in the merge jobs.
MERGE_CUTOFF = datetime(2022, 1, 1, tzinfo=timezone.utc)
ROW_IDS = ["source_file", "id", "loaded_at"]
# Columns the snowflake tables declare NOT NULL (primary keys and names).
REQUIRED = ["sale_customer_id", "sale_seller_id", "sale_product_id", "product_name",
            "store_name", "supplier_name"]


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sale_records(spark, folder)


# ---- snowflake tables ----------------------------------------------------------------------

def snow_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return S.snow_lookups(_sales(spark, folder))


def snow_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return S.snow_dim_supplier(_sales(spark, folder))


def snow_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return S.snow_dim_store(_sales(spark, folder))


def snow_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return S.snow_dim_customer(_sales(spark, folder), staging_arrival_order())


def snow_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return S.snow_dim_seller(_sales(spark, folder), staging_arrival_order())


def snow_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    sales = _sales(spark, folder)
    return S.snow_dim_product(sales, staging_arrival_order(), S.snow_dim_supplier(sales),
                              S.snow_lookups(sales))


def _numbered(sales: DataFrame) -> DataFrame:
    return number_rows(sales, staging_arrival_order(), "sale_id")


def snow_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    # Numbering sorts and checkpoints its rows, so they hold only what the fact needs.
    sales = _sales(spark, folder).select(
        *ROW_IDS, *STORE_ATTRS, "sale_date", "sale_customer_id", "sale_seller_id",
        "sale_product_id", "sale_quantity", "sale_total_price")
    return S.snow_fact_sales(_numbered(sales), S.snow_dim_store(sales))


def row_id_assign(spark: SparkSession, folder: str) -> DataFrame:
    """One sale id 1..n across all files in arrival order."""
    rows = _sales(spark, folder).select(*ROW_IDS)
    return number_rows(rows, staging_arrival_order(), "sale_id").select("sale_id", *ROW_IDS)


def star_snowflake_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: sales and revenue kept by the star fact and by the snowflake fact.

    Both facts are tagged and aggregated in one grouping (no join of the two results).
    """
    sales = _sales(spark, folder)
    # Only the fact's date key and revenue are used, so its keys need no dimension check.
    star = narrow_star_fact(sales).select(
        (F.col("date_key") / 10000).cast("int").alias("year"),
        ((F.col("date_key") / 100).cast("int") % 100).alias("month"),
        F.lit(1).alias("_star"), F.col("sale_total_price").alias("_star_rev"),
        F.lit(0).alias("_snow"), F.lit(None).cast("decimal(23,2)").alias("_snow_rev"))
    snow = S.snow_fact_sales(sales.withColumn("sale_id", F.lit(None).cast("long")),
                             S.snow_dim_store(sales)).select(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        F.lit(0).alias("_star"), F.lit(None).cast("decimal(23,2)").alias("_star_rev"),
        F.lit(1).alias("_snow"), F.col("total_price").cast("decimal(23,2)").alias("_snow_rev"))
    both = star.unionByName(snow).groupBy("year", "month").agg(
        F.sum("_star").cast("long").alias("star_sales"),
        F.sum("_star_rev").cast("double").alias("star_revenue"),
        F.sum("_snow").cast("long").alias("snow_sales"),
        F.sum("_snow_rev").cast("double").alias("snow_revenue"))
    return both.withColumn("dropped", F.col("star_sales") - F.col("snow_sales"))


# ---- merges ----------------------------------------------------------------------------------

def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    sales = _sales(spark, folder)
    before = F.col("loaded_at") < F.lit(MERGE_CUTOFF)
    return sales.where(before), sales.where(~before)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Customers loaded before the cutoff, merged with newer ones: unseen ids are added."""
    old, new = _split(spark, folder)
    order = staging_arrival_order()
    target = first_per_key(old, ["sale_customer_id"], CUSTOMER_ATTRS, order)
    merged = merge_insert_if_absent(target, new, ["sale_customer_id"], CUSTOMER_ATTRS, order)
    return merged.withColumnRenamed("sale_customer_id", "customer_id")


def scd1_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Customers upserted in two steps; the last arrival wins and keys stay stable."""
    old, new = _split(spark, folder)
    order = staging_arrival_order()
    key = ["sale_customer_id"]
    step1 = merge_scd1_upsert(None, old, key, CUSTOMER_ATTRS, order, "customer_sk")
    step1 = step1.checkpoint(eager=True)
    step2 = merge_scd1_upsert(step1, new, key, CUSTOMER_ATTRS, order, "customer_sk")
    return step2.select(F.col("sale_customer_id").alias("customer_id"), *CUSTOMER_ATTRS,
                        "customer_sk")


# ---- checks ----------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_not_null(_sales(spark, folder), REQUIRED, ROW_IDS)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_unique(_sales(spark, folder), ["source_file", "id"])


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose product id has no row in the product dimension."""
    sales = _sales(spark, folder)
    fact = S.snow_fact_sales(sales.withColumn("sale_id", F.lit(None).cast("long")),
                             S.snow_dim_store(sales))
    products = S.snow_dim_product(sales, staging_arrival_order(), S.snow_dim_supplier(sales),
                                  S.snow_lookups(sales))
    return C.check_foreign_key(fact, "product_id", products, "product_id")


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_type_bounds(_sales(spark, folder), ROW_IDS)


# ---- loaders ---------------------------------------------------------------------------------

def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Add every CSV export that is accepted whole to a staging table, with the rejected ones
    listed beside it; return the table."""
    return store_exports(spark, sale_csv_files(spark, folder), scratch_path(spark, "staging"))[0]


def staging_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """CSV exports the strict loader rejects, with their first bad line and the number of bad ones."""
    _, rejected = load_strict(sale_csv_files(spark, folder))
    return rejected


def csv_load_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the CSV exports that the lenient loader takes; the report of all files is stored
    beside them."""
    root, files = scratch_path(spark, "lenient"), sale_csv_files(spark, folder)
    overwrite_table(lenient_report(files), os.path.join(root, "report"))
    overwrite_table(load_lenient(files)[0], os.path.join(root, "rows"))
    return spark.read.parquet(os.path.join(root, "rows"))


def csv_lenient_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV export: taken or skipped by the lenient loader, and why."""
    return lenient_report(sale_csv_files(spark, folder))


def staging_scan(spark: SparkSession, folder: str, column: str = "id",
                 slices: int = 4) -> DataFrame:
    """The whole staging table read as parallel range slices of a numeric column.

    Each slice is itself a Parquet scan split into many tasks, so a few slices already keep
    every core busy; the count stays small because a slice re-reads row groups whose value
    range overlaps it (min/max statistics skip only what the column's clustering allows).
    """
    path = os.path.join(folder, "sale_records.parquet")
    bounds = spark.read.parquet(path).agg(F.min(column), F.max(column)).first()
    lower, upper = (bounds[0] or 0), (bounds[1] or 0) + 1
    return parallel_range_scan(spark, path, column, lower, upper, slices)


# ---- snowflake pipeline ------------------------------------------------------------------

SNOW_TABLES = [*S.LOOKUPS, "dim_supplier", "dim_store", "dim_customer", "dim_seller", "dim_product",
               "fact_sales"]

# Foreign key column → parent table, for each child table.
FOREIGN_KEYS = {
    "fact_sales": {"customer_id": "dim_customer", "seller_id": "dim_seller",
                   "product_id": "dim_product", "store_id": "dim_store"},
    "dim_product": {"supplier_id": "dim_supplier",
                    **{id_col: name for name, (_, id_col) in S.LOOKUPS.items()}},
}


def build_snowflake(staging: DataFrame) -> dict[str, DataFrame]:
    """The twelve tables, each with its primary key first."""
    order = [F.col("sale_id")]
    lookups = S.snow_lookups(staging).checkpoint(eager=True)
    supplier = S.snow_dim_supplier(staging).checkpoint(eager=True)
    store = S.snow_dim_store(staging).checkpoint(eager=True)
    return {**{name: S.lookup_table(lookups, name) for name in S.LOOKUPS},
            "dim_supplier": supplier, "dim_store": store,
            "dim_customer": S.snow_dim_customer(staging, order).checkpoint(eager=True),
            "dim_seller": S.snow_dim_seller(staging, order).checkpoint(eager=True),
            "dim_product": S.snow_dim_product(staging, order, supplier, lookups).checkpoint(eager=True),
            "fact_sales": S.snow_fact_sales(staging, store).checkpoint(eager=True)}


def judged_rows(tables: dict[str, DataFrame], nameless_suppliers: DataFrame) -> DataFrame:
    """Every row of the twelve tables as table_name, key, stored and bad.

    A row is bad if its key is NULL or repeated, its name is NULL, its name is repeated in a
    lookup, or a non-NULL foreign key is missing from its parent. Each kind of check runs once
    over all tables stacked together. `nameless_suppliers` could not be stored: they are bad rows
    of the supplier table.
    """
    has_name = [n for n in SNOW_TABLES if "name" in tables[n].columns]
    rows = reduce(DataFrame.union, [
        t.select(F.lit(n).alias("table_name"), F.col(t.columns[0]).cast("long").alias("key"),
                 (F.col("name") if n in has_name else F.lit("")).alias("name"), F.lit(True).alias("stored"))
        for n, t in tables.items()])
    rows = rows.union(nameless_suppliers.select(F.lit("dim_supplier"), F.lit(None).cast("long"),
                                                F.lit(None).cast("string"), F.lit(False)))
    links = reduce(DataFrame.union, [
        tables[child].select(F.lit(child).alias("table_name"), F.col(tables[child].columns[0]).alias("key"),
                             F.inline(F.array(*[F.struct(F.lit(parent).alias("parent"), F.col(fk).alias("link"))
                                                for fk, parent in keys.items()])))
        for child, keys in FOREIGN_KEYS.items()]).where("link is not null")
    parents = rows.select(F.col("table_name").alias("parent"), F.col("key").alias("link"))
    # The distinct links are few, and those without a parent fewer still.
    missing = links.select("parent", "link").distinct().join(parents, ["parent", "link"], "left_anti")
    pair = ["table_name", "key"]
    repeated_names = C.check_unique(rows.where(F.col("table_name").isin(list(S.LOOKUPS))), ["table_name", "name"])
    bad = (links.join(missing, ["parent", "link"], "left_semi").select(*pair)
           .union(C.check_unique(rows, pair).select(*pair))
           .union(rows.join(repeated_names, ["table_name", "name"], "left_semi").select(*pair))
           .distinct().withColumn("broken", F.lit(True)))
    return rows.join(bad, pair, "left").select(*pair, "stored", (
        F.isnull("key") | F.isnull("name") | F.coalesce("broken", F.lit(False))).alias("bad"))


def snowflake_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Reload staging from the CSV exports, build the twelve tables, check, publish or not."""
    target = target or scratch_path(spark, "snowflake")
    staging, _ = load_lenient(sale_csv_files(spark, folder), with_position=True)
    order = [F.col("_loaded_at"), file_number("source_file"), F.col("_line")]
    # Numbering has checkpointed the rows already.
    staging = number_rows(staging, order, "sale_id").drop("_loaded_at", "_line")
    nameless = S.snow_dim_supplier_rows(staging).where("name is null")
    return publish_checked(spark, build_snowflake(staging), nameless, target)


def publish_checked(spark: SparkSession, tables: dict[str, DataFrame], nameless_suppliers: DataFrame,
                    target: str) -> DataFrame:
    """Publish all tables if no row breaks a constraint, else none; report rows and violations."""
    judged = judged_rows(tables, nameless_suppliers).checkpoint(eager=True)
    counts = {row["table_name"]: row for row in judged.groupBy("table_name").agg(
        F.count_if("stored").alias("rows"), F.count_if("bad").alias("violations")).collect()}
    ok = not any(row["violations"] for row in counts.values())
    if ok:
        publish_version(spark, tables, target, (published_version(spark, target) or 0) + 1)
    else:
        # The violating rows are kept beside the last published version.
        overwrite_table(judged.where("bad").select("table_name", "key"), os.path.join(target, "_violations"))
    rows = [(n, counts[n]["rows"], counts[n]["violations"], ok) if n in counts else (n, 0, 0, ok)
            for n in SNOW_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows bigint, violations bigint, published boolean")


# ---- sinks -------------------------------------------------------------------------------------

def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct store rows to a new table, then replace it with the same rows."""
    rows = _sales(spark, folder).select(*STORE_ATTRS).distinct()
    path = os.path.join(scratch_path(spark, "overwrite"), "stores")
    overwrite_table(rows, path)
    overwrite_table(rows, path)
    return spark.read.parquet(path)


def table_append_batched(spark: SparkSession, folder: str) -> DataFrame:
    """Append the monthly mart twice to an existing empty table in batches of 1,000 rows."""
    mart = M.mart_sales_by_time(M.with_revenue(_sales(spark, folder)))
    path = os.path.join(scratch_path(spark, "append"), "mart_sales_by_time")
    mart.limit(0).write.mode("overwrite").parquet(path)
    append_table(mart, path, 1000)
    append_table(mart, path, 1000)
    return spark.read.parquet(path)


def mart_sorted_write(spark: SparkSession, folder: str) -> DataFrame:
    """The customers mart stored sorted by name, read back in storage order."""
    mart = M.mart_sales_by_customers(M.with_revenue(_sales(spark, folder)))
    path = os.path.join(scratch_path(spark, "sorted"), "mart_sales_by_customers")
    sorted_write(mart, path, ["customer_name"])
    out = read_in_storage_order(spark, path)
    return out.select("row_no", *mart.columns)
