"""Reports over the marts: rankings, shares, rollups and period comparisons.

Rankings order by the measure descending with NULL measures last and break ties on the
grouping columns ascending (NULL first, text by code point). A top-k is a bounded
`orderBy().limit(k)`, which Spark runs as a per-partition top-k followed by a merge of at most
k rows per partition. Windows without a partition column are used only on aggregated rows
whose count is bounded by the number of groups (months, countries), never on sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.marts import REVENUE


def top_k(mart: DataFrame, measure: str, group_cols: Sequence[str], k: int,
          output: Sequence[str]) -> DataFrame:
    """The k best groups by `measure`, numbered by `rank` 1..k."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in group_cols]
    best = mart.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       *output)


def report_top_products(products_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_k(products_mart, "total_quantity", ["product_name", "product_category"], k,
                 ["product_name", "product_category", "total_quantity", "total_revenue"])


def report_top_customers(customers_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_k(customers_mart, "total_purchases", ["customer_name", "customer_country"], k,
                 ["customer_name", "customer_country", "total_purchases", "num_orders"])


def report_top_stores(stores_mart: DataFrame, k: int = 5) -> DataFrame:
    return top_k(stores_mart, "total_revenue", ["store_name", "store_city", "store_country"], k,
                 ["store_name", "store_city", "store_country", "total_revenue", "num_orders"])


def report_top_suppliers(suppliers_mart: DataFrame, k: int = 5) -> DataFrame:
    return top_k(suppliers_mart, "total_revenue", ["supplier_name", "supplier_country"], k,
                 ["supplier_name", "supplier_country", "total_revenue", "avg_price"])


def report_category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per product category (sales-shaped input with a `revenue` column)."""
    return sales.groupBy("product_category").agg(
        F.sum(REVENUE).cast("double").alias("revenue"))


def _with_share(frame: DataFrame, value: str) -> DataFrame:
    total = F.sum(value).over(Window.partitionBy())
    return frame.withColumn("share", F.try_divide(F.col(value).cast("double"),
                                                  total.cast("double")))


def report_supplier_countries(sales: DataFrame) -> DataFrame:
    """Revenue per supplier country and its share of all revenue."""
    per_country = sales.groupBy("supplier_country").agg(F.sum(REVENUE).alias("_rev"))
    return _with_share(per_country, "_rev").select(
        "supplier_country", F.col("_rev").cast("double").alias("revenue"), "share")


CUSTOMER_IDENTITY = ["customer_first_name", "customer_last_name", "customer_email"]


def report_customers_by_country(sales: DataFrame) -> DataFrame:
    """Distinct customers (first name, last name, email; NULLs equal) per country, and share.

    A customer counts under every country it appears with. Deduplicating the
    (identity, country) pairs first lets the map-side aggregate shrink hot groups.
    """
    pairs = sales.select("customer_country", *CUSTOMER_IDENTITY).distinct()
    per_country = pairs.groupBy("customer_country").agg(F.count(F.lit(1)).alias("customers"))
    return _with_share(per_country, "customers")


def approx_customers_by_country(sales: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct customers per country from a mergeable theta sketch.

    The sketch keeps exact 64-bit hashes until it holds 2^lg_nom_entries of them, so small
    countries are counted exactly; above that the relative standard error is about
    1 / sqrt(2^lg_nom_entries) (0.8% at the default). The sketch is a fixed-size partial
    aggregate, so every task ships at most one small sketch per country to the shuffle.
    """
    ident = F.xxhash64(*[x for c in CUSTOMER_IDENTITY for x in (F.isnull(c), F.col(c))])
    per_country = sales.groupBy("customer_country").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(ident, lg_nom_entries))
        .cast("long").alias("customers"))
    return _with_share(per_country, "customers")


def report_sales_trends(time_sales: DataFrame) -> DataFrame:
    """Revenue and sales count per month and per year (dated sales only).

    One rollup over (year, month) gives both levels in a single aggregation.
    """
    dated = (time_sales.where(F.col("sale_date").isNotNull())
             .withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")}))
    rolled = dated.rollup("year", "month").agg(
        F.sum(REVENUE).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.grouping_id("year", "month").alias("_gid"))
    return (rolled.where(F.col("_gid") < 3)
            .select(F.when(F.col("_gid") == 0, "month").otherwise("year").alias("level"),
                    "year", "month", "revenue", "orders"))


def report_period_comparison(time_mart: DataFrame) -> DataFrame:
    """Each month's revenue against the previous calendar month and a year earlier.

    The window ranges over a month index, so a missing month gives NULL rather than the
    revenue of an older month (which `lag` would return).
    """
    idx = (F.col("year") * 12 + F.col("month") - 1).cast("long")
    w = Window.orderBy("_idx")
    frame = time_mart.withColumn("_idx", idx)
    prev_m = F.first("monthly_revenue").over(w.rangeBetween(-1, -1))
    prev_y = F.first("monthly_revenue").over(w.rangeBetween(-12, -12))
    return (frame.select("year", "month", F.col("monthly_revenue").alias("revenue"),
                         prev_m.alias("prev_month_revenue"), prev_y.alias("prev_year_revenue"))
            .withColumn("mom_change", F.col("revenue") - F.col("prev_month_revenue"))
            .withColumn("yoy_change", F.col("revenue") - F.col("prev_year_revenue")))


def report_sales_by_geography(sales: DataFrame) -> DataFrame:
    """Revenue and sales count per store city, per country and overall (one rollup)."""
    rolled = sales.rollup("store_country", "store_city").agg(
        F.sum(REVENUE).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.grouping_id("store_country", "store_city").alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "store_country", "store_city", "revenue",
                         "orders")


def report_rating_extremes(quality_mart: DataFrame) -> DataFrame:
    """Product names whose mean rating equals the maximum or the minimum, ties kept."""
    rated = quality_mart.where(F.col("avg_rating").isNotNull())
    bounds = rated.agg(F.max("avg_rating").alias("highest"), F.min("avg_rating").alias("lowest"))
    sides = bounds.select(F.expr("stack(2, 'highest', highest, 'lowest', lowest)")
                          .alias("side", "_value"))
    # A two-row side: broadcasting it is bounded by construction.
    joined = rated.join(F.broadcast(sides), rated["avg_rating"] == sides["_value"])
    return joined.select("side", "product_name", "avg_rating")


def report_most_reviewed(dim_product: DataFrame, k: int = 10) -> DataFrame:
    """Product names with the most reviews, summing `product_reviews` over distinct variants."""
    per_name = dim_product.groupBy("product_name").agg(
        F.sum("product_reviews").cast("long").alias("reviews"))
    return top_k(per_name, "reviews", ["product_name"], k, ["product_name", "reviews"])
