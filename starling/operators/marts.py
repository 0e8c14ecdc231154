"""The six sales marts: grouped revenue, units and rating aggregates.

Each mart takes a sales-shaped frame: one row per sale with the grouping attributes and a
`revenue` column (the sale total after the price × quantity fallback). That frame is either
the staging table itself or the star fact joined to the dimensions it needs; both give the
same rows. Sums are taken exactly in decimal and converted to double only at the output; means
are the exact sum divided by the count, so results do not depend on summation order.
All aggregates are built-in and split into partial (map-side) and final steps, so a hot group
is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import full_name, revenue

REVENUE = "revenue"


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add the `revenue` column to raw staging rows."""
    return sales.withColumn(REVENUE, revenue())


def _sum_double(col: str) -> Column:
    return F.sum(col).cast("double")


def _mean(col: str) -> Column:
    return F.sum(col).cast("double") / F.count(col)


def mart_sales_by_products(sales: DataFrame) -> DataFrame:
    """Revenue, units and rating per product name and category.

    `review_count` counts sales with a rating (not the product's review counter), and the mean
    rating weighs each sale, so a product sold often weighs more.
    """
    return sales.groupBy("product_name", "product_category").agg(
        _sum_double(REVENUE).alias("total_revenue"),
        F.sum("sale_quantity").cast("long").alias("total_quantity"),
        _mean("product_rating").alias("avg_rating"),
        F.count("product_rating").alias("review_count"),
    )


def mart_sales_by_customers(sales: DataFrame) -> DataFrame:
    """Spending per customer display name and country; namesakes merge."""
    named = sales.withColumn("customer_name",
                             full_name("customer_first_name", "customer_last_name"))
    return named.groupBy("customer_name", "customer_country").agg(
        _sum_double(REVENUE).alias("total_purchases"),
        F.count(F.lit(1)).alias("num_orders"),
        _mean(REVENUE).alias("avg_order_value"),
        F.count_distinct("customer_pet_type").alias("pet_types_count"),
    )


def mart_sales_by_time(sales: DataFrame) -> DataFrame:
    """Revenue, sales count and average sale per calendar month; undated sales are left out."""
    return (sales.where(F.col("sale_date").isNotNull())
            .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(_sum_double(REVENUE).alias("monthly_revenue"),
                 F.count(F.lit(1)).alias("num_orders"),
                 _mean(REVENUE).alias("avg_order_amount")))


def mart_sales_by_stores(sales: DataFrame) -> DataFrame:
    """Revenue, sales count and average sale per store name, city and country."""
    return sales.groupBy("store_name", "store_city", "store_country").agg(
        _sum_double(REVENUE).alias("total_revenue"),
        F.count(F.lit(1)).alias("num_orders"),
        _mean(REVENUE).alias("avg_order_value"),
    )


def mart_sales_by_suppliers(sales: DataFrame) -> DataFrame:
    """Revenue and revenue per unit sold per supplier name and country.

    avg_price is the ratio of the two sums (not the mean list price); NULL when no units.
    """
    return (sales.groupBy("supplier_name", "supplier_country")
            .agg(F.sum(REVENUE).alias("_rev"), F.sum("sale_quantity").alias("_qty"))
            .select("supplier_name", "supplier_country",
                    F.col("_rev").cast("double").alias("total_revenue"),
                    F.when(F.col("_qty") != 0,
                           F.col("_rev").cast("double") / F.col("_qty").cast("double"))
                    .alias("avg_price")))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL for fewer than two rows or
    zero variance instead of an error."""
    x, y = x.cast("double"), y.cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def mart_product_quality(sales: DataFrame) -> DataFrame:
    """Rating, rated-sale count, units sold and the rating-to-quantity correlation per name."""
    return sales.groupBy("product_name").agg(
        _mean("product_rating").alias("avg_rating"),
        F.count("product_rating").alias("review_count"),
        F.sum("sale_quantity").cast("long").alias("sales_volume"),
        safe_corr(F.col("product_rating"), F.col("sale_quantity"))
        .alias("rating_sales_correlation"),
    )


# Each mart with its builder, the column its revenue is read from and its storage sort key.
MARTS = {
    "mart_sales_by_products": (mart_sales_by_products, "total_revenue", ["product_name"]),
    "mart_sales_by_customers": (mart_sales_by_customers, "total_purchases", ["customer_name"]),
    "mart_sales_by_time": (mart_sales_by_time, "monthly_revenue", ["year", "month"]),
    "mart_sales_by_stores": (mart_sales_by_stores, "total_revenue", ["store_name"]),
    "mart_sales_by_suppliers": (mart_sales_by_suppliers, "total_revenue", ["supplier_name"]),
    "mart_product_quality": (mart_product_quality, None, ["product_name"]),
}


# ---- marts from a star fact pre-aggregated per dimension key --------------------------------
#
# A star fact holds keys, not attributes. Joining the whole fact to a dimension before
# grouping would shuffle every sale; instead the fact is first reduced to one row per key
# (sums and counts, combined map-side), and only that key-level result is joined to the
# dimension and regrouped by the display attributes. Every aggregate of the marts
# decomposes over keys, and a key maps to exactly one dimension row.

def key_totals(fact: DataFrame, key: str) -> DataFrame:
    """One row per dimension key with the sums and counts the sales marts need."""
    return fact.groupBy(key).agg(
        F.sum(REVENUE).alias("_rev"),
        F.count(REVENUE).alias("_rev_n"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("sale_quantity").alias("_qty"),
        F.sum("product_rating").alias("_rating"),
        F.count("product_rating").alias("_rating_n"))


def pair_sums(x: str, y: str) -> list[Column]:
    """Exact sums over the rows where both columns are present, from which correlations of any
    union of groups follow."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.col(x), F.col(y).cast("decimal(10,0)")
    return [F.sum(F.when(both, value)).alias(name) for name, value in
            (("_x", a), ("_y", b), ("_xx", a * a), ("_yy", b * b), ("_xy", a * b))] + [
            F.count_if(both).alias("_pairs")]


def quality_totals(fact: DataFrame, key: str) -> DataFrame:
    """One row per dimension key with what the quality mart needs."""
    return fact.groupBy(key).agg(
        F.sum("sale_quantity").alias("_qty"), F.sum("product_rating").alias("_rating"),
        F.count("product_rating").alias("_rating_n"), *pair_sums("product_rating", "sale_quantity"))


def quality_from_totals(totals: DataFrame) -> DataFrame:
    """The quality mart from key totals. The correlation is NULL for fewer than two pairs or zero
    variance."""
    sums = {name: F.sum(name).cast("decimal(32,4)") for name in ("_x", "_y", "_xx", "_yy", "_xy")}
    pairs = F.sum("_pairs").cast("decimal(20,0)")

    def spread(product: str, one: str, other: str) -> Column:
        # Exact up to the last step, so equal values give exactly zero.
        return (pairs * sums[product] - sums[one] * sums[other]).cast("double")

    return totals.groupBy("product_name").agg(
        _regroup_mean("_rating", "_rating_n").alias("avg_rating"),
        F.sum("_rating_n").cast("long").alias("review_count"),
        F.sum("_qty").cast("long").alias("sales_volume"),
        F.try_divide(spread("_xy", "_x", "_y"), F.sqrt(spread("_xx", "_x", "_x"))
                     * F.sqrt(spread("_yy", "_y", "_y"))).alias("rating_sales_correlation"))


def _regroup_mean(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(count))


def products_from_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("product_name", "product_category").agg(
        F.sum("_rev").cast("double").alias("total_revenue"),
        F.sum("_qty").cast("long").alias("total_quantity"),
        _regroup_mean("_rating", "_rating_n").alias("avg_rating"),
        F.sum("_rating_n").cast("long").alias("review_count"))


def customers_from_totals(totals: DataFrame) -> DataFrame:
    named = totals.withColumn("customer_name",
                              full_name("customer_first_name", "customer_last_name"))
    return named.groupBy("customer_name", "customer_country").agg(
        F.sum("_rev").cast("double").alias("total_purchases"),
        F.sum("_n").cast("long").alias("num_orders"),
        _regroup_mean("_rev", "_rev_n").alias("avg_order_value"),
        F.count_distinct("customer_pet_type").alias("pet_types_count"))


def time_from_totals(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("sale_date").isNotNull())
            .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(F.sum("_rev").cast("double").alias("monthly_revenue"),
                 F.sum("_n").cast("long").alias("num_orders"),
                 _regroup_mean("_rev", "_rev_n").alias("avg_order_amount")))


def stores_from_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("store_name", "store_city", "store_country").agg(
        F.sum("_rev").cast("double").alias("total_revenue"),
        F.sum("_n").cast("long").alias("num_orders"),
        _regroup_mean("_rev", "_rev_n").alias("avg_order_value"))


def suppliers_from_totals(totals: DataFrame) -> DataFrame:
    return (totals.groupBy("supplier_name", "supplier_country")
            .agg(F.sum("_rev").alias("_r"), F.sum("_qty").alias("_q"))
            .select("supplier_name", "supplier_country",
                    F.col("_r").cast("double").alias("total_revenue"),
                    F.when(F.col("_q") != 0,
                           F.col("_r").cast("double") / F.col("_q").cast("double"))
                    .alias("avg_price")))


# Mart → (dimension it needs, builder over that dimension's key totals).
MARTS_FROM_TOTALS = {
    "mart_sales_by_products": ("product", products_from_totals),
    "mart_sales_by_customers": ("customer", customers_from_totals),
    "mart_sales_by_time": ("date", time_from_totals),
    "mart_sales_by_stores": ("store", stores_from_totals),
    "mart_sales_by_suppliers": ("supplier", suppliers_from_totals),
}
