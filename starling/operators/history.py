"""How customers and revenue developed over time, and staging rows without repeated loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starling.functions.columns import revenue, staging_arrival_order
from starling.schema import CUSTOMER_ATTRS
from starling.session import checkpoint_root


# So many hashes of repeated lines take about 50 MB on each executor.
BROADCAST_LINES = 2_000_000


def loaded_last(sales: DataFrame) -> DataFrame:
    """Per source file and id, the whole row loaded last."""
    latest = sales.groupBy("source_file", "id").agg(
        F.max_by(F.struct(*sales.columns), F.col("loaded_at")).alias("_row"))
    return latest.select("_row.*")


def staging_deduplicate(sales: DataFrame) -> DataFrame:
    """One row per export line (source file and id): the one loaded last, all columns kept.

    Lines of different files stay apart even if they agree in everything else.

    Only rows whose line occurs several times are shuffled; all others stay where they are. Lines
    are told apart by a hash first. If two share one, they merely take the longer way. With very
    many repeated lines, all rows take it.
    """
    checkpoint_root(sales.sparkSession)
    marked = sales.withColumn("_line", F.xxhash64("source_file", "id"))
    repeated = (marked.groupBy("_line").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
                .select("_line").checkpoint(eager=True))
    if repeated.count() > BROADCAST_LINES:
        return loaded_last(sales)
    once, several = (marked.join(F.broadcast(repeated), "_line", how).drop("_line")
                     for how in ("left_anti", "left_semi"))
    return once.unionByName(loaded_last(several))


def customer_history(sales: DataFrame) -> DataFrame:
    """Every version of each customer's attributes, in arrival order, with its time of validity.

    Neighbouring sales with equal attributes are one version; attributes that return after a
    change open a new one. The sales of each load are first reduced to runs of equal attributes, so
    that a customer with very many sales is not sorted in one task.
    """
    attributes = F.struct(*CUSTOMER_ATTRS)

    def runs(order: WindowSpec) -> Column:
        changed = ~attributes.eqNullSafe(F.lag(attributes).over(order))
        return F.sum(changed.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))

    within_load = (Window.partitionBy("customer_id", "loaded_at")
                   .orderBy(*staging_arrival_order()[1:], F.col("source_file")))
    across_loads = Window.partitionBy("customer_id").orderBy("loaded_at", "_run")
    rows = (sales.where(F.col("sale_customer_id").isNotNull())
            .withColumnRenamed("sale_customer_id", "customer_id")
            .withColumn("_run", runs(within_load))
            .groupBy("customer_id", "loaded_at", "_run", *CUSTOMER_ATTRS)
            .agg(F.count(F.lit(1)).alias("_sales"))
            .withColumn("version", runs(across_loads).cast("int")))
    versions = rows.groupBy("customer_id", "version", *CUSTOMER_ATTRS).agg(
        F.min("loaded_at").alias("valid_from"), F.sum("_sales").alias("sales"))
    following = Window.partitionBy("customer_id").orderBy("version")
    valid_to = F.lead("valid_from").over(following)
    return versions.select("customer_id", "version", *CUSTOMER_ATTRS, "valid_from",
                           valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
                           "sales")


def revenue_restatement(sales: DataFrame) -> DataFrame:
    """Per month and load: the sales and revenue the load added to the month, and the totals a
    report made right after it would have shown. Undated sales are left out."""
    loads = (sales.where(F.col("sale_date").isNotNull())
             .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                      "loaded_at")
             .agg(F.count(F.lit(1)).alias("added_sales"),
                  F.coalesce(F.sum(revenue()), F.lit(0)).cast("decimal(38,2)")
                  .alias("added_revenue")))
    so_far = (Window.partitionBy("year", "month").orderBy("loaded_at")
              .rowsBetween(Window.unboundedPreceding, 0))
    return loads.withColumns({
        "sales_to_date": F.sum("added_sales").over(so_far),
        "revenue_to_date": F.sum("added_revenue").over(so_far).cast("decimal(38,2)")})


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in each later month,
    their share of the cohort, and what they spend.

    Sales are first reduced to one row per customer and month, so a customer with very many
    sales is no larger than any other afterwards.
    """
    months = (sales.where(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
              .groupBy("sale_customer_id", F.trunc("sale_date", "month").alias("_month"))
              .agg(F.sum(revenue()).alias("_revenue")))
    cohort = F.min("_month").over(Window.partitionBy("sale_customer_id"))
    grouped = (months.withColumn("cohort_month", cohort)
               .groupBy("cohort_month", F.months_between("_month", "cohort_month").cast("int")
                        .alias("months_later"))
               .agg(F.count(F.lit(1)).alias("customers"),
                    F.sum("_revenue").cast("decimal(38,2)").alias("revenue")))
    # All customers of a cohort buy in its first month.
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))
    return grouped.select("cohort_month", "months_later", "customers",
                          (F.col("customers") / everyone).alias("share"), "revenue")
