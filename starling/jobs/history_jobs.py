"""Jobs over the staging table that follow customers, revenue and loads through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import customers as C
from starling.operators import history as H
from starling.sources.tables import sale_records


def staging_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table with every export line once, as loaded last."""
    return H.staging_deduplicate(sale_records(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's attributes and when it was valid."""
    return H.customer_history(sale_records(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue changed with every load."""
    return H.revenue_restatement(sale_records(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Returning customers and their spending by month of first purchase."""
    return H.customer_cohorts(sale_records(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """All customers scored by how recently, how often and for how much they bought."""
    return C.customer_segments(sale_records(spark, folder))


def product_also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought by the same customers, for each product."""
    return C.product_also_bought(sale_records(spark, folder))
