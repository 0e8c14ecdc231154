"""Streamed sales whose unit price isn't the one recorded last by the day of the sale."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.columns import arrival_struct, staging_arrival_order
from starling.streaming.messages import classify, decode

PRODUCT_DAY = ["product_id", "sale_date"]


def recorded_prices(sales: DataFrame) -> DataFrame:
    """The last-arriving price of each product on each day with a priced sale."""
    return (sales.withColumnRenamed("sale_product_id", "product_id")
            .dropna(subset=[*PRODUCT_DAY, "product_price"]).groupBy(*PRODUCT_DAY)
            .agg(F.max_by("product_price", arrival_struct(staging_arrival_order())).alias("recorded_price")))


def price_differences(good: DataFrame, recorded: DataFrame) -> DataFrame:
    """The decoded messages with another price than the latest recorded on or before their day.

    Only the products and days asked for are looked up. So a window holds at most one row for each
    day of one product, and messages of a popular product are spread by day when joined.
    """
    sold = good.withColumnRenamed("sale_product_id", "product_id")
    record = F.struct("recorded_price", F.col("sale_date").alias("recorded_on"))
    days = (recorded.select(*PRODUCT_DAY, record.alias("_record"), F.lit(False).alias("_asked"))
            .unionByName(sold.select(*PRODUCT_DAY).distinct().withColumn("_asked", F.lit(True)),
                         allowMissingColumns=True)
            .groupBy(*PRODUCT_DAY).agg(F.max("_record").alias("_record"), F.max("_asked").alias("_asked")))
    so_far = Window.partitionBy("product_id").orderBy("sale_date")
    found = (days.withColumn("_record", F.last("_record", ignorenulls=True).over(so_far))
             .where("_asked").select(*PRODUCT_DAY, "_record.*"))
    return (sold.join(found, PRODUCT_DAY).where("product_price != recorded_price")
            .select("msg_offset", *PRODUCT_DAY, F.col("product_price").alias("unit_price"),
                    "recorded_price", "recorded_on"))


def run_price_check(spark: SparkSession, source: DataFrame, recorded: DataFrame, out: str,
                    checkpoint_dir: str) -> None:
    """Check everything available in `source`. Each batch writes its own folder under `out`, so a
    batch that is replayed after a failure counts once."""
    def check(batch: DataFrame, batch_id: int) -> None:
        (price_differences(decode(classify(batch)), recorded).write.mode("overwrite")
         .parquet(os.path.join(out, f"batch={batch_id}")))

    (source.writeStream.foreachBatch(check).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
