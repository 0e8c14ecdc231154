"""Revenue and sales count per sale month, kept by a stateful streaming aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.streaming.messages import classify, decode


def revenue_by_month(messages: DataFrame) -> DataFrame:
    """Running revenue and sales per (year, month) of the sale date of good messages."""
    good = decode(classify(messages))
    return (good.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(F.sum("sale_total_price").cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("sales")))


def run_revenue_by_month(spark: SparkSession, source: DataFrame, out: str,
                         checkpoint_dir: str) -> None:
    """Consume everything available and replace `out` with the current totals.

    The running sums live in Spark's state store under the query checkpoint, so a restart
    continues from them, and a late message simply updates its month's row.
    """
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (revenue_by_month(source).writeStream.outputMode("complete").foreachBatch(replace)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
