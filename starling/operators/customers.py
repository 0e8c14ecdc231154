"""What customers buy together, and how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.columns import revenue
from starling.functions.keys import dense_number
from starling.session import checkpoint_root

# A customer of more different products than this is busy: too many for all pairs of products.
BUSY = 100
SCORES = 5


def _both_ways(pairs: DataFrame, *values: str) -> DataFrame:
    """Rows (product_id, other_product_id, values) for the pairs (a, b) in both directions."""
    ends = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))
    return pairs.select(F.inline(ends), *values)


def common_buyers(purchases: DataFrame) -> DataFrame:
    """Rows (product_id, other_product_id, common): products bought by one customer, and how many
    such customers there are. Each customer's products must fit into one row."""
    baskets = purchases.groupBy("buyer").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    pairs = (baskets.select("basket", F.posexplode("basket").alias("at", "a"))
             .select("a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))
    return _both_ways(pairs, "common")


def audiences(purchases: DataFrame) -> DataFrame:
    """Rows (product_id, audience): products with the same set of buyers share an audience, which
    is named by the smallest of them. Sets are compared by their size and two 64-bit sums."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "buyer").cast("decimal(20,0)")).alias(f"_sum_{seed}")
            for seed in (1, 2)]
    sets = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"), *sums)
    same = ["_buyers", "_sum_1", "_sum_2"]
    names = sets.groupBy(*same).agg(F.min("product_id").alias("audience"))
    return sets.join(names, same).select("product_id", "audience")


def similarity(common: str, size: str, other_size: str) -> Column:
    return F.col(common) / (F.col(size) + F.col(other_size) - F.col(common))


def product_also_bought(sales: DataFrame, best: int = 5, busy: int = BUSY) -> DataFrame:
    """For each product, the `best` products whose buyers overlap most with its own: common buyers
    divided by the buyers of either. Ties go to the smaller product id.

    Most customers buy few products, and all pairs of those are counted. A busy customer, such as
    a reseller, would link nearly all products with each other. So busy customers are counted
    apart, once for all products with the same busy buyers (an audience). Among products of one
    audience that share only busy buyers with a product, those with the fewest buyers are the most
    similar. Hence `best` + 1 of each audience are enough (one may be the product itself), and the
    result stays exact. The work grows with the pairs of different audiences that share a buyer.

    Sales without a customer or product id are ignored; an empty table gives no rows.
    """
    checkpoint_root(sales.sparkSession)
    purchases = (sales.select(F.col("sale_product_id").alias("product_id"),
                              F.col("sale_customer_id").alias("buyer"))
                 .dropna().distinct().checkpoint())
    sizes = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    crowd = purchases.groupBy("buyer").count().where(F.col("count") > busy).select("buyer")
    by_busy = purchases.join(crowd, "buyer", "left_semi").checkpoint()
    few = common_buyers(purchases.join(crowd, "buyer", "left_anti"))

    groups = audiences(by_busy).checkpoint()
    named = by_busy.join(groups.where("product_id = audience"), "product_id").select("buyer", "audience")
    overlaps = (named.join(named.withColumnRenamed("audience", "other_audience"), "buyer")
                .groupBy("audience", "other_audience").agg(F.count(F.lit(1)).alias("busy_common"))
                .checkpoint())
    other_groups = groups.toDF("other_product_id", "other_audience")
    exact = (few.join(groups, "product_id", "left").join(other_groups, "other_product_id", "left")
             .join(overlaps, ["audience", "other_audience"], "left")
             .select("product_id", "other_product_id",
                     (F.col("common") + F.coalesce("busy_common", F.lit(0))).alias("common")))
    smallest = Window.partitionBy("audience").orderBy("size", "product_id")
    foremost = (groups.join(sizes, "product_id").withColumn("_place", F.row_number().over(smallest))
                .where(F.col("_place") <= best + 1)
                .select(F.col("product_id").alias("other_product_id"),
                        F.col("audience").alias("other_audience")))
    through_busy = (groups.join(overlaps, "audience").join(foremost, "other_audience")
                    .where("product_id != other_product_id")
                    .select("product_id", "other_product_id", F.col("busy_common").alias("common")))
    # A pair found both ways has its whole count in `exact`, which is the larger one.
    found = (exact.union(through_busy).groupBy("product_id", "other_product_id")
             .agg(F.max("common").alias("common_buyers")))
    other_sizes = sizes.toDF("other_product_id", "other_size")
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return (found.join(sizes, "product_id").join(other_sizes, "other_product_id")
            .withColumn("similarity", similarity("common_buyers", "size", "other_size"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("product_id", "rank", "other_product_id", "common_buyers", "similarity"))


def customer_segments(sales: DataFrame) -> DataFrame:
    """Each customer's last sale, number of sales and revenue, each scored from 1 (lowest) to 5 by
    the share of all customers with a lower value. Equal values score the same.

    A value scores above k when at least k fifths of all customers lie below it, which is when
    it exceeds one certain value in their order. So four values for each measure are looked up in one
    distributed sort, and every customer is compared with those.
    """
    checkpoint_root(sales.sparkSession)
    customers = (sales.where(F.col("sale_customer_id").isNotNull())
                 .groupBy(F.col("sale_customer_id").alias("customer_id"))
                 .agg(F.max("sale_date").alias("last_sale"), F.count(F.lit(1)).alias("sales"),
                      F.coalesce(F.sum(revenue()), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
                 .checkpoint())
    # No last sale is lower than any date.
    measures = {"recency_score": F.coalesce(F.unix_date("last_sale"), F.lit(-2**31)),
                "frequency_score": F.col("sales"), "revenue_score": F.col("revenue")}
    values = customers.select(F.inline(F.array(*[
        F.struct(F.lit(number).alias("measure"), value.cast("decimal(38,2)").alias("value"))
        for number, value in enumerate(measures.values())])))
    total = customers.count()
    # All values of one measure lie before those of the next. The step-th place is rounded up.
    places = {name: [number * total - (-step * total // SCORES) for step in range(1, SCORES)]
              for number, name in enumerate(measures)}
    at = dense_number(values, ["measure", "value"], "place").where(
        F.col("place").isin([place for found in places.values() for place in found]))
    value_at = {row["place"]: row["value"] for row in at.collect()}
    scores = [sum(((value > F.lit(value_at.get(place))).cast("int") for place in places[name]),
                  F.lit(1)).alias(name) for name, value in measures.items()]
    return customers.select("*", *scores)
