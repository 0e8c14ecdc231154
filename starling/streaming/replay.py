"""Bringing quarantined messages back into the streaming star.

A message with a blank rating or price is quarantined, although the sale itself is whole. A replay
reads such blanks as missing values and applies the messages that are then good.

Replayed messages are batches of a second warehouse inside the first, so the running stream and its
batch numbers are not touched. Readers merge both. Each row of a dimension carries the arrival
position of the message it comes from, and the later arrival wins. So a replayed message takes its
own place in the order: it never overwrites what a later message said, whenever the replay runs.
All keys are computed from the messages, so stored keys stay as they are. A message leaves the
quarantine by having a fact; a repeated replay finds nothing to do, and one that was interrupted
writes its batch again.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.streaming.messages import classify
from starling.streaming.star_stream import (DIMENSION_KEYS, TABLES, StreamOptions, Warehouse,
                                            apply_batch, latest_rows, message_key)


class RepairedWarehouse(Warehouse):
    """The streaming star with all messages replayed from its quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.replayed = Warehouse(spark, self.path("_replayed"))

    def rows(self, table: str) -> DataFrame | None:
        own = super().rows(table)
        if table != "quarantine":
            more = self.replayed.rows(table)
            return own if own is None or more is None else own.unionByName(more)
        repaired = self.replayed.rows("fact_sales")
        if own is None or repaired is None:
            return own
        return (own.withColumn("sale_sk", message_key())
                .join(repaired.select("sale_sk"), "sale_sk", "left_anti").drop("sale_sk"))

    def latest(self, table: str) -> DataFrame | None:
        own, more = super().latest(table), self.replayed.latest(table)
        if own is None or more is None:
            return own
        return latest_rows(own.unionByName(more), DIMENSION_KEYS[table])

    def tables(self) -> dict[str, DataFrame]:
        """All tables as they are now, those without any complete batch left out. Later batches
        don't show in them."""
        found = {t: self.current(t) if t in DIMENSION_KEYS else self.rows(t) for t in TABLES}
        return {table: rows for table, rows in found.items() if rows is not None}


def replay_quarantine(star: RepairedWarehouse, options: StreamOptions | None = None) -> None:
    """Apply the quarantined messages that are good once blank numbers count as missing."""
    held = star.rows("quarantine")
    if held is None:
        return
    repairable = (classify(held.drop("reason"), blank_numbers=True).where("reason is null")
                  .select("msg_offset", "topic_partition", "published_at", "payload"))
    if repairable.isEmpty():
        return
    options = replace(options or StreamOptions(), blank_numbers=True)
    apply_batch(star.spark, star.replayed, repairable, star.replayed.last_commit()[0] + 1, options)


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table, its rows before and after, the added ones, and those with another attribute now."""
    keys = {**DIMENSION_KEYS, "fact_sales": "sale_sk"}

    def compared(table: str) -> DataFrame:
        def side(rows: DataFrame, name: str) -> DataFrame:
            key = message_key() if table == "quarantine" else F.col(keys[table])
            return rows.select(key.alias("key"), F.struct("*").alias(name))

        both = side(before[table], "old").join(side(after[table], "new"), "key", "full")
        was, is_now = F.col("old").isNotNull(), F.col("new").isNotNull()
        return both.agg(
            F.lit(table).alias("table_name"), F.count("old").alias("rows_before"),
            F.count_if(~was).alias("rows_added"),
            F.count_if(was & is_now & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
            F.count("new").alias("rows_after"))

    return reduce(DataFrame.union, [compared(table) for table in before])
