"""Keeping a star schema current from the sale message stream.

One Structured Streaming query reads the topic from its first message; each micro-batch runs
`apply_batch` through `foreachBatch`:

1. classify and decode messages; bad ones go to the quarantine table and change nothing else;
2. write, for each dimension, the latest attributes of every key in the batch;
3. append one fact for each good message;
4. write a commit marker for the batch.

Every key is computed from the message itself: dates as yyyymmdd, customers, sellers, products,
stores and suppliers as a hash of their id or name, facts from the message's partition and offset.
So facts need no lookup, nothing is numbered, and a batch may have any size. (The hash of an id is
one-to-one. Two of a million names share a hash with a chance of 3 in 100 million.)

A dimension is read by merging the batches: per key, the row that arrived last. A row is replaced
only by a later arrival, so results do not depend on how messages are grouped into batches.

Exactly once: Spark runs batches one after another, and batch n writes only folders named after n,
then its marker. A batch replayed after a crash writes the same rows into the same folders, and
readers see only batches up to the last marker. Spark's own checkpoint records which messages each
batch covered. Dimensions live in tables, not in the streaming state store, so no message is ever
too late.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.operators.merge import last_per_key
from starling.operators.star import date_key
from starling.sources.tables import read_if_written
from starling.streaming.messages import classify, judged, quarantine


@dataclass(frozen=True)
class StreamDimension:
    """A dimension kept by the stream: table name, business key, attributes, key column."""

    table: str
    key: str
    source_key: str
    attrs: dict[str, str]
    sk: str


def _attrs(prefix: str, names: list[str]) -> dict[str, str]:
    return {n: f"{prefix}{n}" for n in names}


STREAM_DIMENSIONS = [
    StreamDimension("dim_customer", "customer_id", "sale_customer_id",
                    _attrs("customer_", ["first_name", "last_name", "age", "email", "country",
                                         "postal_code"]), "customer_sk"),
    StreamDimension("dim_seller", "seller_id", "sale_seller_id",
                    _attrs("seller_", ["first_name", "last_name", "email", "country",
                                       "postal_code"]), "seller_sk"),
    StreamDimension("dim_product", "product_id", "sale_product_id",
                    {**_attrs("product_", ["name", "category", "weight", "color", "size",
                                           "brand", "material", "description", "rating",
                                           "reviews", "release_date", "expiry_date"]),
                     "unit_price": "product_price"}, "product_sk"),
    StreamDimension("dim_store", "name", "store_name",
                    _attrs("store_", ["location", "city", "state", "country", "phone",
                                      "email"]), "store_sk"),
    StreamDimension("dim_supplier", "name", "supplier_name",
                    _attrs("supplier_", ["contact", "email", "phone", "address", "city",
                                         "country"]), "supplier_sk"),
]

DIMENSION_KEYS = {"dim_date": "sale_date", **{d.table: d.key for d in STREAM_DIMENSIONS}}
DIMENSION_TABLES = list(DIMENSION_KEYS)


def date_parts() -> dict:
    """Calendar parts of the date dimension."""
    return {
        "year": F.year("sale_date"),
        "quarter": F.quarter("sale_date"),
        "month": F.month("sale_date"),
        "day": F.dayofmonth("sale_date"),
        # ISO day of week: Monday 1 … Sunday 7 (`dayofweek` would make Sunday 1).
        "weekday": F.weekday("sale_date") + 1,
    }

TABLES = ["dim_date", "dim_customer", "dim_seller", "dim_product", "dim_store",
          "dim_supplier", "fact_sales", "quarantine"]

def arrival() -> list:
    """Arrival order of messages: publish time, then offset."""
    return [F.col("published_at"), F.col("msg_offset")]


class StopRequested(RuntimeError):
    """Raised to stop the job at a chosen point (used to exercise restarts)."""


class Warehouse:
    """Folder layout of the streaming star under `root`.

    dim_x/batch=<n>/        the latest attributes, in batch n, of every key in it; `_seq` is the
                            arrival position of the message they come from
    decoded/batch=<n>/      all messages of batch n: typed fields, or payload and reason
    fact_sales/, quarantine/, tap/, each with batch=<n>/
                            rows of batch n
    dim_x/_base/upto=<k>/   the dimension as of batch k, which stands for all batches up to k
    _commits/batch=<n>/     marker: batch n is complete; `base` is the k in use
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def last_commit(self, before: int | None = None) -> tuple[int, int]:
        """The last complete batch (of those before batch `before`, if given) and the base it
        uses, each -1 if there is none."""
        commits = read_if_written(self.spark, self.path("_commits"))
        if commits is None:
            return -1, -1
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        last = commits.agg(F.max(F.struct("batch", "base"))).first()[0]
        return (last["batch"], last["base"]) if last else (-1, -1)

    def rows(self, table: str) -> DataFrame | None:
        """Rows of an appended table from complete batches; None before the first of them."""
        return self._batches(table, -1, self.last_commit()[0])

    def _batches(self, table: str, after: int, upto: int) -> DataFrame | None:
        """Rows of the batches in a range. Other batches' folders are pruned when planning."""
        data = read_if_written(self.spark, self.path(table)) if upto > after else None
        if data is None:
            return None
        return data.where((F.col("batch") > after) & (F.col("batch") <= upto)).drop("batch")

    def _latest(self, table: str, base: int, upto: int) -> DataFrame | None:
        data = self._batches(table, base, upto)
        if base >= 0:
            stored = self.spark.read.parquet(self.path(table, "_base", f"upto={base}"))
            data = stored if data is None else stored.unionByName(data)
        return None if data is None else latest_rows(data, DIMENSION_KEYS[table])

    def latest(self, table: str) -> DataFrame | None:
        """A dimension as of the last complete batch, with `_seq`; None before the first one."""
        upto, base = self.last_commit()
        return self._latest(table, base, upto)

    def current(self, table: str) -> DataFrame | None:
        """A dimension as of the last complete batch; None before the first one."""
        found = self.latest(table)
        return None if found is None else found.drop("_seq")

    def compact(self, upto: int, base: int, tables: list[str]) -> int:
        """Store the dimensions as of batch `upto`; return the new base. The same batches always
        give the same rows, so a replay does no harm."""
        for table in tables:
            self._latest(table, base, upto).write.mode("overwrite").parquet(
                self.path(table, "_base", f"upto={upto}"))
        return upto


def latest_rows(data: DataFrame, key: str) -> DataFrame:
    """Per key, the row with the latest arrival (`_seq`); without `_seq`, equal rows once."""
    if "_seq" not in data.columns:
        return data.distinct()
    cols = [c for c in data.columns if c != key]
    latest = data.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("_seq")).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def name_or_id_key(source_key: str) -> Column:
    return F.xxhash64(source_key)


def date_rows(good: DataFrame) -> DataFrame:
    """The dates of a batch with their key and calendar parts."""
    return (good.select("sale_date").distinct()
            .select("sale_date", date_key("sale_date").alias("date_sk"),
                    *[part.alias(name) for name, part in date_parts().items()]))


def dimension_rows(good: DataFrame, dim: StreamDimension) -> DataFrame:
    """The last-arriving attributes of every key of a batch, with the surrogate key."""
    incoming = good.select(F.col(dim.source_key).alias(dim.key),
                           *[F.col(src).alias(a) for a, src in dim.attrs.items()], *arrival())
    latest = last_per_key(incoming, [dim.key], list(dim.attrs), arrival(), keep_order=True)
    return latest.select(dim.key, name_or_id_key(dim.key).alias(dim.sk), *dim.attrs, "_seq")


def message_key() -> Column:
    """A fact's key, from its message's partition and offset."""
    # Offsets count within a partition and stay far below 2 ** 48.
    return F.shiftleft(F.coalesce("topic_partition", F.lit(0)).cast("long"), 48) + F.col("msg_offset")


def fact_rows(good: DataFrame) -> DataFrame:
    """One fact for each good message: its own key, six dimension keys, quantity, total and the
    message's own unit price."""
    return good.select(message_key().alias("sale_sk"), "msg_offset", "published_at",
                       date_key("sale_date").alias("date_sk"),
                       *[name_or_id_key(dim.source_key).alias(dim.sk) for dim in STREAM_DIMENSIONS],
                       "sale_quantity", "sale_total_price", F.col("product_price").alias("unit_price"))


def print_rows(frame: DataFrame) -> None:
    """Print every row as JSON on the executors' standard output."""
    def _print(rows):
        for r in rows:
            print(r[0])
    frame.select(F.to_json(F.struct("*"))).foreachPartition(_print)


@dataclass
class StreamOptions:
    """tables: the dimensions and facts to keep (all if None; bad messages always go to
    quarantine); tap: keep per-batch totals of the facts; print_tap: also print every row;
    compact_every: store the merged dimensions every that many batches (0 never);
    rows_per_file: facts are written in files of at most so many rows;
    blank_numbers: blank numbers are missing values, except in ids, and not a fault;
    stop_at: (batch, stage) at which to stop the job, to exercise restarts."""

    tables: list[str] | None = None
    tap: bool = False
    print_tap: bool = False
    compact_every: int = 20
    rows_per_file: int = 1000
    blank_numbers: bool = False
    stop_at: tuple[int, str] | None = None


def apply_batch(spark: SparkSession, wh: Warehouse, batch: DataFrame, batch_id: int,
                options: StreamOptions) -> None:
    """Apply one micro-batch to the warehouse idempotently (see the module docstring)."""
    kept = [t for t in TABLES if options.tables is None or t in options.tables]

    def write(frame: DataFrame, table: str) -> DataFrame:
        path = wh.path(table, f"batch={batch_id}")
        frame.write.mode("overwrite").option("maxRecordsPerFile", options.rows_per_file
                                             if table == "fact_sales" else 0).parquet(path)
        if options.stop_at == (batch_id, table):
            raise StopRequested(f"stopped in batch {batch_id} at {table}")
        return spark.read.schema(frame.schema).parquet(path)

    # Messages are parsed once. Reading them back gives each table a scan of its own columns only.
    decoded = write(judged(classify(batch, blank_numbers=options.blank_numbers), ["topic_partition"]),
                    "decoded")
    write(quarantine(decoded, ["topic_partition"]), "quarantine")
    good = decoded.where("reason is null")
    if "dim_date" in kept:
        write(date_rows(good), "dim_date")
    for dim in STREAM_DIMENSIONS:
        if dim.table in kept:
            write(dimension_rows(good, dim), dim.table)
    if "fact_sales" in kept:
        facts = write(fact_rows(good), "fact_sales")
        if options.tap:
            write(facts.agg(F.count(F.lit(1)).alias("messages"),
                            F.sum("sale_quantity").cast("long").alias("total_quantity"),
                            F.sum("sale_total_price").cast("decimal(38,2)").alias("total_price")), "tap")
            if options.print_tap:
                print_rows(facts)
    last, base = wh.last_commit(before=batch_id)
    if options.compact_every and last >= 0 and batch_id % options.compact_every == 0:
        base = wh.compact(last, base, [t for t in kept if t in DIMENSION_TABLES])
    marker = spark.range(1).select(F.lit(base).alias("base"))
    marker.write.mode("overwrite").parquet(wh.path("_commits", f"batch={batch_id}"))


def start_stream_star(spark: SparkSession, source: DataFrame, root: str, checkpoint_dir: str,
                      options: StreamOptions | None = None, interval: str | None = None
                      ) -> StreamingQuery:
    """Start the streaming star over `source` and return the running query.

    With an `interval` such as "5 seconds", the query stays up and applies what has arrived each
    time the interval has passed, until it is stopped. Without one it ends when everything
    available is applied.
    """
    options, wh = options or StreamOptions(), Warehouse(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, wh, batch, batch_id, options)

    timing = {"processingTime": interval} if interval else {"availableNow": True}
    return (source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
            .trigger(**timing).start())


def run_stream_star(spark: SparkSession, source: DataFrame, root: str,
                    checkpoint_dir: str, options: StreamOptions | None = None) -> None:
    """Run the streaming star over everything available in `source`, then stop."""
    start_stream_star(spark, source, root, checkpoint_dir, options).awaitTermination()


def table_counts(spark: SparkSession, root: str, tables: list[str] | None = None,
                 after: int = -1) -> DataFrame:
    """Rows per table of the streaming star as of the last complete batch. Facts and quarantine, whose
    rows never change, are counted in the batches after batch `after` only."""
    wh = Warehouse(spark, root)
    last = wh.last_commit()[0]
    out = spark.createDataFrame([], "table_name string, rows long")
    for table in tables or TABLES:
        data = wh.current(table) if table in DIMENSION_TABLES else wh._batches(table, after, last)
        count = F.count(F.lit(1)).alias("rows")
        counted = (spark.range(1).select(F.lit(table), F.lit(0).cast("long")) if data is None
                   else data.agg(F.lit(table).alias("table_name"), count))
        out = out.union(counted)
    return out
