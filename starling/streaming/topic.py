"""The message topic: publishing messages into it and reading it as a stream.

A topic is either a Kafka topic or a folder of Parquet files, one file per published chunk,
each holding msg_offset, topic_partition, published_at and payload. The folder form is what
this library runs and tests with; the Kafka form maps the same columns from Kafka's own
(offset, partition, timestamp, value) and needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.sources.csv_records import LOOSE_RECORD, file_records, header_names, loose_values

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def publish(messages: DataFrame, topic: str, rows_per_file: int = 1000) -> None:
    """Append messages to a topic folder in chunks of at most `rows_per_file` messages."""
    (messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
     .repartitionByRange(F.col("topic_partition"), F.col("msg_offset"))
     .sortWithinPartitions("topic_partition", "msg_offset")
     .write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(topic))


def read_topic(spark: SparkSession, topic: str, files_per_batch: int = 1000) -> DataFrame:
    """The topic folder as an unbounded stream from its first message.

    Each micro-batch takes at most `files_per_batch` chunk files. More files make larger batches,
    which suit a larger cluster; results are the same.
    """
    return (spark.readStream.schema(MESSAGE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(topic))


def read_kafka_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic from its earliest offset, in the topic-folder columns."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", "earliest").load())
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("published_at"),
                      F.col("value").cast("string").alias("payload"))


def csv_messages(files: DataFrame) -> DataFrame:
    """One JSON message per data record of every CSV export file.

    The header's names are the keys, taken exactly (a byte-order mark stays part of the first
    name). Every value is a string; an empty field stays "". A short record maps its missing
    trailing keys to null; a long record adds the key "null" holding the list of extra values.
    If the header repeats a name, the last field under it counts.
    """
    def names(header: Column) -> dict[str, Column]:
        # Once per file: the distinct names and the last field position of each.
        found = header_names(header)
        last = F.transform(F.array_distinct(found), lambda name: (
            F.size(found) + 1 - F.array_position(F.reverse(found), name)).cast("int"))
        return {"_k": F.array_distinct(found), "_last": last, "_width": F.size(found)}

    recs = file_records(files, LOOSE_RECORD, per_file=names).where(F.col("record_no") > 0)
    recs = recs.withColumn("_v", loose_values(F.col("record")))
    n_keys, n_vals = F.col("_width"), F.size("_v")
    padded = F.transform("_last", lambda place: F.try_element_at(F.col("_v"), place))
    body = F.to_json(F.map_from_arrays(F.col("_k"), padded))
    extras = F.to_json(F.slice(F.col("_v"), n_keys + 1, F.greatest(n_vals - n_keys, F.lit(1))))
    payload = F.when(n_vals > n_keys,
                     F.concat(F.expr("substring(_body, 1, length(_body) - 1)"),
                              F.when(n_keys > 0, F.lit(",")).otherwise(F.lit("")),
                              F.lit('"null":'), extras, F.lit("}"))
                     ).otherwise(F.col("_body"))
    return (recs.withColumn("_body", body)
            .select("file_name", "modified_at", F.col("record_no").cast("int"),
                    payload.alias("payload")))
