"""Resolving not-modified captures of a web archive to the full response they refer to.

A crawler that gets "304 Not Modified" stores a revisit record without a body. The response it
stands for is the latest earlier full response of the same canonical URL. The revisit's validators
(ETag, Last-Modified) must agree with that response's, and its headers update the response's, except
those that describe the body.

The as-of join copes with a URL that holds much of the archive. Records are sorted into slices by
URL and time. Each slice finds its own latest responses. What a slice inherits comes from a table
with one row per URL and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.storage import stored

# Headers of the body and of the connection, which a 304 response can't change.
BODY_HEADERS = ["connection", "content-encoding", "content-length", "content-range",
                "content-type", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, "www.", default port, fragment and trailing slashes, with its host
    in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^(?i:https?://)?(?i:www\.)?|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/+$", "")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), rest)


def _agree(name: str) -> Column:
    """Whether a validator is equal, or missing on one side."""
    return F.coalesce(F.col("headers")[name] == F.col("base_headers")[name], F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record, with the response it stands for.

    `records` has record_id, url, captured_at, record_type ("response" or "revisit"),
    status and headers (a map with names in lower case). Only responses with status 200 are full
    ones. Returns record_id, url (canonical), captured_at, base_id, outcome and headers:

    - resolved: base_id is the response, headers are its own updated by the revisit's.
    - validator differs: base_id is the latest response, but the page had changed in between.
    - no response: nothing earlier is in the archive.

    headers are the revisit's own in the last two cases. A response at the same time counts as
    earlier; among equal times the highest record_id is the latest. Revisits with a null URL or
    time have no response. Records with a null record_id or another type are left out. Rows that repeat a record count once; an empty table gives no rows.
    """
    rows = (records.where("record_id is not null")
            .select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at",
                    (F.col("record_type") == "revisit").alias("is_revisit"),
                    F.expr("record_type = 'response' and status = 200").alias("is_full"),
                    F.coalesce("headers", F.create_map().cast("map<string,string>"))
                    .alias("headers")))
    rows = rows.where("is_revisit or is_full")
    keys = ["url", "captured_at", "is_revisit", "record_id"]
    times = stored(rows.select(*keys).repartitionByRange(*keys)
                   .withColumn("slice", F.spark_partition_id()), "captures")
    full = F.when(~F.col("is_revisit") & F.col("captured_at").isNotNull(), F.col("record_id"))
    in_slice = (Window.partitionBy("url", "slice").orderBy(*keys[1:])
                .rowsBetween(Window.unboundedPreceding, 0))
    before = (Window.partitionBy("url").orderBy("slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    inherited = (times.groupBy("url", "slice")
                 .agg(F.max_by(full, F.when(full.isNotNull(), F.struct("captured_at", "record_id")))
                      .alias("latest"))
                 .select("url", "slice", F.last("latest", True).over(before).alias("inherited")))
    found = (times.withColumn("own", F.last(full, True).over(in_slice)).where("is_revisit")
             .join(inherited, ["url", "slice"], "left")
             .select("record_id", F.when(F.col("captured_at").isNotNull(),
                                         F.coalesce("own", "inherited")).alias("base_id"))
             .dropDuplicates(["record_id"]))
    bases = rows.where("is_full").select(F.col("record_id").alias("base_id"),
                                         F.col("headers").alias("base_headers")
                                         ).dropDuplicates(["base_id"])
    outcome = (F.when(F.col("base_id").isNull(), "no response")
               .when(_agree("etag") & _agree("last-modified"), "resolved")
               .otherwise("validator differs"))
    permitted = F.map_filter("headers", lambda name, _: ~name.isin(BODY_HEADERS))
    merged = F.map_concat(F.map_filter("base_headers", lambda name, _: ~F.map_contains_key(
        F.col("permitted"), name)), F.col("permitted"))
    return (rows.where("is_revisit").dropDuplicates(["record_id"]).join(found, "record_id", "left")
            .join(bases, "base_id", "left")
            .withColumns({"outcome": outcome, "permitted": permitted})
            .select("record_id", "url", "captured_at", "base_id", "outcome",
                    F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers"))
                    .alias("headers")))
