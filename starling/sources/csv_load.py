"""Loading CSV export files into typed staging rows: the strict and the lenient loader.

strict  — fields by position, database CSV quoting (unquoted empty is NULL, quoted empty is
          ""), and a file is accepted only if every line has the right shape and every value
          converts. Rejected files are reported with their first bad line.
plain   — every record of a folder's files as text by header name, before any typing.
lenient — fields by header name, backslash escapes, empty fields and NA-like tokens are NULL;
          long lines are skipped, short lines padded, unparseable dates become NULL, and a file
          is skipped whole when a number does not convert or a value breaks the relational
          staging limits.

A file's verdict is a window over its own records (records are already partitioned by file
name), so accepting or rejecting files is one pass that never moves rows between tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.columns import parse_decimal, parse_integer, parse_iso_or_mdy, parse_mdy
from starling.schema import (MONEY_FIELDS, MONEY_LIMIT, RECORD_COLUMNS, RECORD_NAMES,
                             RECORD_TYPES, TEXT_LIMITS)
from starling.sources.csv_records import (BOM, ESCAPED_FIELD, ESCAPED_RECORD, LOOSE_RECORD,
                                          STRICT_FIELD, STRICT_RECORD, fields_rejoin, file_records,
                                          header_names, loose_values, split_fields,
                                          unquote_escaped, unquote_strict)
from starling.sources.tables import csv_folder_files


def _convert(value: Column, dtype: T.DataType) -> Column:
    """Text → typed value; NULL when the text does not convert."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return parse_integer(value, dtype)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(value, dtype)
    if isinstance(dtype, T.DateType):
        return parse_iso_or_mdy(value)
    return value


def _any(flags: list[Column]) -> Column:
    return F.array_contains(F.array(*[F.coalesce(f, F.lit(False)) for f in flags]), True)


def load_strict(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staging rows of the accepted files, rejected files with their first bad line)."""
    recs = file_records(files, STRICT_RECORD, skip_blank=False).where(F.col("record_no") > 0)
    raw = split_fields(F.col("record"), STRICT_FIELD)
    recs = recs.withColumn("_raw", raw).withColumn(
        "_shape_ok", fields_rejoin(F.col("_raw"), F.col("record"))
        & (F.size("_raw") == len(RECORD_COLUMNS)))
    recs = recs.withColumn("_v", F.transform("_raw", unquote_strict))
    texts = {f"_t_{name}": F.try_element_at(F.col("_v"), F.lit(i + 1))
             for i, (name, _) in enumerate(RECORD_COLUMNS)}
    recs = recs.withColumns(texts)
    recs = recs.withColumns({name: _convert(F.col(f"_t_{name}"), dtype)
                             for name, dtype in RECORD_COLUMNS})
    bad = [~F.col("_shape_ok")] + [
        F.col(f"_t_{name}").isNotNull() & F.col(name).isNull()
        for name, dtype in RECORD_COLUMNS if not isinstance(dtype, T.StringType)]
    recs = _judge_files(recs.withColumn("_bad", _any(bad)))
    rows = recs.where(~F.col("_file_bad")).select(
        *RECORD_NAMES, F.col("file_name").alias("source_file"),
        F.col("modified_at").alias("loaded_at"))
    return rows, _rejected(recs)


def store_exports(spark: SparkSession, files: DataFrame, root: str, mode: str = "append"
                  ) -> tuple[DataFrame, DataFrame]:
    """Add the accepted files to the table `staging` under `root` and the rejected ones to
    `rejected`; return both tables."""
    tables = []
    for name, rows in zip(("staging", "rejected"), load_strict(files)):
        path = os.path.join(root, name)
        rows.write.mode(mode).parquet(path)
        tables.append(spark.read.parquet(path))
    return tables[0], tables[1]


def _judge_files(recs: DataFrame) -> DataFrame:
    """Mark every record of a file that has any bad record.

    Records arrive hash-partitioned by file name, so this window adds no shuffle, and a file
    is bounded in size, so a window partition never exceeds one file.
    """
    return recs.withColumn("_file_bad", F.max("_bad").over(Window.partitionBy("file_name")))


def _rejected(recs: DataFrame) -> DataFrame:
    """Files with bad records, their first bad line and the number of bad records.

    The filter comes after the aggregate on purpose: a filter on `_bad` itself would be pushed
    below the projections and re-evaluate every conversion inside the predicate.
    """
    per_file = recs.groupBy("file_name").agg(
        F.min(F.when(F.col("_bad"), F.col("first_line"))).alias("first_bad_line"),
        F.count_if(F.col("_bad")).alias("bad_lines"))
    return per_file.where(F.col("bad_lines") > 0)


# Text tokens the lenient loader reads as missing values.
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "nan", "None"]

# The relational staging table's numeric types: money DECIMAL(10,2), rating DECIMAL(3,1).
LENIENT_TYPES: dict[str, T.DataType] = {
    "product_price": T.DecimalType(10, 2),
    "sale_total_price": T.DecimalType(10, 2),
    "product_weight": T.DecimalType(10, 2),
    "product_rating": T.DecimalType(3, 1),
}


LENIENT_COLUMNS = [n for n in RECORD_NAMES if n != "id"]


def _how_many(flags: list[Column]) -> Column:
    return F.size(F.filter(F.array(*flags), lambda flag: flag))


def lenient_records(files: DataFrame) -> DataFrame:
    """Every record of the files by header name, in the relational staging types, with `_long`
    (more fields than the header), `_bad_numbers` (values that do not convert) and `_over_limit`
    (values beyond a staging limit)."""
    wanted = LENIENT_COLUMNS

    def positions(header: Column) -> dict[str, Column]:
        # Once per file: the header's names and the 1-based field position of every column.
        names = F.transform(split_fields(F.regexp_replace(header, f"^{BOM}", ""),
                                         ESCAPED_FIELD), unquote_escaped)
        return {"_width": F.size(names),
                "_pos": F.array(*[F.array_position(names, n).cast("int") for n in wanted])}

    recs = file_records(files, ESCAPED_RECORD, per_file=positions)
    recs = recs.where(F.col("record_no") > 0)
    raw = split_fields(F.col("record"), ESCAPED_FIELD)
    recs = recs.withColumn("_raw", raw)
    recs = recs.withColumn("_long", F.size("_raw") > F.col("_width"))
    # Empty fields (quoted or not) and the missing-value tokens become NULL.
    unquoted = F.transform("_raw", unquote_escaped)
    values = F.transform(unquoted, lambda v: F.when((v == "") | v.isin(MISSING_TOKENS),
                                                    F.lit(None)).otherwise(v))
    recs = recs.withColumn("_v", values)
    recs = recs.withColumns({
        f"_t_{name}": F.when(F.col("_pos")[i] > 0,
                             F.try_element_at(F.col("_v"), F.col("_pos")[i]))
        for i, name in enumerate(wanted)})
    typed: dict[str, Column] = {}
    wide: dict[str, Column] = {}
    for name in wanted:
        dtype, text = RECORD_TYPES[name], F.col(f"_t_{name}")
        if isinstance(dtype, T.DecimalType):
            wide[f"_w_{name}"] = parse_decimal(text, T.DecimalType(38, 6))
            typed[name] = F.col(f"_w_{name}").try_cast(LENIENT_TYPES[name])
        elif isinstance(dtype, (T.IntegerType, T.LongType)):
            typed[name] = parse_integer(text, dtype)
        elif isinstance(dtype, T.DateType):
            typed[name] = parse_mdy(text)
        else:
            typed[name] = text
    recs = recs.withColumns(wide).withColumns(typed)
    unread, beyond = [], []
    for name in wanted:
        dtype, text = RECORD_TYPES[name], F.col(f"_t_{name}")
        if isinstance(dtype, T.DecimalType):
            w = F.col(f"_w_{name}")
            unread.append(text.isNotNull() & w.isNull())
            too_large = F.col(name).isNull()
            if name in MONEY_FIELDS:
                too_large = too_large | (F.abs(w) > F.lit(MONEY_LIMIT).cast("decimal(12,2)"))
            beyond.append(w.isNotNull() & too_large)
        elif isinstance(dtype, (T.IntegerType, T.LongType)):
            unread.append(text.isNotNull() & F.col(name).isNull())
        elif isinstance(dtype, T.StringType) and TEXT_LIMITS.get(name) is not None:
            beyond.append(F.length(text) > TEXT_LIMITS[name])
    return recs.withColumns({"_bad_numbers": _how_many(unread), "_over_limit": _how_many(beyond)})


def lenient_report(files: DataFrame) -> DataFrame:
    """Per file: whether the lenient loader takes it, the rows it gives, the lines left out as too
    long, and the values that make it fail. Files without records are reported too."""
    short = ~F.col("_long")
    found = lenient_records(files).groupBy("file_name").agg(
        F.count_if(short).alias("_rows"), F.count_if(F.col("_long")).alias("long_lines"),
        F.sum(F.when(short, F.col("_bad_numbers"))).alias("bad_numbers"),
        F.sum(F.when(short, F.col("_over_limit"))).alias("over_limit"))
    every = (files.select("file_name").join(found, "file_name", "left")
             .na.fill(0, ["_rows", "long_lines", "bad_numbers", "over_limit"]))
    loaded = (F.col("bad_numbers") == 0) & (F.col("over_limit") == 0)
    return every.select("file_name", loaded.alias("loaded"),
                        F.when(loaded, F.col("_rows")).otherwise(0).alias("rows"),
                        "long_lines", "bad_numbers", "over_limit")


def load_lenient(files: DataFrame, with_position: bool = False
                 ) -> tuple[DataFrame, DataFrame]:
    """(rows of the kept files by header name, skipped files with their first bad line).

    Lines with too many fields are skipped; short lines are padded. `with_position` adds
    `_loaded_at` (the file's modification time) and `_line` (the record's first line number) so
    callers can number rows in load order.
    """
    recs = lenient_records(files).where(~F.col("_long"))
    recs = _judge_files(recs.withColumn("_bad", F.col("_bad_numbers") + F.col("_over_limit") > 0))
    kept = recs.where(~F.col("_file_bad"))
    position = ([F.col("modified_at").alias("_loaded_at"), F.col("first_line").alias("_line")]
                if with_position else [])
    rows = kept.select(*LENIENT_COLUMNS, F.col("file_name").alias("source_file"), *position)
    return rows, _rejected(recs)


def scan_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the folder's .csv files as text, by header name.

    One row per record: file_name, record_no (from 1), field_count and the 50 record columns.
    Values stay as written. A column is NULL where the record is too short for it or the header
    lacks its exact name, as after a byte-order mark; of repeated names the last counts.
    """
    def places(header: Column) -> dict[str, Column]:
        names = F.reverse(header_names(header))
        return {"_at": F.array(*[F.when(F.array_contains(names, n), (
            F.size(names) + 1 - F.array_position(names, n)).cast("int")) for n in RECORD_NAMES])}

    recs = file_records(csv_folder_files(spark, folder), LOOSE_RECORD, per_file=places)
    recs = recs.where(F.col("record_no") > 0).withColumn("_v", loose_values(F.col("record")))
    return recs.select("file_name", F.col("record_no").cast("int"), F.size("_v").alias("field_count"),
                       *[F.try_element_at("_v", F.col("_at")[i]).alias(n)
                         for i, n in enumerate(RECORD_NAMES)])
