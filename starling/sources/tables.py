"""Reading the warehouse's input tables and the parallel range scan of the staging table."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALE_RECORDS = "sale_records"
SALE_CSV_FILES = "sale_csv_files"
SALE_MESSAGES = "sale_messages"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table `<folder>/<name>.parquet` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is no such folder or no file in it yet.

    Every other failure is raised: a storage error must never pass for an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def sale_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALE_RECORDS)


def sale_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALE_CSV_FILES)


def sale_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALE_MESSAGES)


def csv_folder_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The CSV files of a folder as rows (file_name, modified_at, content), as the loaders take
    them. Spark's binary file source lists and reads the files in parallel, one row per file;
    content is decoded as UTF-8."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder))
    return raw.select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
                      F.col("modificationTime").alias("modified_at"),
                      F.decode(F.col("content"), "UTF-8").alias("content"))


def range_slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[Column]:
    """Predicates that split a numeric column into `slices` ranges covering every row once.

    Like a partitioned JDBC read: the first slice also takes NULLs and values below `lower`, the
    last takes values at or above `upper`, so nothing is lost or read twice whatever the bounds.
    """
    if slices < 1 or upper <= lower:
        return [F.lit(True)]
    slices = min(slices, upper - lower)
    stride = (upper - lower) // slices
    bounds = [lower + i * stride for i in range(1, slices)]
    c = F.col(column)
    preds: list[Column] = []
    for i in range(slices):
        lo = bounds[i - 1] if i > 0 else None
        hi = bounds[i] if i < slices - 1 else None
        if lo is None and hi is None:
            preds.append(F.lit(True))
        elif lo is None:
            preds.append((c < hi) | c.isNull())
        elif hi is None:
            preds.append(c >= lo)
        else:
            preds.append((c >= lo) & (c < hi))
    return preds


def parallel_range_scan(spark: SparkSession, path: str, column: str, lower: int, upper: int,
                        slices: int) -> DataFrame:
    """Read a Parquet table as a union of range slices of `column`.

    Each slice is an independent scan whose range predicate is pushed into the Parquet reader
    (row-group min/max skipping), so slices run in parallel tasks and touch disjoint data.
    """
    parts = [spark.read.parquet(path).where(p) for p in
             range_slice_predicates(column, lower, upper, slices)]
    return reduce(DataFrame.unionByName, parts)


def jdbc_range_scan(spark: SparkSession, url: str, table: str, column: str, lower: int,
                    upper: int, slices: int, properties: dict[str, str] | None = None
                    ) -> DataFrame:
    """Read a whole database table in `slices` parallel range queries on `column`."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=slices, properties=properties or {})
