"""Bringing a stored star schema up to date with newly loaded sales.

Every load is a run with a number of its own. A run writes only rows that no earlier run stored,
into folders named after it, and then its marker. Readers see runs with a marker. So a run that
failed can be repeated, and repeating a finished one adds nothing. Stored rows and keys never
change: keys are hashes of the attributes, and every run uses the same ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.star import (STAR_DIMENSIONS, key_collisions, star_dim_date, star_dimension,
                                     star_fact_sales)
from starling.plans.star_build import STAR_TABLES
from starling.sources.sinks import overwrite_table
from starling.sources.tables import read_if_written


def finished_runs(spark: SparkSession, target: str) -> DataFrame | None:
    """The markers: run, table_name and rows_added; None before the first finished run."""
    return read_if_written(spark, os.path.join(target, "_runs"))


def stored_table(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """Rows of a star table from all finished runs; None before the first."""
    runs = finished_runs(spark, target)
    if runs is None:
        return None
    # One number for each load.
    done = [row["run"] for row in runs.select("run").distinct().collect()]
    return spark.read.parquet(os.path.join(target, table)).where(F.col("run").isin(done)).drop("run")


def unseen_rows(rows: DataFrame, stored: DataFrame | None, attrs: list[str]) -> DataFrame:
    """The rows whose attributes (NULLs equal) are not stored yet."""
    if stored is None:
        return rows
    known = stored.select(*[F.col(a).alias(f"_s_{a}") for a in attrs])
    return rows.join(known, [F.col(a).eqNullSafe(F.col(f"_s_{a}")) for a in attrs], "left_anti")


def load_increment(spark: SparkSession, sales: DataFrame, target: str, run: int) -> None:
    """Add the sales of one run to the star under `target`; nothing if the run has finished.

    Raises an error if two attribute sets share a key, which has a chance of one in a million for
    six million rows in a dimension. Then the star must be built anew by `write_star`.
    """
    runs = finished_runs(spark, target)
    if runs is not None and not runs.where(F.col("run") == run).isEmpty():
        return
    tables = {f"dim_{spec.name}": (star_dimension(sales, spec), list(spec.attrs))
              for spec in STAR_DIMENSIONS}
    tables["dim_date"] = (star_dim_date(sales), ["sale_date"])
    added = []
    for table in STAR_TABLES:
        path = os.path.join(target, table, f"run={run}")
        if table == "fact_sales":
            overwrite_table(star_fact_sales(sales), path)
        else:
            rows, attrs = tables[table]
            stored = stored_table(spark, target, table)
            overwrite_table(unseen_rows(rows, stored, attrs), path)
            new, key = spark.read.parquet(path), table.replace("dim_", "") + "_key"
            every = new if stored is None else new.unionByName(stored)
            if not key_collisions(every.select(key), key).isEmpty():
                raise ValueError(f"two rows of {table} share a key")
        added.append(spark.read.parquet(path).agg(F.lit(table).alias("table_name"),
                                                  F.count(F.lit(1)).alias("rows_added")))
    marker = added[0]
    for one in added[1:]:
        marker = marker.union(one)
    overwrite_table(marker.coalesce(1), os.path.join(target, "_runs", f"run={run}"))
