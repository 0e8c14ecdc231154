"""Building the star schema: dimensions with checked keys, the fact, and the table writes."""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from starling.operators.star import (STAR_DIMENSIONS, DimensionSpec, key_collisions,
                                     star_dim_date, star_dimension, star_fact_sales)
from starling.sources.sinks import overwrite_table

STAR_TABLES = ["dim_customer", "dim_seller", "dim_product", "dim_supplier", "dim_store",
               "dim_date", "fact_sales"]


def checked_dimension(sales: DataFrame, spec: DimensionSpec, path: str) -> int:
    """Write the dimension to `path` and return the salt of its keys: the first without a
    collision. Each salt is a new hash, so one retry is rare and a second all but impossible."""
    for salt in count():
        overwrite_table(star_dimension(sales, spec, salt), path)
        if key_collisions(sales.sparkSession.read.parquet(path), spec.key).isEmpty():
            return salt


def write_star(spark: SparkSession, sales: DataFrame, target: str) -> dict[str, str]:
    """Create or replace the seven star tables under `target`, dimensions before the fact.

    Each dimension is written once and its keys are checked on the written table. The fact computes
    its keys from the same attributes and salts, so the two always agree. Returns the path of every
    written table.
    """
    paths = {name: os.path.join(target, name) for name in STAR_TABLES}
    salts = {spec.name: checked_dimension(sales, spec, paths[f"dim_{spec.name}"])
             for spec in STAR_DIMENSIONS}
    overwrite_table(star_dim_date(sales), paths["dim_date"])
    overwrite_table(star_fact_sales(sales, salts), paths["fact_sales"])
    return paths
