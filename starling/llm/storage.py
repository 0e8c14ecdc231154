"""Cutting lineage with tables in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starling.session import scratch_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once and read back: a lost executor rereads them instead of computing
    them anew, and later steps see the same rows."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
