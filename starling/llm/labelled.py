"""Bounded samples of labelled documents, and the curve that turns a model's values into chances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are kept for measuring a model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def bounded_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most `most` distinct doc_ids, chosen by a hash, so the same ones in every run."""
    ids = rows.select("doc_id").where("doc_id is not null").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_curve(rows: np.ndarray, labels: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Logistic regression, slightly regularised. Steps use an upper bound of the curvature, so
    none overshoots even where a line parts the classes."""
    ridge = 0.01
    bend = np.linalg.inv(rows.T @ rows / 4 + ridge * np.eye(rows.shape[1]))
    weight = np.zeros(rows.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weight, -30, 30)))
        weight = weight + bend @ (rows.T @ (labels - guess) - ridge * weight)
    return weight
