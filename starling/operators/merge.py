"""Per-key row selection and table merges: first-wins, last-wins, insert-if-absent, SCD type 1.

Choosing a whole row per key uses `min_by`/`max_by` over a struct of the attributes, ordered by
an arrival struct. These are ordinary aggregates with a partial (map-side) step, so a key that
holds a third of all rows is reduced inside each task before the shuffle; no group is ever
collected into one task. A per-column `first`/`coalesce` would mix values of different rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import arrival_struct
from starling.functions.keys import dense_number


def _pick_per_key(rows: DataFrame, key: Sequence[str], attrs: Sequence[str],
                  order: Sequence[Column], latest: bool, keep_order: bool) -> DataFrame:
    picker = F.max_by if latest else F.min_by
    payload = F.struct(*[F.col(a) for a in attrs])
    seq = arrival_struct(order)
    aggs = [picker(payload, seq).alias("_row")]
    if keep_order:
        aggs.append((F.max(seq) if latest else F.min(seq)).alias("_seq"))
    picked = rows.groupBy(*key).agg(*aggs)
    cols = [*key, *[F.col(f"_row.{a}").alias(a) for a in attrs]]
    if keep_order:
        cols.append("_seq")
    return picked.select(*cols)


def first_per_key(rows: DataFrame, key: Sequence[str], attrs: Sequence[str],
                  order: Sequence[Column], keep_order: bool = False) -> DataFrame:
    """One row per key with the attributes of its first-arriving row (NULL keys dropped)."""
    present = rows.where(_all_present(key))
    return _pick_per_key(present, key, attrs, order, latest=False, keep_order=keep_order)


def last_per_key(rows: DataFrame, key: Sequence[str], attrs: Sequence[str],
                 order: Sequence[Column], keep_order: bool = False) -> DataFrame:
    """One row per key with every attribute (NULLs included) of its last-arriving row."""
    present = rows.where(_all_present(key))
    return _pick_per_key(present, key, attrs, order, latest=True, keep_order=keep_order)


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: Sequence[str],
                     attrs: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add the first-arriving incoming row of every key absent from `target`.

    Existing rows never change, and merging the same incoming rows again changes nothing.
    """
    fresh = first_per_key(incoming, key, attrs, order)
    added = fresh.join(target.select(*key), list(key), "left_anti")
    return target.select(*key, *attrs).unionByName(added)


def scd1_upsert(target: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                attrs: Sequence[str], order: Sequence[Column], sk: str,
                start: int | None = None) -> DataFrame:
    """Insert or overwrite every attribute (NULLs too) by business key, keeping surrogate keys.

    The target holds `key`, `attrs`, `sk` and `_seq` (the arrival position of the row that
    wrote the current values). An incoming row replaces a stored one only when it arrived
    later, so applying batches in any grouping gives the same table. Keys new to the target
    are numbered from `start` (default max(sk) + 1) in order of their first arrival.
    """
    def number(frame: DataFrame, first: int) -> DataFrame:
        return dense_number(frame, [F.col("_first"), *[F.col(k) for k in key]], sk, first)

    latest = last_per_key(incoming, key, attrs, order, keep_order=True)
    first_seen = (incoming.where(_all_present(key)).groupBy(*key)
                  .agg(F.min(arrival_struct(order)).alias("_first")))
    latest = latest.join(first_seen, list(key))
    if target is None:
        start = 1 if start is None else start
        merged_old = None
    else:
        if start is None:
            start = (target.agg(F.max(sk)).first()[0] or 0) + 1
        t = target.select(*key, *[F.col(a).alias(f"_t_{a}") for a in attrs],
                          F.col(sk), F.col("_seq").alias("_t_seq"))
        merged_old = latest.join(t, list(key), "full_outer")
    if merged_old is None:
        return number(latest, start).select(*key, *attrs, sk, "_seq")
    take_new = F.col("_t_seq").isNull() | (F.col("_seq").isNotNull()
                                           & (F.col("_seq") > F.col("_t_seq")))
    chosen = merged_old.select(
        *key,
        *[F.when(take_new, F.col(a)).otherwise(F.col(f"_t_{a}")).alias(a) for a in attrs],
        F.col(sk), F.col("_first"),
        F.when(take_new, F.col("_seq")).otherwise(F.col("_t_seq")).alias("_seq"))
    kept = chosen.where(F.col(sk).isNotNull())
    new = chosen.where(F.col(sk).isNull()).drop(sk)
    numbered = number(new, start)
    return (kept.select(*key, *attrs, sk, "_seq")
            .unionByName(numbered.select(*key, *attrs, sk, "_seq")))
