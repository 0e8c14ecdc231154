"""Table constraint checks as set-based Spark jobs.

Parquet tables have no constraints, so each rule is a query returning the rows that break it.
All rules of a kind run in one scan: the checked columns are unpivoted into
(column_name, value) pairs with `stack` and filtered, instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.schema import MONEY_FIELDS, MONEY_LIMIT, RATING_LIMIT, TEXT_LIMITS


def _stack(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Unpivot (name, value, flag) triples into rows of column_name, value, bad."""
    structs = [F.struct(F.lit(n).alias("column_name"), v.alias("value"), b.alias("bad"))
               for n, v, b in pairs]
    return F.inline(F.array(*structs))


def check_not_null(rows: DataFrame, required: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """One row per row and required column that is NULL, with the row's identifying columns."""
    pairs = [(c, F.lit(None).cast("string"), F.col(c).isNull()) for c in required]
    return (rows.select(*ids, _stack(pairs))
            .where("bad").select(*ids, "column_name"))


def check_unique(rows: DataFrame, key: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values held by more than one row; keys containing NULL never count as repeats."""
    present = rows
    for c in key:
        present = present.where(F.col(c).isNotNull())
    return (present.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                      count_name: str = "rows") -> DataFrame:
    """Non-NULL child key values missing from the parent, with the number of child rows."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    orphans = (child.where(F.col(fk).isNotNull())
               .join(keys, F.col(fk) == F.col("_pk"), "left_anti"))
    return orphans.groupBy(fk).agg(F.count(F.lit(1)).alias(count_name))


def _plain(col: str) -> Column:
    """Decimal text in plain notation (no exponent)."""
    return F.col(col).cast("string")


def type_bound_rules(columns: Sequence[str]) -> list[tuple[str, Column, Column]]:
    """(column, value as text, violates) for every bounded column present in `columns`."""
    rules: list[tuple[str, Column, Column]] = []
    for name, limit in TEXT_LIMITS.items():
        if limit is not None and name in columns:
            rules.append((name, F.col(name), F.length(name) > limit))
    for name in MONEY_FIELDS:
        if name in columns:
            rules.append((name, _plain(name),
                          F.abs(F.col(name)) > F.lit(MONEY_LIMIT).cast("decimal(12,2)")))
    if "product_rating" in columns:
        # The target keeps one decimal place: extra places are rounded, and the rounded value
        # must stay below the limit.
        rules.append(("product_rating", _plain("product_rating"),
                      F.round(F.abs(F.col("product_rating")), 1) >= RATING_LIMIT))
    return rules


def check_type_bounds(rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One row per row and value that would not fit the snowflake staging column types."""
    rules = type_bound_rules(rows.columns)
    return (rows.select(*ids, _stack(rules))
            .where(F.col("bad") & F.col("value").isNotNull())
            .select(*ids, "column_name", "value"))
