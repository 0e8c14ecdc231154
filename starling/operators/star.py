"""Star model: five attribute dimensions, a date dimension and the sales fact.

Dimension keys are a 64-bit hash of the whole attribute tuple, with a NULL flag per column so
that ('a', NULL) and (NULL, 'a') differ. The fact can then compute every key from its own row:
building the full-match fact is one narrow projection with no join and no shuffle, and the
keys are identical on every rerun. Each dimension is checked for hash collisions. On one, the
dimension and the fact are hashed with the next salt, so results stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.columns import full_name, revenue
from starling.schema import (CUSTOMER_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS, STORE_ATTRS,
                             SUPPLIER_ATTRS)


@dataclass(frozen=True)
class DimensionSpec:
    """A star dimension: its identity columns, the partial key of the partial-match fact, its
    key column and derived display columns."""

    name: str
    attrs: Sequence[str]
    partial_key: Sequence[str]
    key: str
    derived: dict[str, tuple[str, str]] = field(default_factory=dict)


CUSTOMER = DimensionSpec("customer", CUSTOMER_ATTRS,
                         ["customer_first_name", "customer_last_name", "customer_email"],
                         "customer_key",
                         {"customer_name": ("customer_first_name", "customer_last_name")})
SELLER = DimensionSpec("seller", SELLER_ATTRS,
                       ["seller_first_name", "seller_last_name", "seller_email"],
                       "seller_key",
                       {"seller_name": ("seller_first_name", "seller_last_name")})
PRODUCT = DimensionSpec("product", PRODUCT_ATTRS, ["product_name", "product_category"],
                        "product_key")
SUPPLIER = DimensionSpec("supplier", SUPPLIER_ATTRS, ["supplier_name", "supplier_email"],
                         "supplier_key")
STORE = DimensionSpec("store", STORE_ATTRS, ["store_name", "store_city", "store_country"],
                      "store_key")

STAR_DIMENSIONS = [CUSTOMER, SELLER, PRODUCT, SUPPLIER, STORE]

FACT_COLUMNS = ["sale_id", "customer_key", "seller_key", "product_key", "supplier_key",
                "store_key", "date_key", "sale_quantity", "sale_total_price", "product_rating"]


def tuple_key(attrs: Sequence[str], salt: int = 0) -> Column:
    """Null-aware 64-bit hash of a tuple of columns. Each salt gives another hash."""
    parts: list[Column] = [F.lit(salt)] if salt else []
    for a in attrs:
        parts += [F.isnull(F.col(a)), F.col(a)]
    return F.xxhash64(*parts)


def star_dimension(sales: DataFrame, spec: DimensionSpec, salt: int = 0) -> DataFrame:
    """Every distinct combination of the dimension's attributes (NULLs equal), with its key."""
    dim = sales.select(*spec.attrs).distinct()
    if spec.derived:
        dim = dim.withColumns({n: full_name(a, b) for n, (a, b) in spec.derived.items()})
    return dim.withColumn(spec.key, tuple_key(spec.attrs, salt))


def key_collisions(dim: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one dimension row (empty when the hash is collision-free)."""
    return dim.groupBy(key).count().where(F.col("count") > 1)


def star_dim_date(sales: DataFrame) -> DataFrame:
    """Observed sale dates with year, month, day; a NULL date gets its own row.

    date_key is the calendar key yyyymmdd (0 for the NULL-date row), so the fact derives it
    from the sale date without a join.
    """
    dates = sales.select("sale_date").distinct()
    return dates.select(
        "sale_date",
        date_key("sale_date", null_key=0).alias("date_key"),
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"),
    )


def date_key(col: str, null_key: int | None = None) -> Column:
    d = F.col(col)
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.LongType())
    return F.coalesce(key, F.lit(null_key).cast(T.LongType())) if null_key is not None else key


def star_fact_sales(sales: DataFrame, salts: dict[str, int] | None = None) -> DataFrame:
    """One fact row per sale; each key points at the dimension row equal on all attributes.

    `salts` holds the salt of every dimension whose keys were built with one.
    """
    fact = sales.withColumn("sale_total_price", revenue())
    fact = fact.withColumns({spec.key: tuple_key(spec.attrs, (salts or {}).get(spec.name, 0))
                             for spec in STAR_DIMENSIONS})
    fact = fact.withColumn("date_key", date_key("sale_date"))
    return fact.select(F.col("id").alias("sale_id"), *FACT_COLUMNS[1:])


def star_fact_sales_partial(sales: DataFrame, dims: dict[str, DataFrame],
                            dim_date: DataFrame) -> DataFrame:
    """The partial-match fact: left joins on partial keys, by plain equality.

    A sale repeats once per matching dimension variant; a key containing NULL matches nothing
    and gives a NULL key without multiplying.

    Each sale first meets one list of keys per dimension, so joins move no more rows than there are
    sales. The lists are multiplied out at the end, without a shuffle.
    """
    fact = sales.withColumn("sale_total_price", revenue())
    # A product name has by far the most variants; its lists come last, so no later join moves them.
    specs = sorted(STAR_DIMENSIONS, key=lambda spec: spec is PRODUCT)
    for spec in specs:
        cols = list(spec.partial_key)
        variants = (dims[spec.name].na.drop(subset=cols).groupBy(*cols)
                    .agg(F.collect_list(spec.key).alias(spec.key)))
        fact = fact.join(variants, cols, "left").drop(*cols)
    fact = fact.join(F.broadcast(dim_date.select("sale_date", "date_key")), "sale_date", "left")
    fact = fact.select(F.col("id").alias("sale_id"), *FACT_COLUMNS[1:])
    for spec in specs:
        fact = fact.withColumn(spec.key, F.explode_outer(spec.key))
    return fact


def dimension_variant_audit(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: distinct partial keys, how many match several variants, the most."""
    frames = []
    for spec in STAR_DIMENSIONS:
        cols = list(spec.partial_key)
        per_key = (dims[spec.name]
                   .where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                   .groupBy(*cols).count())
        frames.append(per_key.agg(
            F.lit(spec.name).alias("dimension"),
            F.count(F.lit(1)).alias("partial_keys"),
            F.count(F.when(F.col("count") > 1, 1)).alias("multi_variant_keys"),
            F.coalesce(F.max("count"), F.lit(0)).alias("max_variants"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def partial_key_variants(sales: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Partial keys that match several dimension rows, with their number (`variants`)."""
    return (sales.select(*spec.attrs).distinct().groupBy(*spec.partial_key)
            .agg(F.count(F.lit(1)).alias("variants")).where("variants > 1").na.drop(subset=list(spec.partial_key)))


def star_fanout(sales: DataFrame) -> DataFrame:
    """Per dimension and for all together: how far the partial-match fact multiplies sales.

    The facts themselves are never built. Each sale looks up how many dimension rows its partial
    key matches, and the product of these numbers is its number of facts. Only keys with several
    matches are looked up; they are far fewer than the sales.
    """
    wide = "decimal(38,0)"
    rows = sales.withColumn("_revenue", revenue())
    factors = {"date": F.lit(1).cast(wide)}
    for spec in STAR_DIMENSIONS:
        rows = rows.join(partial_key_variants(sales, spec)
                         .withColumnRenamed("variants", f"_{spec.name}"), list(spec.partial_key), "left")
        factors[spec.name] = F.coalesce(f"_{spec.name}", F.lit(1)).cast(wide)
    factors["all"] = reduce(lambda a, b: (a * b).cast(wide), factors.values())
    sums = rows.agg(F.count(F.lit(1)).alias("sales"), F.sum("_revenue").alias("sales_revenue"),
                    *[F.sum(f).alias(f"facts_{n}") for n, f in factors.items()],
                    *[F.sum(F.col("_revenue") * f).alias(f"revenue_{n}") for n, f in factors.items()])
    money = "decimal(38,2)"
    return sums.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("dimension"), F.col("sales"), F.coalesce(f"facts_{n}", F.lit(0)).cast(wide).alias("facts"),
        F.col("sales_revenue").cast(money).alias("sales_revenue"),
        F.col(f"revenue_{n}").cast(money).alias("fact_revenue")) for n in factors])))
