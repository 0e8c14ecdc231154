"""Snowflake model: six lookups, supplier, store, customer, seller and product dimensions, fact.

Joins here use plain equality, as the relational model does: a NULL in a join column matches
nothing, so such rows drop out (a store without a state loses its sales; a product whose rows
all miss a lookup value is never inserted). Those losses are exposed by the checks and the
reconciliation reports rather than silently repaired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.keys import dense_number
from starling.operators.merge import first_per_key
from starling.schema import STORE_ATTRS, SUPPLIER_ATTRS

# Lookup name → (source column of the sale record, id column used by the product dimension).
LOOKUPS: dict[str, tuple[str, str]] = {
    "product_category": ("product_category", "category_id"),
    "pet_category": ("pet_category", "pet_category_id"),
    "brand": ("product_brand", "brand_id"),
    "material": ("product_material", "material_id"),
    "color": ("product_color", "color_id"),
    "size": ("product_size", "size_id"),
}

SHORT = {"supplier": "supplier_", "store": "store_"}
SUPPLIER_COLUMNS = [a.removeprefix("supplier_") for a in SUPPLIER_ATTRS]
STORE_COLUMNS = [a.removeprefix("store_") for a in STORE_ATTRS]

CUSTOMER_COLUMNS = ["first_name", "last_name", "age", "email", "country", "postal_code",
                    "pet_type", "pet_name", "pet_breed"]
SELLER_COLUMNS = ["first_name", "last_name", "email", "country", "postal_code"]
PRODUCT_VALUE_COLUMNS = ["name", "price", "quantity", "weight", "description", "rating",
                         "reviews", "release_date", "expiry_date"]


def snow_lookups(sales: DataFrame) -> DataFrame:
    """All six lookups in one scan: (lookup, name, lookup_id) for distinct non-NULL values."""
    pairs = F.array(*[F.struct(F.lit(name).alias("lookup"), F.col(src).alias("name"))
                      for name, (src, _) in LOOKUPS.items()])
    values = (sales.select(F.inline(pairs))
              .where(F.col("name").isNotNull())
              .distinct())
    return dense_number(values, ["lookup", "name"], "lookup_id").select(
        "lookup", "lookup_id", "name")


def lookup_table(lookups: DataFrame, name: str) -> DataFrame:
    """One lookup as its own table: (<id column>, name)."""
    id_col = LOOKUPS[name][1]
    return lookups.where(F.col("lookup") == name).select(F.col("lookup_id").alias(id_col), "name")


def snow_dim_supplier_rows(sales: DataFrame) -> DataFrame:
    """Distinct supplier attribute sets, renamed, before the not-null rule is applied."""
    return sales.select(*[F.col(a).alias(c) for a, c in zip(SUPPLIER_ATTRS, SUPPLIER_COLUMNS)]
                        ).distinct()


def snow_dim_supplier(sales: DataFrame) -> DataFrame:
    """One row per distinct supplier attribute set with a non-NULL name, keyed 1..n."""
    rows = snow_dim_supplier_rows(sales).where(F.col("name").isNotNull())
    return dense_number(rows, SUPPLIER_COLUMNS, "supplier_id").select(
        "supplier_id", *SUPPLIER_COLUMNS)


def snow_dim_store(sales: DataFrame) -> DataFrame:
    """One row per distinct store attribute set (a store without a state is kept), keyed 1..n."""
    rows = sales.select(*[F.col(a).alias(c) for a, c in zip(STORE_ATTRS, STORE_COLUMNS)]
                        ).distinct()
    return dense_number(rows, STORE_COLUMNS, "store_id").select("store_id", *STORE_COLUMNS)


def snow_dim_customer(sales: DataFrame, order: Sequence[Column]) -> DataFrame:
    """One row per customer id with the attributes of its first-arriving sale."""
    attrs = [f"customer_{c}" for c in CUSTOMER_COLUMNS]
    picked = first_per_key(sales, ["sale_customer_id"], attrs, order)
    return picked.select(F.col("sale_customer_id").alias("customer_id"),
                         *[F.col(a).alias(c) for a, c in zip(attrs, CUSTOMER_COLUMNS)])


def snow_dim_seller(sales: DataFrame, order: Sequence[Column]) -> DataFrame:
    """One row per seller id with the attributes of its first-arriving sale."""
    attrs = [f"seller_{c}" for c in SELLER_COLUMNS]
    picked = first_per_key(sales, ["sale_seller_id"], attrs, order)
    return picked.select(F.col("sale_seller_id").alias("seller_id"),
                         *[F.col(a).alias(c) for a, c in zip(attrs, SELLER_COLUMNS)])


def snow_dim_product(sales: DataFrame, order: Sequence[Column], dim_supplier: DataFrame,
                     lookups: DataFrame) -> DataFrame:
    """Product rows linked to their supplier and six lookups; first surviving row per id.

    A row survives the inner joins exactly when its supplier columns and lookup columns are all
    non-NULL, because the supplier dimension and the lookups hold every non-NULL combination
    and value of the same sales. So the job filters on that, keeps the first surviving row per
    product id (a partial aggregate, products are far fewer than sales) and only then joins the
    small per-product result to the supplier dimension and lookups to fetch their ids.
    """
    product_attrs = [f"product_{c}" for c in PRODUCT_VALUE_COLUMNS]
    link_cols = list(SUPPLIER_ATTRS) + [src for src, _ in LOOKUPS.values()]
    survivors = sales.where(F.col("sale_product_id").isNotNull())
    for c in link_cols:
        survivors = survivors.where(F.col(c).isNotNull())
    picked = first_per_key(survivors, ["sale_product_id"], product_attrs + link_cols, order)
    sup = dim_supplier.select("supplier_id", *[F.col(c).alias(a) for a, c in
                                               zip(SUPPLIER_ATTRS, SUPPLIER_COLUMNS)])
    out = picked.join(sup, list(SUPPLIER_ATTRS), "inner")
    for name, (src, id_col) in LOOKUPS.items():
        lk = lookup_table(lookups, name).withColumnRenamed("name", src)
        out = out.join(lk, src, "inner")
    return out.select(
        F.col("sale_product_id").alias("product_id"),
        *[F.col(a).alias(c) for a, c in zip(product_attrs, PRODUCT_VALUE_COLUMNS)],
        "supplier_id", *[id_col for _, id_col in LOOKUPS.values()])


def snow_fact_sales(numbered_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """One row per sale whose store equals a store row on all seven attributes (plain =)."""
    store = dim_store.select("store_id", *[F.col(c).alias(a) for a, c in
                                           zip(STORE_ATTRS, STORE_COLUMNS)])
    joined = numbered_sales.join(store, list(STORE_ATTRS), "inner")
    return joined.select(
        "sale_id", "sale_date",
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_id",
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"))
