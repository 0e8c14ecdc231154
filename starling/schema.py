"""Column layout of the flat 50-column pet-shop sale record and its attribute groups.

The wide record inlines customer, seller, product, store and supplier attributes. The groups
below name the columns each dimension is built from; every model (star, snowflake, stream)
selects from these lists, so the operators also work on other wide tables with the same names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The record columns in file order, with the staging table's types.
RECORD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", T.DecimalType(12, 2)),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", T.DecimalType(12, 2)),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", T.DecimalType(12, 2)),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.DecimalType(4, 2)),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

RECORD_NAMES: list[str] = [name for name, _ in RECORD_COLUMNS]
RECORD_TYPES: dict[str, T.DataType] = dict(RECORD_COLUMNS)

# Columns the staging table adds to the record: which export file a row came from and when.
LOAD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("loaded_at", T.TimestampType()),
]

STAGING_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RECORD_COLUMNS + LOAD_COLUMNS]
)

CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
SELLER_ATTRS = [
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
]
PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_quantity", "product_weight",
    "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "pet_category",
]
SUPPLIER_ATTRS = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]
STORE_ATTRS = [
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
]

# Numeric record fields, grouped by how text converts to them.
INTEGER_FIELDS = [n for n, t in RECORD_COLUMNS if isinstance(t, (T.IntegerType, T.LongType))]
DECIMAL_FIELDS = [n for n, t in RECORD_COLUMNS if isinstance(t, T.DecimalType)]
DATE_FIELDS = [n for n, t in RECORD_COLUMNS if isinstance(t, T.DateType)]
TEXT_FIELDS = [n for n, t in RECORD_COLUMNS if isinstance(t, T.StringType)]

# Character limits of the snowflake staging columns (the relational model's VARCHAR sizes).
# Postal codes 20; locations and addresses 200; emails, product, store and supplier names and
# supplier contact 100; product descriptions unlimited; every other text column 50.
TEXT_LIMITS: dict[str, int | None] = {}
for _name in TEXT_FIELDS:
    if _name.endswith("postal_code"):
        TEXT_LIMITS[_name] = 20
    elif _name in ("store_location", "supplier_address"):
        TEXT_LIMITS[_name] = 200
    elif _name.endswith("email") or _name in (
        "product_name", "store_name", "supplier_name", "supplier_contact"
    ):
        TEXT_LIMITS[_name] = 100
    elif _name == "product_description":
        TEXT_LIMITS[_name] = None
    else:
        TEXT_LIMITS[_name] = 50

# Money columns of the snowflake staging table are DECIMAL(10,2); the rating is DECIMAL(3,1).
MONEY_FIELDS = ["product_price", "sale_total_price", "product_weight"]
MONEY_LIMIT = "99999999.99"
RATING_LIMIT = 100
