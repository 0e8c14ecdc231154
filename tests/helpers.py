"""Building small staging tables for tests. All names and values are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from starling.schema import STAGING_SCHEMA

BASE = {
    "id": 1, "customer_first_name": "Ana", "customer_last_name": "Berg", "customer_age": 30,
    "customer_email": "ana@example.test", "customer_country": "Norway",
    "customer_postal_code": "0150", "customer_pet_type": "Cat", "customer_pet_name": "Moss",
    "customer_pet_breed": "Siamese", "seller_first_name": "Bo", "seller_last_name": "Lind",
    "seller_email": "bo@example.test", "seller_country": "Sweden", "seller_postal_code": "111",
    "product_name": "Ball", "product_category": "Toys", "product_price": Decimal("10.00"),
    "product_quantity": 5, "sale_date": date(2021, 1, 3), "sale_customer_id": 100,
    "sale_seller_id": 200, "sale_product_id": 300, "sale_quantity": 1,
    "sale_total_price": Decimal("10.00"), "store_name": "Paws", "store_location": "Main St 1",
    "store_city": "Oslo", "store_state": "Oslo", "store_country": "Norway",
    "store_phone": "+47 1", "store_email": "paws@example.test", "pet_category": "Cats",
    "product_weight": Decimal("0.50"), "product_color": "Red", "product_size": "S",
    "product_brand": "Fun", "product_material": "Rubber", "product_description": "A ball",
    "product_rating": Decimal("4.00"), "product_reviews": 10,
    "product_release_date": date(2020, 1, 1), "product_expiry_date": None,
    "supplier_name": "Supply Co", "supplier_contact": "Cy", "supplier_email": "s@example.test",
    "supplier_phone": "+1", "supplier_address": "Road 2", "supplier_city": "Bergen",
    "supplier_country": "Norway", "source_file": "pet_sales_1.csv",
    "loaded_at": datetime(2021, 2, 1, 0, 0),
}


def sales(spark, *changes: dict):
    """One staging row per dict: the base sale with the given fields changed."""
    rows = []
    for i, change in enumerate(changes):
        row = {**BASE, "id": i + 1, **change}
        rows.append(tuple(row[f.name] for f in STAGING_SCHEMA.fields))
    return spark.createDataFrame(rows, STAGING_SCHEMA)
