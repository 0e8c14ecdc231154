"""Column expressions shared by the models: names, totals, casts, dates and arrival order.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name, exactly as stored; NULL when either part is NULL.

    `concat` (not `concat_ws`) keeps the NULL: a missing last name must not produce "Ana ".
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def revenue(total: str = "sale_total_price", price: str = "product_price",
            quantity: str = "sale_quantity") -> Column:
    """The sale total, or unit price × quantity when the total is missing, computed exactly.

    A present total is never recomputed (discounts and returns keep their value). The decimal
    product of DECIMAL(12,2) and INT is DECIMAL(23,2), so no rounding or overflow occurs.
    """
    return F.coalesce(F.col(total).cast(T.DecimalType(23, 2)),
                      F.col(price) * F.col(quantity).cast(T.DecimalType(10, 0)))


def total_price_fallback(sales: DataFrame, total: str = "sale_total_price") -> DataFrame:
    """Replace the sale total column by `revenue()`."""
    return sales.withColumn(total, revenue(total))


# Working types of the star job: money and rating as floating point, counts as integers.
STAR_WORKING_TYPES: dict[str, T.DataType] = {
    "product_price": T.DoubleType(),
    "sale_total_price": T.DoubleType(),
    "product_rating": T.DoubleType(),
    "sale_quantity": T.IntegerType(),
    "customer_age": T.IntegerType(),
    "sale_date": T.DateType(),
}


def cast_columns(frame: DataFrame, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Cast the named columns, leaving every other column and the column order unchanged.

    Decimal to double gives the nearest double of the exact decimal; NULL stays NULL.
    """
    types = STAR_WORKING_TYPES if types is None else types
    return frame.withColumns({c: F.col(c).cast(t) for c, t in types.items()
                              if c in frame.columns})


def file_number(source_file: str | Column = "source_file") -> Column:
    """The number in an export file name (`pet_sales_12.csv` → 12), so file 10 sorts after 2."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(col, r"(\d+)\D*$", 1).try_cast(T.LongType())


def staging_arrival_order() -> list[Column]:
    """Arrival order of staging rows: load time, then the file's number, then the row id."""
    return [F.col("loaded_at"), file_number("source_file"), F.col("id")]


def arrival_struct(order: Iterable[Column]) -> Column:
    """A struct that compares field by field, usable as the ordering of `min_by`/`max_by`."""
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])


# Date text accepted by the loaders: month/day/year with one or two digit month and day and a
# four digit year, or year-month-day in the same widths.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_mdy(text: Column) -> Column:
    """Month/day/year text naming a real calendar day → date; anything else → NULL."""
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def parse_iso(text: Column) -> Column:
    """Year-month-day text naming a real calendar day → date; anything else → NULL."""
    return F.when(text.rlike(ISO_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def parse_iso_or_mdy(text: Column) -> Column:
    """ISO first, then month/day/year; the first that names a real day wins, else NULL."""
    return F.coalesce(parse_iso(text), parse_mdy(text))


INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_integer(text: Column, dtype: T.DataType) -> Column:
    """Integer text → `dtype`; NULL when it is not an integer or does not fit."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_decimal(text: Column, dtype: T.DataType) -> Column:
    """Plain decimal text → `dtype`; NULL when it is not a number or does not fit."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
