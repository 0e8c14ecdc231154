"""Sale messages: JSON objects of string values, classified, quarantined and typed.

Works on batch and streaming DataFrames alike (plain column expressions, no state). The
payload is parsed once with `from_json` as a map of strings, so extra keys are ignored and any
field can be tested for presence; numbers are checked against a pattern and converted
exactly to the staging types, dates are read as ISO or month/day/year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.columns import (parse_decimal, parse_integer, parse_iso_or_mdy,
                                        parse_mdy)
from starling.schema import RECORD_COLUMNS

MESSAGE_FIELDS = [(n, t) for n, t in RECORD_COLUMNS if n != "id"]
NUMBER_FIELDS = [(n, t) for n, t in MESSAGE_FIELDS
                 if isinstance(t, (T.IntegerType, T.LongType, T.DecimalType))
                 and n != "product_quantity"]  # stock on hand: without a number it is NULL
OPTIONAL_DATES = ["product_release_date", "product_expiry_date"]
# A sale without one of these cannot be placed, so their numbers may never be blank.
ID_FIELDS = ["sale_customer_id", "sale_seller_id", "sale_product_id"]

# Reasons a message cannot be applied, in order of precedence.
REASONS = ["null", "not_json", "missing_field", "bad_number", "bad_date"]

_VALUES = "_values"
FIELD_PLACES = {name: place for place, (name, _) in enumerate(MESSAGE_FIELDS)}


def parse_payload(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the values of the record fields as a list of strings (NULL when the payload is not
    exactly one JSON object).

    Parsed as an array of one, so that text or a second object after the first makes it invalid.
    A JSON null is a blank value, so a field is NULL only where its key is absent.

    The list is the output of a generator, so each message is parsed once. As a plain column, Spark
    would copy the parsing into a filter above it, once for each of the fields tested there. Names
    are looked up by one lambda: dozens of lookups side by side make code too long to be compiled.
    """
    objects = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit("]")),
                          "array<map<string,string>>",
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def listed(fields: Column) -> Column:
        return F.transform(F.array(*map(F.lit, FIELD_PLACES)), lambda name: F.coalesce(
            F.element_at(fields, name), F.when(F.map_contains_key(fields, name), F.lit(""))))

    values = F.transform(F.array(objects), lambda found: F.when(
        (F.size(found) == 1) & F.get(found, 0).isNotNull(), listed(F.get(found, 0))))
    return messages.select("*", F.explode(values).alias(_VALUES))


def field(name: str) -> Column:
    return F.get(F.col(_VALUES), F.lit(FIELD_PLACES[name]))


def _to_number(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(text, dtype)
    return parse_integer(text, dtype)


def reason(payload: str = "payload", blank_numbers: bool = False) -> Column:
    """The first reason (by precedence) the parsed message is bad, or NULL when it is good. With
    `blank_numbers`, a blank number is a missing value and no fault, except in the three ids."""
    missing = F.exists(_VALUES, lambda value: value.isNull())
    bad_number = F.lit(False)
    for name, dtype in NUMBER_FIELDS:
        bad = _to_number(field(name), dtype).isNull()
        if blank_numbers and name not in ID_FIELDS:
            bad = bad & ~field(name).rlike(r"^\s*$")
        bad_number = bad_number | bad
    bad_date = parse_iso_or_mdy(field("sale_date")).isNull()
    for name in OPTIONAL_DATES:
        bad_date = bad_date | ((field(name) != "") & parse_iso_or_mdy(field(name)).isNull())
    return (F.when(F.col(payload).isNull(), "null")
            .when(F.col(_VALUES).isNull(), "not_json")
            .when(missing, "missing_field")
            .when(bad_number, "bad_number")
            .when(bad_date, "bad_date"))


def classify(messages: DataFrame, payload: str = "payload", blank_numbers: bool = False) -> DataFrame:
    """Messages with their parsed fields and `reason` (NULL for good messages)."""
    return parse_payload(messages, payload).withColumn("reason", reason(payload, blank_numbers))


def quarantine(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bad messages with their reason and the columns `keep`."""
    return (classified.where(F.col("reason").isNotNull())
            .select("msg_offset", "published_at", "payload", "reason", *keep))


def typed_fields() -> list[Column]:
    """The 49 record fields of a good message in the staging types; text kept as sent."""
    cols = []
    for name, dtype in MESSAGE_FIELDS:
        text = field(name)
        if isinstance(dtype, T.DateType):
            value = parse_iso_or_mdy(text)
        elif isinstance(dtype, (T.IntegerType, T.LongType, T.DecimalType)):
            value = _to_number(text, dtype)
        else:
            value = text
        cols.append(value.alias(name))
    return cols


def decode(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed sale row per good message, with msg_offset, published_at and the columns `keep`."""
    return (classified.where(F.col("reason").isNull())
            .select("msg_offset", "published_at", *keep, *typed_fields()))


def judged(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every message with its reason and the columns `keep`: bad ones with their payload, good ones
    with their typed fields."""
    bad = F.col("reason").isNotNull()
    return classified.select("msg_offset", "published_at", *keep, "reason",
                             F.when(bad, F.col("payload")).alias("payload"), *typed_fields())


def dates_month_day_year(messages: DataFrame) -> DataFrame:
    """The three date fields of every message read as month/day/year only; else NULL."""
    parsed = parse_payload(messages)
    return parsed.select("msg_offset", *[parse_mdy(field(n)).alias(n) for n in
                                         ["sale_date", *OPTIONAL_DATES]])


def sale_date_iso(messages: DataFrame) -> DataFrame:
    """The sale date read as ISO or month/day/year and written as yyyy-MM-dd, with validity."""
    parsed = parse_payload(messages)
    day = parse_iso_or_mdy(field("sale_date"))
    return parsed.select("msg_offset", F.date_format(day, "yyyy-MM-dd").alias("sale_date_iso"),
                         day.isNotNull().alias("valid"))
