"""Small hand-made inputs for the quirks of the three models."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import sales
from starling.functions.columns import (full_name, parse_iso_or_mdy, parse_mdy,
                                        staging_arrival_order)
from starling.functions.keys import dense_number
from starling.operators import history
from starling.operators import marts as M
from starling.operators import reports as R
from starling.operators import snowflake as S
from starling.operators.merge import first_per_key, insert_if_absent, scd1_upsert
from starling.operators.star import (PRODUCT, STAR_DIMENSIONS, star_dim_date, star_dimension,
                                     star_fact_sales, star_fact_sales_partial, tuple_key)
from starling.plans.star_build import write_star
from starling.schema import CUSTOMER_ATTRS, STORE_ATTRS
from starling.session import scratch_path


def test_partial_match_multiplies_and_full_match_does_not(spark):
    rows = sales(spark, {"sale_total_price": Decimal("10.00")},
                 {"sale_total_price": Decimal("20.00"), "product_price": Decimal("20.00")})
    dims = {s.name: star_dimension(rows, s) for s in STAR_DIMENSIONS}
    partial = star_fact_sales_partial(rows, dims, star_dim_date(rows))
    assert partial.count() == 4
    assert partial.agg(F.sum("sale_total_price")).first()[0] == Decimal("60.00")
    full = star_fact_sales(rows)
    assert full.count() == 2
    assert full.agg(F.sum("sale_total_price")).first()[0] == Decimal("30.00")


def test_partial_match_joins_before_it_multiplies(spark):
    """Lists of keys are multiplied out above all joins, so no join moves repeated sales."""
    rows = sales(spark, {}, {"product_price": Decimal("20.00")}, {"product_category": None})
    dims = {s.name: star_dimension(rows, s) for s in STAR_DIMENSIONS}
    partial = star_fact_sales_partial(rows, dims, star_dim_date(rows))
    plan = partial._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate explode") < plan.index("Join LeftOuter")
    assert sorted((r.sale_id, r.product_key is None) for r in partial.collect()) == [
        (1, False), (1, False), (2, False), (2, False), (3, True)]


def test_only_repeated_lines_are_shuffled(spark, monkeypatch):
    early, late = datetime(2021, 2, 1), datetime(2021, 3, 1)
    rows = sales(spark, {"id": 1}, {"id": 1, "loaded_at": late}, {"id": 2}, {"id": 2},
                 {"id": None}, {"id": None, "loaded_at": late}, {"id": 1, "source_file": None})
    expected = [("None", "1", early), ("pet_sales_1.csv", "1", late), ("pet_sales_1.csv", "2", early),
                ("pet_sales_1.csv", "None", late)]
    for limit in (history.BROADCAST_LINES, 0):
        monkeypatch.setattr(history, "BROADCAST_LINES", limit)
        cleaned = history.staging_deduplicate(rows)
        assert sorted((str(r.source_file), str(r.id), r.loaded_at) for r in cleaned.collect()) == expected
        plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
        assert ("LeftAnti" in plan) == (limit > 0)


def test_fact_keys_point_at_the_equal_dimension_row(spark):
    rows = sales(spark, {}, {"customer_email": "other@example.test"},
                 {"customer_last_name": None}, {"sale_date": None})
    paths = write_star(spark, rows, scratch_path(spark, "t-star"))
    star = {table: spark.read.parquet(path) for table, path in paths.items()}
    fact, dim = star["fact_sales"], star["dim_customer"]
    assert fact.join(dim, "customer_key", "left_anti").count() == 0
    assert dim.count() == 3
    assert dim.where(F.col("customer_name").isNull()).count() == 1
    assert fact.where(F.col("date_key").isNull()).count() == 1
    assert star["dim_date"].where(F.col("sale_date").isNull()).count() == 1


def test_tuple_key_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = df.select(tuple_key(["x", "y"]).alias("k")).distinct().count()
    assert keys == 2


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = sales(spark, *[{"store_name": f"S{i % 7}", "store_city": f"C{i % 3}"}
                          for i in range(40)])
    stores = rows.select(*STORE_ATTRS).distinct()
    one = dense_number(stores.coalesce(1), STORE_ATTRS, "k").collect()
    many = dense_number(stores.repartition(7), STORE_ATTRS, "k").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    assert sorted(r["k"] for r in one) == list(range(1, len(one) + 1))


def test_total_fallback_is_exact(spark):
    rows = sales(spark, {"sale_total_price": Decimal("0.10")},
                 {"sale_total_price": None, "product_price": Decimal("0.10"),
                  "sale_quantity": 2})
    total = M.with_revenue(rows).agg(F.sum("revenue")).first()[0]
    assert total == Decimal("0.30")


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(" Ana ", "B"), ("Ana", None)], "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == [" Ana  B", None]


def test_review_count_counts_rated_sales(spark):
    rows = sales(spark, {"product_rating": Decimal("4")}, {"product_rating": Decimal("5")},
                 {"product_rating": None, "product_reviews": 900})
    row = M.mart_sales_by_products(M.with_revenue(rows)).first()
    assert row["review_count"] == 2 and row["avg_rating"] == 4.5


def test_supplier_price_is_revenue_per_unit_and_guards_zero(spark):
    rows = sales(spark, {"sale_total_price": Decimal("10"), "sale_quantity": 1},
                 {"sale_total_price": Decimal("90"), "sale_quantity": 3},
                 {"supplier_name": "Zero", "sale_quantity": 0})
    got = {r["supplier_name"]: r["avg_price"]
           for r in M.mart_sales_by_suppliers(M.with_revenue(rows)).collect()}
    assert got == {"Supply Co": 25.0, "Zero": None}


def test_correlation_is_null_for_constant_or_single_input(spark):
    rows = sales(spark, {"product_name": "One"},
                 {"product_name": "Flat", "sale_quantity": 1},
                 {"product_name": "Flat", "sale_quantity": 2})
    got = {r["product_name"]: r["rating_sales_correlation"]
           for r in M.mart_product_quality(M.with_revenue(rows)).collect()}
    assert got == {"One": None, "Flat": None}


def test_previous_month_is_null_across_a_gap(spark):
    rows = sales(spark, {"sale_date": date(2021, 1, 5)}, {"sale_date": date(2021, 3, 5)})
    cmp = R.report_period_comparison(M.mart_sales_by_time(M.with_revenue(rows)))
    march = cmp.where("month = 3").first()
    assert march["prev_month_revenue"] is None and march["mom_change"] is None


def test_rating_extremes_keep_ties(spark):
    rows = sales(spark, {"product_name": "A"}, {"product_name": "B"})
    got = R.report_rating_extremes(M.mart_product_quality(M.with_revenue(rows))).collect()
    assert sorted((r["side"], r["product_name"]) for r in got) == [
        ("highest", "A"), ("highest", "B"), ("lowest", "A"), ("lowest", "B")]


def test_snowflake_store_with_null_state_loses_its_sales(spark):
    rows = sales(spark, {}, {"store_state": None, "store_name": "NoState"})
    numbered = rows.withColumn("sale_id", F.col("id"))
    fact = S.snow_fact_sales(numbered, S.snow_dim_store(rows))
    assert [r["sale_id"] for r in fact.collect()] == [1]
    assert S.snow_dim_store(rows).count() == 2


def test_product_with_null_brand_everywhere_is_absent(spark):
    rows = sales(spark, {}, {"sale_product_id": 301, "product_brand": None})
    order = staging_arrival_order()
    products = S.snow_dim_product(rows, order, S.snow_dim_supplier(rows), S.snow_lookups(rows))
    assert [r["product_id"] for r in products.collect()] == [300]


def test_first_wins_last_wins_and_stable_keys(spark):
    early, late = datetime(2021, 1, 1), datetime(2023, 1, 1)
    rows = sales(spark, {"customer_email": "a@example.test", "loaded_at": early},
                 {"customer_email": "b@example.test", "loaded_at": late,
                  "sale_date": date(2020, 1, 1)})
    order = staging_arrival_order()
    first = first_per_key(rows, ["sale_customer_id"], CUSTOMER_ATTRS, order).first()
    assert first["customer_email"] == "a@example.test"
    old = rows.where(F.col("loaded_at") < datetime(2022, 1, 1))
    new = rows.where(F.col("loaded_at") >= datetime(2022, 1, 1))
    step1 = scd1_upsert(None, old, ["sale_customer_id"], CUSTOMER_ATTRS, order, "sk")
    step2 = scd1_upsert(step1, new, ["sale_customer_id"], CUSTOMER_ATTRS, order, "sk").first()
    assert step2["customer_email"] == "b@example.test"
    assert step2["sk"] == step1.first()["sk"]
    target = first_per_key(old, ["sale_customer_id"], CUSTOMER_ATTRS, order)
    merged = insert_if_absent(target, new, ["sale_customer_id"], CUSTOMER_ATTRS, order)
    again = insert_if_absent(merged, new, ["sale_customer_id"], CUSTOMER_ATTRS, order)
    assert merged.first()["customer_email"] == "a@example.test"
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_scd1_keeps_nulls_of_the_latest_row(spark):
    rows = sales(spark, {"customer_age": 30, "loaded_at": datetime(2021, 1, 1)},
                 {"customer_age": None, "loaded_at": datetime(2021, 6, 1)})
    out = scd1_upsert(None, rows, ["sale_customer_id"], CUSTOMER_ATTRS,
                      staging_arrival_order(), "sk").first()
    assert out["customer_age"] is None


def test_date_parsing(spark):
    df = spark.createDataFrame([("1/3/2021",), ("2021-01-03",), ("2/30/2024",), ("13/01/2024",),
                                ("yesterday",), ("",), (None,)], "t string")
    got = df.select(parse_mdy(F.col("t")).alias("a"),
                    parse_iso_or_mdy(F.col("t")).alias("b")).collect()
    assert [r["a"] for r in got] == [date(2021, 1, 3), None, None, None, None, None, None]
    assert [r["b"] for r in got] == [date(2021, 1, 3), date(2021, 1, 3), None, None, None,
                                     None, None]


def test_product_dimension_keeps_price_variants(spark):
    rows = sales(spark, {}, {"product_price": Decimal("11.00")})
    assert star_dimension(rows, PRODUCT).count() == 2


def test_arrival_numbering_ignores_partitioning(spark, small):
    from starling.functions.keys import row_id_assign
    rows = spark.read.parquet(f"{small}/sale_records.parquet").select("source_file", "id",
                                                                     "loaded_at")
    order = staging_arrival_order()
    one = row_id_assign(rows.coalesce(1), order).collect()
    many = row_id_assign(rows.repartition(13), order).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    ids = sorted(r["sale_id"] for r in one)
    assert ids == list(range(1, len(ids) + 1))


def test_identical_rows_take_consecutive_numbers(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("a", 1), ("a", 1)], "k string, v int")
    got = sorted((r["k"], r["n"]) for r in dense_number(df, ["k", "v"], "n").collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 4)]
