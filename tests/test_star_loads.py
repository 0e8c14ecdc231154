"""Incremental star loads, key collisions, and the path from CSV exports to marts."""

from __future__ import annotations

import os
from datetime import datetime

from comparison import assert_same_rows
from helpers import sales
from starling.jobs import snowflake_jobs, star_marts
from starling.operators import star
from starling.plans.star_build import STAR_TABLES, write_star
from starling.plans.star_increment import load_increment, stored_table
from starling.session import scratch_path
from starling.sources.csv_load import scan_csv_folder, store_exports
from test_csv_and_messages import HEADER, _line


def test_increments_add_only_what_is_new(spark):
    old = sales(spark, {}, {"store_phone": None}, {"sale_date": None})
    new = sales(spark, {}, {"store_phone": "+47 2"}, {"customer_age": 31, "sale_date": None})
    target = scratch_path(spark, "t-increment")
    load_increment(spark, old, target, 2020)
    before = {t: stored_table(spark, target, t).collect() for t in STAR_TABLES}
    assert {t: len(rows) for t, rows in before.items()} == {
        "dim_customer": 1, "dim_seller": 1, "dim_product": 1, "dim_supplier": 1, "dim_store": 2,
        "dim_date": 2, "fact_sales": 3}
    for _ in range(2):  # the second time the run has finished already
        load_increment(spark, new, target, 2021)
        after = {t: stored_table(spark, target, t).collect() for t in STAR_TABLES}
        assert {t: len(after[t]) - len(before[t]) for t in STAR_TABLES} == {
            "dim_customer": 1, "dim_seller": 0, "dim_product": 0, "dim_supplier": 0, "dim_store": 1,
            "dim_date": 0, "fact_sales": 3}
    whole = write_star(spark, old.union(new), scratch_path(spark, "t-whole"))
    for table in STAR_TABLES:
        assert set(before[table]) <= set(after[table])
        assert_same_rows(after[table], spark.read.parquet(whole[table]).collect())


def test_yearly_loads_end_at_the_whole_star(spark, small):
    rows = star_marts.star_incremental_load(spark, small).collect()
    last = max(r.load_year for r in rows)
    whole = {r.table_name: r.rows for r in star_marts.star_load(spark, small).collect()}
    assert {r.table_name: r.rows_total for r in rows if r.load_year == last} == whole


def test_colliding_keys_are_hashed_anew(spark, monkeypatch):
    """The first hash is made to collide; dimension and fact then agree on the next one."""
    real = star.tuple_key
    monkeypatch.setattr(star, "tuple_key", lambda attrs, salt=0: real(attrs, salt) if salt
                        else real(attrs) % 1)
    rows = sales(spark, {}, {"store_phone": "+47 2"}, {"store_phone": None})
    paths = write_star(spark, rows, scratch_path(spark, "t-collision"))
    store, fact = (spark.read.parquet(paths[t]) for t in ("dim_store", "fact_sales"))
    assert store.select("store_key").distinct().count() == 3
    assert fact.join(store, "store_key").select("sale_id", "store_phone").distinct().count() == 3


def test_fanout_equals_the_number_of_partial_facts(spark, small):
    found = {r.dimension: r.facts for r in star_marts.star_fanout(spark, small).collect()}
    assert found["all"] == star_marts.star_fact_sales_partial(spark, small).count()


def export_files(spark, *contents: str):
    rows = [(f"pet_sales_export_{i}.csv", datetime(2024, 7, i), c) for i, c in enumerate(contents, 1)]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, content string")


def test_accepted_exports_are_appended_and_rejected_ones_listed(spark):
    """ISO dates are accepted; a file with one line of a field too few is rejected whole."""
    files = export_files(spark, "\n".join([HEADER, _line(sale_date="2021-01-02"), _line()]),
                         "\n".join([HEADER, _line(), _line().rsplit(",", 1)[0]]))
    root = scratch_path(spark, "t-staging")
    for times in (1, 2):
        staging, rejected = store_exports(spark, files, root)
        assert staging.count() == 2 * times
        assert {tuple(r) for r in rejected.collect()} == {("pet_sales_export_2.csv", 3, 1)}
    assert staging.where("sale_date = date'2021-01-02'").count() == 2


def test_exports_to_marts_gives_the_same_rows_again(spark, tmp_path):
    files = export_files(spark, "\n".join([HEADER, _line(), _line(sale_total_price="")]), "broken")
    files.write.parquet(str(tmp_path / "sale_csv_files.parquet"))
    target = scratch_path(spark, "t-exports")
    first, second = (star_marts.exports_to_marts(spark, str(tmp_path), target).collect() for _ in range(2))
    assert first == second and len(first) == 14
    assert {r.table_name: r.rows for r in first if r.layer != "mart"} == {
        "staging": 2, "fact_sales": 2, **{t: 1 for t in STAR_TABLES if t.startswith("dim")}}
    assert len({r.revenue for r in first if r.layer == "mart" and r.revenue}) == 1


def test_folder_scan_places_fields_by_header_name(spark, tmp_path):
    """Made-up files: other column order, a byte-order mark, short and long records, a blank line."""
    (tmp_path / "a.csv").write_text('store_name,id,store_name\r\n"x, ""y""",1, z \r\n\r\nNA\r\nq,2,r,s\r\n')
    (tmp_path / "b.csv").write_text("\ufeffid,store_city\n7,Oslo\n", encoding="utf-8")
    (tmp_path / "c.txt").write_text("id\n1\n")
    rows = scan_csv_folder(spark, str(tmp_path))
    found = rows.select("file_name", "record_no", "field_count", "id", "store_name", "store_city").collect()
    assert sorted(map(tuple, found)) == [
        ("a.csv", 1, 3, "1", " z ", None), ("a.csv", 2, 1, None, None, None),
        ("a.csv", 3, 4, "2", "r", None), ("b.csv", 1, 2, None, None, "Oslo")]
    assert len(rows.columns) == 53


def test_single_marts_are_stored_by_their_sort_key(spark, small):
    mart = star_marts.mart_sales_by_stores(spark, small)
    names = [r.store_name for r in mart.coalesce(1).collect()]
    assert os.path.basename(mart.inputFiles()[0]).startswith("part-") and len(names) > 1


def test_lenient_loader_stores_its_report(spark, small):
    rows = snowflake_jobs.csv_load_lenient(spark, small)
    root = os.path.dirname(os.path.dirname(rows.inputFiles()[0])).removeprefix("file://")
    report = spark.read.parquet(os.path.join(root, "report"))
    assert report.groupBy().sum("rows").first()[0] == rows.count()
