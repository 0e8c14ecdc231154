"""CSV export parsing (three dialects) and message classification on made-up inputs."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pandas as pd

from helpers import BASE
from starling.schema import RECORD_NAMES
from starling.sources.csv_load import lenient_report, load_lenient, load_strict
from starling.streaming.messages import classify, decode
from starling.streaming.topic import csv_messages

HEADER = ",".join(RECORD_NAMES)


def _line(**changes) -> str:
    """A CSV line of the made-up base sale, with raw field texts replaced."""
    values = []
    for name in RECORD_NAMES:
        v = BASE[name]
        if isinstance(v, date):
            v = f"{v.month}/{v.day}/{v.year}"
        values.append("" if v is None else str(v))
    for name, raw in changes.items():
        values[RECORD_NAMES.index(name)] = raw
    return ",".join(values)


def _files(spark, *files: tuple[str, str]):
    rows = [(name, datetime(2024, 7, i + 1), content) for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, content string")


def test_strict_blanks_quotes_and_multiline(spark):
    good = "\r\n".join([HEADER, _line(store_state='""'), _line(store_state=""),
                        _line(store_state="NA", product_description='"two\r\nlines, ""q"""'),
                        ""])
    files = _files(spark, ("pet_sales_export_1.csv", good),
                   ("pet_sales_export_2.csv", HEADER + "\n"))
    rows, rejected = load_strict(files)
    got = Counter((r["store_state"], r["product_description"]) for r in rows.collect())
    assert got == Counter([("", "A ball"), (None, "A ball"), ("NA", 'two\r\nlines, "q"')])
    assert rejected.count() == 0


def test_strict_rejects_whole_file(spark):
    bad_age = "\n".join([HEADER, _line(), _line(customer_age="abc")])
    short = "\n".join([HEADER, _line(), ",".join(_line().split(",")[:-2])])
    escaped = "\n".join([HEADER, _line(product_description='"say \\"hi\\" now"')])
    bad_date = "\n".join([HEADER, _line(sale_date="2/30/2024")])
    ok = "\n".join([HEADER, _line(), _line()])
    files = _files(spark, ("a_1.csv", bad_age), ("a_2.csv", short), ("a_3.csv", escaped),
                   ("a_4.csv", bad_date), ("a_5.csv", ok))
    rows, rejected = load_strict(files)
    assert rows.count() == 2
    got = {r["file_name"]: r["first_bad_line"] for r in rejected.collect()}
    assert got == {"a_1.csv": 3, "a_2.csv": 3, "a_3.csv": 2, "a_4.csv": 2}


def test_lenient_by_header_name(spark):
    names = list(RECORD_NAMES)
    names[1], names[2] = names[2], names[1]
    swapped = ",".join(names)
    line = _line(customer_first_name="Berg", customer_last_name="Ana", store_state="NA",
                 product_description='"say \\"hi\\""', product_rating="4.25")
    short = ",".join(_line().split(",")[:-2])
    long = _line() + ",extra"
    content = "﻿" + "\n".join([swapped, line, short, long])
    rows, skipped = load_lenient(_files(spark, ("b_1.csv", content)))
    got = rows.orderBy("supplier_city").collect()
    assert len(got) == 2 and skipped.count() == 0
    first = [r for r in got if r["supplier_city"] is not None][0]
    assert (first["customer_first_name"], first["customer_last_name"]) == ("Ana", "Berg")
    assert first["store_state"] is None
    assert first["product_description"] == 'say "hi"'
    assert first["product_rating"] == Decimal("4.3")
    padded = [r for r in got if r["supplier_city"] is None][0]
    assert padded["supplier_country"] is None


def test_lenient_skips_files_that_do_not_convert(spark):
    bad = "\n".join([HEADER, _line(), _line(customer_age="abc")])
    too_long = "\n".join([HEADER, _line(customer_postal_code="1" * 21)])
    ok = "\n".join([HEADER, _line(sale_date="2024-01-05")])
    rows, skipped = load_lenient(_files(spark, ("c_1.csv", bad), ("c_2.csv", too_long),
                                        ("c_3.csv", ok)))
    assert sorted(r["file_name"] for r in skipped.collect()) == ["c_1.csv", "c_2.csv"]
    kept = rows.collect()
    assert len(kept) == 1 and kept[0]["sale_date"] is None


def test_lenient_report_counts_values(spark):
    bad = "\n".join([HEADER, _line(customer_age="abc", product_price="123456789.00"),
                     _line(customer_postal_code="1" * 21), _line(customer_age="abc") + ",extra"])
    files = _files(spark, ("h_1.csv", bad), ("h_2.csv", HEADER + "\n"),
                   ("h_3.csv", "\n".join([HEADER, _line(), _line() + ",extra"])))
    assert sorted(map(tuple, lenient_report(files).collect())) == [
        ("h_1.csv", False, 0, 1, 1, 2), ("h_2.csv", True, 0, 0, 0, 0), ("h_3.csv", True, 1, 1, 0, 0)]


def test_csv_messages_short_long_and_bom(spark):
    content = "﻿a,b,c\n1,,NA\n2\n3,4,5,6,7\n"
    msgs = sorted(csv_messages(_files(spark, ("d_1.csv", content))).collect(),
                  key=lambda r: r["record_no"])
    payloads = [json.loads(r["payload"]) for r in msgs]
    assert payloads[0] == {"﻿a": "1", "b": "", "c": "NA"}
    assert payloads[1] == {"﻿a": "2", "b": None, "c": None}
    assert payloads[2] == {"﻿a": "3", "b": "4", "c": "5", "null": ["6", "7"]}


# Made up: quotes at places where exporters shouldn't write them, and blank lines.
STRAY_QUOTES = ('a,b,c\n1,x"y,2\n\n5" pipe,3,4\r\n"5" pipe",x,6\n"two\nlines",""q"",7\n'
                '8,"it said ""no""",9\n10,11,"never closed\n12,13')


def test_messages_cut_records_like_the_csv_module(spark):
    made = csv_messages(_files(spark, ("e_1.csv", STRAY_QUOTES))).collect()
    got = [json.loads(r["payload"]) for r in sorted(made, key=lambda r: r["record_no"])]
    assert got == list(csv.DictReader(io.StringIO(STRAY_QUOTES, newline=""), restkey="null"))
    assert sorted(r["record_no"] for r in made) == list(range(1, len(got) + 1))


def test_lenient_keeps_lines_with_a_quote_inside_a_field(spark):
    texts = ['a"b', '5" pipe', '"5" pipe"', "plain"]
    content = "\n".join([HEADER, *[_line(product_description=t) for t in texts], "", ""])
    rows, skipped = load_lenient(_files(spark, ("f_1.csv", content)))
    read = pd.read_csv(io.StringIO(content), escapechar="\\")["product_description"]
    assert sorted(r["product_description"] for r in rows.collect()) == sorted(read)
    assert skipped.count() == 0


def test_strict_names_the_line_of_a_stray_quote(spark):
    content = "\n".join([HEADER, _line(product_description='"two\nlines"'),
                         _line(product_description='a"b"'), _line()])
    rows, rejected = load_strict(_files(spark, ("g_1.csv", content)))
    assert rows.count() == 0
    assert [r["first_bad_line"] for r in rejected.collect()] == [4]


def _message(**changes):
    body = {}
    for name in RECORD_NAMES:
        v = BASE[name]
        if isinstance(v, date):
            v = f"{v.month}/{v.day}/{v.year}"
        body[name] = "" if v is None else str(v)
    body.update(changes)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def test_message_reasons_in_order_of_precedence(spark):
    cases = [
        (None, "null"),
        ('{"id": "1", "sale_date": ', "not_json"),
        ("[1, 2]", "not_json"),
        (_message(sale_quantity=...), "missing_field"),
        (_message(customer_age=""), "bad_number"),
        (_message(customer_age="", sale_date="yesterday"), "bad_number"),
        (_message(sale_date="2/30/2024"), "bad_date"),
        (_message(product_expiry_date="13/01/2024"), "bad_date"),
        (_message(sale_date="2024-01-05", promo_code="X"), None),
        (_message(store_state=""), None),
    ]
    rows = [(i, datetime(2024, 1, 1), p) for i, (p, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "msg_offset long, published_at timestamp, payload string")
    got = {r["msg_offset"]: r["reason"] for r in classify(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}
    good = {r["msg_offset"]: r for r in decode(classify(df)).collect()}
    assert good[8]["sale_date"] == date(2024, 1, 5)
    assert good[9]["store_state"] == ""
