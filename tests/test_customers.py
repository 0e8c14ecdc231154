"""Similar audiences and customer scores, on small staging tables made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from helpers import sales
from starling.operators.customers import customer_segments, product_also_bought
from starling.operators.history import customer_history


def expected_similar(purchases: set[tuple[int, int]], best: int) -> set[tuple]:
    buyers: dict[int, set[int]] = {}
    for product, buyer in purchases:
        buyers.setdefault(product, set()).add(buyer)
    rows = set()
    for product, own in buyers.items():
        found = sorted((-len(own & others) / len(own | others), other, len(own & others))
                       for other, others in buyers.items() if other != product and own & others)
        rows |= {(product, rank + 1, other, common, -score)
                 for rank, (score, other, common) in enumerate(found[:best])}
    return rows


@pytest.mark.parametrize("busy", [0, 3, 6, 100])
def test_similar_audiences_whatever_counts_as_busy(spark, busy):
    draw = random.Random(5)
    purchases = {(draw.randrange(40), draw.randrange(30)) for _ in range(120)}
    # Two buyers of everything, one of half of it, and a product that nearly everyone buys.
    purchases |= {(product, 90 + product % 2) for product in range(60)} | {(product, 92) for product in range(60)}
    purchases |= {(1, buyer) for buyer in range(28)} | {(500, 77)}
    rows = [{"sale_product_id": p, "sale_customer_id": c} for p, c in sorted(purchases)]
    rows += rows[:20] + [{"sale_product_id": None}, {"sale_customer_id": None}]
    got = product_also_bought(sales(spark, *rows), busy=busy).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected_similar(purchases, 5)


def test_similar_audiences_of_no_sales(spark):
    assert product_also_bought(sales(spark, {}).where("false")).collect() == []


def test_scores_by_share_of_customers_below(spark):
    days = [date(2021, 1, 1), None, date(2021, 3, 1), date(2021, 3, 1), date(2021, 2, 1), date(2021, 5, 1)]
    totals = ["5.00", "5.00", "5.00", "7.00", "-1.00", "9.00"]
    rows = [{"sale_customer_id": number, "sale_date": day, "sale_total_price": Decimal(total)}
            for number, (day, total) in enumerate(zip(days, totals))]
    got = {row["customer_id"]: (row["recency_score"], row["frequency_score"], row["revenue_score"])
           for row in customer_segments(sales(spark, *rows, {"sale_customer_id": None})).collect()}
    # Customers below in recency: 1, 0, 3, 3, 2, 5 of 6; in revenue: 1, 1, 1, 4, 0, 5.
    assert got == {0: (1, 1, 1), 1: (1, 1, 1), 2: (3, 1, 1), 3: (3, 1, 4), 4: (2, 1, 1), 5: (5, 1, 5)}


@pytest.mark.parametrize("count", [0, 1, 3])
def test_scores_of_fewer_customers_than_scores(spark, count):
    rows = [{"sale_customer_id": n, "sale_total_price": Decimal(n)} for n in range(count)] or [{}]
    table = sales(spark, *rows) if count else sales(spark, {}).where("false")
    got = sorted((r["customer_id"], r["revenue_score"]) for r in customer_segments(table).collect())
    assert got == [(n, 1 + 5 * n // count) for n in range(count)]


def test_versions_across_and_within_loads(spark):
    loads = [datetime(2021, 2, day) for day in (1, 1, 1, 2, 2, 3)]
    towns = ["A", "B", "A", "A", "B", "B"]
    rows = [{"loaded_at": load, "customer_country": town} for load, town in zip(loads, towns)]
    got = customer_history(sales(spark, *rows)).orderBy("version").collect()
    assert [(r["version"], r["customer_country"], r["valid_from"].day, r["sales"], r["is_current"])
            for r in got] == [(1, "A", 1, 1, False), (2, "B", 1, 1, False), (3, "A", 1, 2, False),
                              (4, "B", 2, 2, True)]
