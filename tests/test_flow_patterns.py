"""Change points and common-buy sets against exhaustive versions. All series are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import log, prod

import numpy as np
import pytest

from compare import data_root
from eodlens.plans import buy_sets, catalog
from eodlens.plans.buy_sets import common_buy_sets
from eodlens.plans.change_points import best_cut, flow_change_points


def cuttings(n, shortest, first=0):
    yield (first,)
    for cut in range(first + shortest, n - shortest + 1):
        yield from ((first, *rest) for rest in cuttings(n, shortest, cut))


def exhaustive_cut(values, shortest):
    n = len(values)
    if n < 2 * shortest:
        return [0]
    penalty = log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1)

    def cost(cut):
        parts = [values[a:b] for a, b in zip(cut, [*cut[1:], n])]
        spread = sum(sum(Fraction(v) ** 2 for v in p) - Fraction(sum(p)) ** 2 / len(p) for p in parts)
        return round(float(spread) + (len(cut) - 1) * penalty, 6), len(cut), cut

    return list(min(map(cost, cuttings(n, shortest)))[2])


def test_cuts_are_the_cheapest_of_all():
    pick = random.Random(6)
    for _ in range(300):
        level = pick.choice([0, 5, 40])
        values = [pick.randint(-3, 3) + level * (i // pick.choice([4, 7]) % 2) for i in range(pick.randint(1, 16))]
        assert best_cut(np.array(values), 3) == exhaustive_cut(values, 3), values


def test_periods_of_planted_changes(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    noise = random.Random(1)
    rows = [("A", day(i), (1000 if i < 30 else -800) + noise.randint(-50, 50), 7) for i in range(70)]
    rows += [("B", day(i), None if i % 2 else i, None) for i in range(50)] + [(None, day(0), 1, 1)]
    flows = spark.createDataFrame(rows, "security_code STRING, trade_date DATE, foreign_net BIGINT, trust_net BIGINT")
    got = {tuple(r)[:6]: r.mean_net for r in flow_change_points(flows).collect()}
    assert set(got) == {("A", "foreign", 1, day(0), day(29), 30), ("A", "foreign", 2, day(30), day(69), 40),
                        ("A", "trust", 1, day(0), day(69), 70), ("B", "foreign", 1, day(0), day(48), 25)}
    assert got["B", "foreign", 1, day(0), day(48), 25] == 24.0


def expected_sets(lists):
    found, least = {}, max(3, -(-len(lists) // 50))
    count = lambda items: sum(set(items) <= day for day in lists.values())
    codes = sorted({code for day in lists.values() for code in day})
    size = [(code,) for code in codes if count((code,)) >= least]
    single = {items[0]: count(items) / len(lists) for items in size}
    while size:
        for items in size:
            days = count(items)
            lift = 1.0 if len(items) == 1 else days / len(lists) / prod(single[c] for c in items)
            found[" ".join(items)] = (len(items), days, round(days / len(lists), 9), round(lift, 6))
        size = [items + (code,) for items in size for code in single if code > items[-1] and count(items + (code,)) >= least]
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sets_equal_a_count_of_all(spark, scale):
    lists = defaultdict(set)
    for row in catalog.common_buys(spark, data_root(scale)).collect():
        lists[row.trade_date].add(row.security_code)
    got = {r.securities: (r.size, r.days, round(r.support, 9), round(r.lift, 6))
           for r in catalog.common_buy_sets(spark, data_root(scale)).collect()}
    assert got == expected_sets(lists)


def test_sets_of_planted_companions(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    lists = {day(i): {"A", "B", "C"} if i % 4 == 0 else {"A", f"X{i}"} for i in range(40)}
    rows = [(d, code) for d, codes in lists.items() for code in codes] + [(day(0), None)]
    got = common_buy_sets(spark.createDataFrame(rows, "trade_date DATE, security_code STRING"))
    assert {r.securities: (r.size, r.days, round(r.support, 9), round(r.lift, 6)) for r in got.collect()} == expected_sets(lists)
    assert got.where("securities = 'B C'").first().lift == pytest.approx(4.0)
    assert all(" ".join(part) in expected_sets(lists) for part in combinations("ABC", 2))
    assert common_buy_sets(spark.createDataFrame([], "trade_date DATE, security_code STRING")).count() == 0


def test_sets_found_across_blocks_equal_a_count_of_all(spark, monkeypatch):
    monkeypatch.setattr(buy_sets, "BLOCK_SECURITIES", 4)
    monkeypatch.setattr(buy_sets, "SETS_PER_BATCH", 3)
    pick = random.Random(3)
    lists = {dt.date(2024, 1, 1) + dt.timedelta(days=i): {f"S{k}" for k in range(14) if pick.random() < 0.4} for i in range(30)}
    rows = [(d, code) for d, codes in lists.items() for code in codes]
    got = common_buy_sets(spark.createDataFrame(rows, "trade_date DATE, security_code STRING"))
    assert {r.securities: (r.size, r.days, round(r.support, 9), round(r.lift, 6)) for r in got.collect()} == expected_sets(lists)
