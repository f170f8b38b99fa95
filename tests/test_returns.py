"""Cancellations matched to sales, against a plain stack of units per customer and product."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from ledgerlens.operators.returns import match_cancellations, refund_reserve, unit_events

LINES = (
    "customer_id string, stock_code string, invoice_no string, is_cancelled boolean, "
    "invoice_ts timestamp_ntz, quantity bigint, line_value double"
)
START = dt.datetime(2022, 1, 31, 9)


def plain_matches(lines):
    events = {}
    for customer, code, invoice, cancelled, ts, quantity, _ in lines:
        if code is not None and quantity is not None:
            key = (customer, code, invoice, cancelled)
            at, units = events.get(key, (ts, 0))
            events[key] = (min(at, ts), units + abs(quantity))
    held, out = defaultdict(list), Counter()
    for (customer, code, invoice, cancelled), (at, units) in sorted(events.items(), key=lambda e: (e[1][0], e[0][3], e[0][2])):
        stack = held[customer, code]
        if not cancelled:
            stack += [(invoice, at)] * units
            continue
        for _ in range(units):
            sale = stack.pop() if stack else (None, None)
            out[customer, code, invoice, at, *sale] += 1
    return sorted(((*key, n) for key, n in out.items()), key=str)


def made_up_lines():
    """Invented orders: equal times, both kinds of lines on one invoice, and more units cancelled than sold."""
    rng = random.Random(6)
    lines = []
    for i in range(1500):
        cancelled = rng.random() < 0.45
        ts = START + dt.timedelta(hours=rng.randint(0, 3000))
        invoice = f"{'C' if cancelled and rng.random() < 0.8 else ''}{rng.randint(1, 700)}"
        code = rng.choice(["A", "A", "A", "a", "B", None])
        quantity = rng.choice([1, 2, 7, 40, None]) if rng.random() < 0.9 else 300
        value = None if quantity is None else quantity * 1.5
        lines.append((rng.choice(["hot", "hot", "x", "y"]), code, invoice, cancelled, ts, -quantity if cancelled and quantity else quantity, value))
    return lines


@pytest.mark.parametrize("span", [13, 50_000])
def test_same_as_a_plain_stack(spark, span):
    lines = made_up_lines()
    got = match_cancellations(unit_events(spark.createDataFrame(lines, LINES)), span).collect()
    expected = plain_matches(lines)
    assert sum(m[4] is None for m in expected) > 5
    assert sorted((tuple(r) for r in got), key=str) == expected


def test_reserve_on_worked_months(spark):
    """January sold 100 and lost 20 at once and 10 a month later; February sold 200 and lost 20 at once."""
    jan, feb = dt.datetime(2022, 1, 5), dt.datetime(2022, 2, 5)
    lines = [
        ("x", "A", "1", False, jan, 10, 100.0),
        ("x", "A", "C2", True, jan + dt.timedelta(days=1), -2, 20.0),
        ("x", "A", "C3", True, feb, -1, 10.0),
        ("y", "A", "4", False, feb, 10, 200.0),
        ("y", "A", "C5", True, feb + dt.timedelta(days=1), -1, 20.0),
        ("z", "A", "C6", True, feb, -5, 50.0),
    ]
    events = unit_events(spark.createDataFrame(lines, LINES))
    rows = sorted(refund_reserve(events, match_cancellations(events)).collect())
    assert [r["month"] for r in rows] == ["2022-01", "2022-02"]
    assert [(r["revenue"], r["cancelled"]) for r in rows] == [(100.0, 30.0), (200.0, 20.0)]
    assert rows[0]["reserve"] == 0
    assert rows[1]["reserve"] == pytest.approx(200 * 10 / 100)


def test_no_lines(spark):
    events = unit_events(spark.createDataFrame([], LINES))
    matches = match_cancellations(events)
    assert matches.collect() == [] and refund_reserve(events, matches).collect() == []
