"""Revenue changes, due reorders and rewritten copies on hand-worked, made-up lines."""

import datetime as dt

from ledgerlens.operators.changes import explain_revenue_change
from ledgerlens.operators.cleaning import LINE_COLUMNS, merge_rewritten_copies, surplus_of_copies
from ledgerlens.operators.reorders import due_reorders

SOLD = "customer_id string, stock_code string, quantity long, line_value double, invoice_ts timestamp_ntz, year_month string"


def sold(customer, code, quantity, value, *day):
    when = dt.datetime(*day, 12)
    return (customer, code, quantity, value, when, f"{when:%Y-%m}")


def test_effects_of_a_month_cut_short(spark):
    rows = [
        sold("stays", "1", 10, 20.0, 2022, 3, 1), sold("stays", "1", 15, 45.0, 2023, 3, 2),
        sold("stays", "2", 1, 7.0, 2022, 3, 3), sold("stays", None, 1, 4.0, 2023, 3, 3),
        sold("leaves", "1", 5, 10.0, 2022, 3, 10), sold("comes", "1", 5, 15.0, 2023, 3, 10),
        sold("stays", "1", 99, 990.0, 2022, 3, 11), sold("stays", "1", None, None, 2023, 3, 30),
    ]
    found = [tuple(r) for r in explain_revenue_change(spark.createDataFrame(rows, SOLD)).collect()]
    # Volume: 5 more at 2 each. Price: 15 that cost 1 more each. The line of 11 March 2022 is past the cut.
    assert found == [("2023-03", 64.0, 37.0, 15.0, -10.0, 4.0, -7.0, 10.0, 15.0)]
    assert explain_revenue_change(spark.createDataFrame([], SOLD)).count() == 0


def test_reorders_are_due_between_the_usual_and_the_longest_gap(spark):
    start = dt.date(2023, 1, 1)

    def days(customer, code, *offsets):
        return [sold(customer, code, 2, 1.0, *(start + dt.timedelta(o)).timetuple()[:3]) for o in offsets]

    rows = days("due", "10", 0, 0, 10, 20, 40) + days("early", "10", 20, 30, 40, 45) + days("lapsed", "10", 0, 5, 10, 15)
    rows += days("few", "10", 0, 20, 40) + days("due", "POST", 0, 10, 20, 40) + days("other", "11", 52)
    names = spark.createDataFrame([("10", "LAMP")], "stock_code string, description string")
    found = [tuple(r) for r in due_reorders(spark.createDataFrame(rows, SOLD), names).collect()]
    assert found == [("due", "10", "LAMP", 4, dt.date(2023, 2, 10), 12, 10.0, 2.0)]


def test_copies_that_differ_in_country_merge(spark):
    line = ("7", "1", "LAMP", 3, dt.datetime(2023, 1, 1), 2.0, "c")
    rows = [(*line, country, False, 6.0, "2023-01") for country in ("Unknown", "Spain", "France")]
    rows += [("8", *line[1:3], None, *line[4:], "Unknown", False, None, "2023-01")] * 2 + [("9", *line[1:], "Spain", False, 6.0, "2023-01")]
    kinds = dict(quantity="long", invoice_ts="timestamp_ntz", unit_price="double", is_cancelled="boolean", line_value="double")
    merged = merge_rewritten_copies(spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in LINE_COLUMNS)))
    assert merged.count() == 3
    found = {r["invoice_no"]: (r["country"], r["copies"], r["surplus_units"], r["surplus_value"]) for r in surplus_of_copies(merged).collect()}
    assert found == {"7": ("France", 3, 6, 12.0), "8": ("Unknown", 2, None, None)}
