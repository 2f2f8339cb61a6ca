"""Repaired prices and service costs by vehicle age, worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dealerlake.plans.billing import service_cost_by_vehicle_age
from dealerlake.plans.price_repair import repair_sales_prices


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_prices_are_read_as_meant_and_doubtful_ones_marked(spark):
    prices = ["Rp 350.000.000", "350.000.000,00", "350,000,000", " 340000000 ", "rP360.000.000.5", "-3.500.000", "", "3.500.000.000", "100.000.000", None, "twelve"]
    sales = spark.createDataFrame([(str(i), 1, " sÉmeru" if i % 2 else "SEMERU ", day("2025-01-01"), p) for i, p in enumerate(prices)] + [("x", 2, "Rinjani", day("2025-01-01"), "-5")], "vin string, customer_id long, model string, invoice_date date, price string")
    found = {r["vin"]: (r["model_key"], r["reported_price"], r["price"], r["typical_price"], r["status"]) for r in repair_sales_prices(sales).collect()}
    typical = 350_000_000  # of 100, 340, 350, 350, 350, 360 and 3,500 million
    model = lambda *values: ("SEMERU", *values)
    assert found == {
        "0": model(None, 350_000_000, typical, "repaired"),
        "1": model(35_000_000_000, 350_000_000, typical, "repaired"),
        "2": model(350_000_000, 350_000_000, typical, "ok"),
        "3": model(340_000_000, 340_000_000, typical, "ok"),
        "4": model(None, 360_000_000, typical, "repaired"),
        "5": model(-3_500_000, -3_500_000, typical, "ok"),
        "6": model(None, None, typical, "unreadable"),
        "7": model(3_500_000_000, 3_500_000_000, typical, "implausible"),
        "8": model(100_000_000, 100_000_000, typical, "implausible"),
        "9": model(None, None, typical, "unreadable"),
        "10": model(None, None, typical, "unreadable"),
        "x": ("RINJANI", -5, -5, None, "ok"),
    }


def test_costs_by_age_band(spark):
    sales = spark.createDataFrame(
        [("V1", "rinjani", day("2025-01-01")), ("V1", "Agung", day("2025-06-01")), ("V2", "Rinjani ", day("2025-07-05")), ("V3", "Rinjani", day("2025-12-01"))] * 2,
        "vin string, model string, invoice_date date",
    )  # at 2026-01-01: V1 is 365 days old, V2 180, V3 31
    ticket = lambda number, vin, when, created=1: (number, vin, day(when), "PM", dt.datetime(2025, 1, created))
    tickets = spark.createDataFrame(
        [
            ticket("a", "V1", "2025-03-31"),  # day 89: band 0
            ticket("b", "V1", "2025-04-01"),  # day 90: band 1
            ticket("B", "V2", "2025-07-06", 2),  # recorded later, so the bill is V1's
            ticket("c", "V2", "2024-12-31"),  # before the sale
            ticket("d", "V3", "2025-12-02"),  # its band has not ended
        ]
        * 2,
        "service_ticket string, vin string, service_date date, service_type string, created_at timestamp_ntz",
    )
    bill = lambda number, labour, parts=None: (number, day("2025-08-01"), labour, parts)
    bills = spark.createDataFrame([bill("A", 100, 20), bill("a", 100, 20), bill("a", -10), bill("b", 7), bill("c", 1000), bill("d", 1000), bill("z", 1)], "service_ticket string, bill_date date, labour long, parts long")
    found = {(r[0], r[1]): tuple(r)[2:] for r in service_cost_by_vehicle_age(sales, tickets, bills, "2026-01-01").collect()}
    assert found == {
        ("RINJANI", 0): (2, 2, Decimal(110), 55.0),
        ("RINJANI", 1): (2, 1, Decimal(7), 3.5),
        ("RINJANI", 2): (1, 0, Decimal(0), 0.0),
        ("RINJANI", 3): (1, 0, Decimal(0), 0.0),
    }
