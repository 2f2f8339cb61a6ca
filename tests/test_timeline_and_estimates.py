"""Customer timelines and bill estimates: made-up rows worked out by hand, repeated loads, held-out bills."""

from __future__ import annotations

import statistics

from dealerlake.plans import addresses, billing, timeline
from dealerlake.sources.tables import RawTables
from tests.support import scale
from tests.test_worked_examples import day, raw, rows

TABLES = ("customers", "addresses", "sales", "after_sales", "bills")


def test_timeline(raw):
    found = timeline.customer_timeline(*(getattr(raw, name) for name in TABLES))
    million = 1_000_000
    assert rows(found.where("event_type <> 'address'")) == {
        (1, day("2024-01-01"), "registered", None, None, 0),
        (1, day("2025-03-10"), "purchase", "V1", 150 * million, 150 * million),
        (1, day("2025-04-01"), "service", "A-1", None, 150 * million),
        (1, day("2025-04-02"), "bill", "A-1", 150, 150 * million + 150),
        (1, day("2025-04-09"), "bill", "A-1", -30, 150 * million + 120),
        (1, day("2025-06-01"), "purchase", "V2", None, 150 * million + 120),
        (2, day("2024-01-01"), "registered", None, None, 0),
        (2, day("2025-04-11"), "service", "A-2", None, 0),
        (2, day("2025-04-12"), "bill", "A-2", 70, 70),
        (2, day("2025-05-01"), "service", "A-3", None, 70),
        (2, day("2025-06-01"), "purchase", "V1", 300 * million, 300 * million + 70),
        (7, day("2025-05-01"), "service", "A-4", None, 0),
    }
    moves = sorted(rows(found.where("event_type = 'address'")))
    assert [(m[0], m[1], m[4], m[5]) for m in moves] == [
        (1, day("2025-03-10"), None, 150 * million),
        (1, day("2025-03-11"), None, 150 * million),
    ]
    assert "Kenanga" in moves[0][3] and "Melati" in moves[1][3]


def test_tables_loaded_twice_leave_the_timeline_as_it_is(spark):
    odd = RawTables(spark, scale("odd"))
    once = [getattr(odd, name) for name in TABLES]
    found = timeline.customer_timeline(*once)
    again = timeline.customer_timeline(*(t.unionByName(t) for t in once))
    assert found.count() > 0
    assert sorted(map(repr, found.collect())) == sorted(map(repr, again.collect()))
    assert timeline.customer_timeline(*(t.limit(0) for t in once)).count() == 0


def test_customers_with_many_events_have_the_same_running_totals(raw):
    events = timeline.timeline_events(*(getattr(raw, name) for name in TABLES))
    expected = sorted(map(repr, timeline.with_spend_to_date(events).collect()))
    for most_events in (0, 4):  # all customers are summed per day, or only some
        assert sorted(map(repr, timeline.with_spend_to_date(events, most_events).collect())) == expected


def test_tickets_and_bills_are_read_and_shuffled_once(raw):
    """Each further pass would move both tables again, which are the largest of a dealer."""
    events = timeline.timeline_events(*(getattr(raw, name) for name in TABLES))
    plan = events._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "service_ticket" in line]
    assert len(shuffles) == 1


def test_addresses_are_read_and_shuffled_by_day_once(raw, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which shuffles are shared before it runs
    try:
        events = timeline.timeline_events(*(getattr(raw, name) for name in TABLES))
        plan = events._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    by_day = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_day" in line]
    assert len(by_day) == 2 and sum("ReusedExchange" in line for line in by_day) == 1
    assert "Join" not in plan


def test_versions_start_with_their_first_numbered_row(spark):
    homes = [  # made up: moves within a day and overnight, a repeated row, and rows without an instant, a street or a customer
        (1, "Jl. A", "2025-01-01 08:00"), (1, "Jl. B", "2025-01-01 09:00"), (1, "Jl. B", "2025-01-01 09:00"), (1, "Jl. B", "2025-01-02 08:00"),
        (1, "Jl. A", "2025-01-04 08:00"), (1, "Jl. A", "2025-01-04 09:00"), (2, "Jl. C", None), (2, "Jl. C", "2025-01-01 08:00"),
        (2, None, "2025-01-01 09:00"), (2, None, "2025-01-03 09:00"), (3, "Jl. D", None), (None, "Jl. E", "2025-01-01 08:00"),
    ]
    found = spark.createDataFrame(homes, "customer_id long, address string, created_at string")
    found = found.selectExpr("customer_id", "address", "'K' AS city", "'P' AS province", "CAST(created_at AS timestamp_ntz) AS created_at")
    starts = addresses.version_starts(found)
    numbered = addresses._numbered_rows(found).where("_start = 1")
    assert starts.count() == 4
    assert rows(starts) == rows(numbered.select("customer_id", "address", "city", "province", "created_at"))
    assert starts.columns == ["customer_id", "address", "city", "province", "valid_from"]


def test_estimates_use_earlier_bills_of_the_same_type(raw):
    assert rows(billing.service_bill_estimates(raw.after_sales, raw.bills, cut="2025-04-12")) == {
        ("A-3", day("2025-05-01"), None, 120.0),
        ("A-4", day("2025-05-01"), None, 120.0),
    }
    assert rows(billing.service_bill_estimates(raw.after_sales, raw.bills, cut="2025-05-01")) == {
        ("A-3", day("2025-05-01"), None, 70.0),
        ("A-4", day("2025-05-01"), None, 120.0),
    }
    first = billing.service_bill_estimates(raw.after_sales, raw.bills, cut="2025-01-01").collect()
    assert {(r["service_ticket"], r["actual_amount"], r["predicted_amount"]) for r in first} == {("A-1", 120, 0.0), ("A-2", 70, 0.0), ("A-3", None, 0.0), ("A-4", None, 0.0)}


def test_estimates_beat_the_overall_median_on_later_bills(spark):
    data = RawTables(spark, scale("sf0.01"))
    found = billing.service_bill_estimates(data.after_sales, data.bills).where("actual_amount IS NOT NULL").collect()
    earlier = billing.ticket_billing_reconciliation(data.after_sales, data.bills.where("bill_date < DATE'2026-01-01'")).where("n_bills > 0")
    median = statistics.median(int(r["amount"]) for r in earlier.collect())
    error = sum(abs(int(r["actual_amount"]) - r["predicted_amount"]) for r in found)
    assert error <= 0.75 * sum(abs(int(r["actual_amount"]) - median) for r in found)
