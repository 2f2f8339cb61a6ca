"""Jobs on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import hmac
import os
from types import SimpleNamespace

import pandas as pd
import pytest

from dealerlake.plans import billing, pseudonyms, reports, sales_facts, vehicles, workshop
from dealerlake.plans.marts import clean_sales
from dealerlake.schemas import AFTER_SALES_RAW, CUSTOMER_ADDRESSES_RAW, CUSTOMERS_RAW, SALES_RAW
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse
from tests.support import scale


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def raw(spark):
    sale = ("V1", 1, "Rinjani", day("2025-03-10"), "150.000.000", at("2025-03-10 09:00"))
    ticket = ("a-1", "V1", 1, "rinjani", day("2025-04-01"), "pm", at("2025-04-01 10:00"))
    return SimpleNamespace(
        customers=spark.createDataFrame(
            [
                (1, "wati", "1990-02-03", at("2024-01-01 08:00")),
                (1, "Wati", "03/02/1990", at("2024-05-01 08:00")),
                (2, "Pt Maju", None, at("2024-01-01 08:00")),
            ],
            CUSTOMERS_RAW,
        ),
        sales=spark.createDataFrame(
            [
                sale,
                sale,
                ("V1", 2, "RINJANI", day("2025-06-01"), "300,000,000", at("2025-06-03 00:00")),
                ("V2", 1, "Bromo", day("2025-06-01"), "", at("2025-06-01 23:59")),
            ],
            SALES_RAW,
        ),
        after_sales=spark.createDataFrame(
            [
                ticket,
                ticket,
                ("A-2", "V1", 2, "Rinjani", day("2025-04-11"), "GR", at("2025-04-11 10:00")),
                ("A-3", "V1", 2, "Rinjani", day("2025-05-01"), "BP ", at("2025-05-01 10:00")),
                ("A-4", "V9", 7, "Bromo", day("2025-05-01"), "PM", at("2025-05-01 10:00")),
            ],
            AFTER_SALES_RAW,
        ),
        addresses=spark.createDataFrame(
            [
                (1, 1, "Jalan Kenanga 4", "KOTA lama", "jawa timur", at("2025-03-10 23:59:59")),
                (1, 1, "Jalan Melati 9", "depok", "jawa barat", at("2025-03-11 00:00:00")),
            ],
            CUSTOMER_ADDRESSES_RAW,
        ),
        bills=spark.createDataFrame(
            [
                ("A-1", day("2025-04-02"), 100, 50),
                ("a-1", day("2025-04-02"), 100, 50),
                ("A-1", day("2025-04-09"), -30, None),
                ("a-2", day("2025-04-12"), 70, None),
                ("Z-9", day("2025-04-12"), 5, 6),
            ],
            "service_ticket string, bill_date date, labour long, parts long",
        ),
    )


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_vehicle_profile(raw):
    out = vehicles.vehicle_360(raw.sales, raw.after_sales).select(
        "vin", "sold", "model_key", "buyer_id", "price", "first_invoice_date", "n_tickets", "first_service_date", "last_service_date", "n_service_types"
    )
    assert rows(out) == {
        ("V1", True, "RINJANI", 2, 300_000_000, day("2025-03-10"), 3, day("2025-04-01"), day("2025-05-01"), 3),
        ("V2", True, "BROMO", 1, None, day("2025-06-01"), 0, None, None, 0),
        ("V9", False, "BROMO", 7, None, None, 1, day("2025-05-01"), day("2025-05-01"), 1),
    }


def test_sales_rollup(raw):
    assert rows(reports.sales_rollup_by_period(clean_sales(raw.sales))) == {
        ("class", 2025, 3, "LOW", 2, 300_000_000),
        ("class", 2025, 6, "MEDIUM", 1, 300_000_000),
        ("class", 2025, 6, None, 1, None),
        ("month", 2025, 3, None, 2, 300_000_000),
        ("month", 2025, 6, None, 2, 300_000_000),
        ("year", 2025, None, None, 4, 600_000_000),
        ("all", None, None, None, 4, 600_000_000),
    }


def test_service_intervals(raw):
    out = vehicles.service_interval_stats(raw.after_sales).select("model_key", "n_intervals", "mean_days", "min_days", "max_days", "median_days")
    assert rows(out) == {("RINJANI", 2, 15.0, 10, 20, 10)}


def test_billing(raw):
    assert rows(billing.ticket_billing_reconciliation(raw.after_sales, raw.bills)) == {
        ("A-1", "billed_again", 1, 2, day("2025-04-01"), day("2025-04-02"), 120),
        ("A-2", "billed", 1, 1, day("2025-04-11"), day("2025-04-12"), 70),
        ("A-3", "unbilled", 1, 0, day("2025-05-01"), None, 0),
        ("A-4", "unbilled", 1, 0, day("2025-05-01"), None, 0),
        ("Z-9", "no_ticket", 0, 1, None, day("2025-04-12"), 11),
    }
    assert rows(billing.service_revenue_by_type(raw.bills, raw.after_sales)) == {
        ("2025-04", "PM", 2, 70, 50, 120),
        ("2025-04", "GR", 1, 70, 0, 70),
        (None, None, 1, 5, 6, 11),
    }


def test_address_as_known_on_the_invoice_day(raw):
    out = sales_facts.sales_with_address_at_sale(clean_sales(raw.sales), raw.addresses).collect()
    found = sorted((r["vin"], r["customer_id"], r["class"], (r["address"] or "none").split()[-2:]) for r in out if r["class"])
    assert found == [("V1", 1, "LOW", ["Kenanga", "4"])] * 2 + [("V1", 2, "MEDIUM", ["none"])]
    assert [r["address"].split()[-2:] for r in out if r["vin"] == "V2"] == [["Melati", "9"]]


def test_reports_changed_by_late_sales(raw):
    late = ("V3", 1, "rinjani", day("2025-03-10"), "110000000", at("2025-03-11 00:00"))
    sales = raw.sales.unionByName(raw.sales.sparkSession.createDataFrame([late], SALES_RAW))
    assert rows(sales_facts.sales_report_restatements(clean_sales(sales))) == {
        (day("2025-03-11"), "LOW", "RINJANI", 300_000_000, 410_000_000, 1),
        (day("2025-06-02"), "MEDIUM", "RINJANI", None, 300_000_000, 1),
    }


def test_reminders_go_to_the_latest_buyer(raw):
    lists = lambda as_of: workshop.service_reminder_list(raw.sales, raw.after_sales, raw.customers, raw.addresses, day(as_of))
    assert rows(lists("2025-11-28")) == set()  # 180 days after 1 June
    out = {r["vin"]: r for r in lists("2025-11-29").collect()}
    assert {v: (r["owner_id"], r["name"], r["last_date"], r["days_overdue"]) for v, r in out.items()} == {
        "V1": (2, "Pt Maju", day("2025-06-01"), 1),
        "V2": (1, "Wati", day("2025-06-01"), 1),
    }
    assert out["V1"]["address"] is None and "Melati" in out["V2"]["address"]


def test_forecast_is_no_worse_than_repeating_the_average(spark):
    tickets = RawTables(spark, scale("sf0.01")).after_sales
    cut = dt.date(2026, 1, 5)
    out = workshop.workshop_load_forecast(tickets, cut).collect()
    assert len(out) == 8 * len({r["service_type"] for r in out})
    recent = {}
    for r in tickets.distinct().where(f"service_date >= '{cut - dt.timedelta(56)}' and service_date < '{cut}'").collect():
        kind = r["service_type"].strip(" ").upper()
        recent[kind] = recent.get(kind, 0) + 1 / 8
    error = sum(abs(r["predicted_tickets"] - r["actual_tickets"]) for r in out)
    plain = sum(abs(recent.get(r["service_type"], 0) - r["actual_tickets"]) for r in out)
    assert error <= 1.1 * plain + len(out)
    before = workshop.workshop_load_forecast(tickets.where(f"service_date < '{cut}'"), cut).collect()
    assert {r[:2] + r[3:] for r in map(tuple, before)} == {r[:2] + r[3:] for r in map(tuple, out)}


def test_pseudonyms_join_and_hide(spark, raw):
    copies = pseudonyms.pseudonymised_copies(raw, b"made up for the test")
    again = pseudonyms.pseudonymised_copies(raw, b"made up for the test")
    other = pseudonyms.pseudonymised_copies(raw, b"another one")
    ids = lambda tables, name, col: {r[0] for r in tables[name].select(col).collect()}
    people = ids(copies, "customers_raw", "id")
    assert len(people) == 2 and people == ids(copies, "sales_raw", "customer_id") == ids(again, "customers_raw", "id")
    assert not people & ids(other, "customers_raw", "id")
    assert copies["customers_raw"].columns == ["id", "created_at", "birth_year"]
    assert "address" not in copies["customer_addresses_raw"].columns
    joined = copies["sales_raw"].join(copies["after_sales_raw"], "vin").count()
    assert joined == raw.sales.join(raw.after_sales, "vin").count()
    plan = copies["sales_raw"]._jdf.queryExecution().toString()
    assert "made up for the test" not in plan
    counted = pseudonyms.write_pseudonymised_copies(raw, Warehouse.fresh(spark, "t"), os.urandom(8))
    assert rows(counted) == {("customers_raw", 3, 2), ("sales_raw", 4, 2), ("after_sales_raw", 5, 3), ("customer_addresses_raw", 2, 1)}


def test_pseudonymised_copies_are_read_once_to_count_them(spark, raw, monkeypatch):
    warehouse = Warehouse.fresh(spark, "t")
    monkeypatch.setattr(warehouse, "row_count", lambda table: pytest.fail(f"{table} is read once more"))
    assert pseudonyms.write_pseudonymised_copies(raw, warehouse, os.urandom(8)).count() == 4


def test_customers_of_copies_are_counted_by_the_bytes_of_their_tokens(spark, raw):
    counted = pseudonyms.write_pseudonymised_copies(raw, Warehouse.fresh(spark, "t"), os.urandom(8))
    shuffles = [line for line in counted._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 4 and all("unhex" in line for line in shuffles)


def test_pseudonymised_copies_keep_missing_and_repeated_customers(spark):
    # Made-up sales: two of one customer, one without a customer.
    sales = spark.createDataFrame([("V1", 1), ("V1", 1), (None, None)], "vin string, customer_id long")
    people = spark.createDataFrame([], "id long, name string, dob string")
    homes = spark.createDataFrame([], "customer_id long, address string")
    tables = SimpleNamespace(customers=people, sales=sales, after_sales=sales.limit(0), addresses=homes)
    counted = pseudonyms.write_pseudonymised_copies(tables, Warehouse.fresh(spark, "t"), b"made up for the test")
    assert rows(counted) == {("customers_raw", 0, 0), ("sales_raw", 3, 1), ("after_sales_raw", 0, 0), ("customer_addresses_raw", 0, 0)}


def test_tokens_are_keyed_hashes_and_share_one_key_setup(monkeypatch):
    secret, setups, new = b"made up for the test", [], hmac.new
    monkeypatch.setattr(pseudonyms.hmac, "new", lambda *args: setups.append(1) or new(*args))
    found = pseudonyms.keyed_hashes(secret, "customer")(pd.Series(["1", None, "", "1", "\u00e9"]))
    expected = [hmac.digest(secret, f"customer:{v}".encode(), "sha256").hex() for v in ("1", "", "\u00e9")]
    assert [found[0], found[2], found[4]] == expected
    assert found[3] == found[0] and found.isna().tolist() == [False, True, False, False, False]
    assert len(setups) == 1


def test_tokens_are_stored_in_little_more_than_half_their_length(spark):
    # Made-up sales, each of its own customer and vehicle.
    sales = spark.range(20_000).selectExpr("CAST(id AS string) AS vin", "id AS customer_id")
    none = sales.limit(0)
    people = spark.createDataFrame([], "id long, name string, dob string")
    tables = SimpleNamespace(customers=people, sales=sales, after_sales=none, addresses=none.selectExpr("customer_id", "vin AS address"))
    warehouse = Warehouse.fresh(spark, "t")
    pseudonyms.write_pseudonymised_copies(tables, warehouse, b"made up for the test")
    files = spark.read.format("binaryFile").load(warehouse.table("sales_raw").inputFiles())
    assert files.agg({"length": "sum"}).first()[0] < 0.6 * 20_000 * 2 * 64
