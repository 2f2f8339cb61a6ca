"""Cleaning and both daily reports on a tiny warehouse with results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from dealerlake.plans.marts import clean_addresses, clean_after_sales, clean_customers, clean_sales
from dealerlake.plans.reports import service_priority_report, sales_report

D = dt.datetime

CUSTOMERS = [
    (21, "Sri Wahyuni", "17-06-1979", D(2024, 7, 9, 10, 0, 0, 500000)),
    (22, "  Hendra Kusuma", "1988/02/29", D(2024, 7, 9, 10, 5)),
    (23, "Ptolemeus Lie", "30/09/2000", D(2024, 7, 10, 8, 30)),
    (24, "pt Cahaya Abadi", "", D(2024, 7, 11, 16, 45)),
    (25, "Ayu Lestari", "1991-12-03", D(2024, 7, 12, 9, 15)),
]

SALES = [
    ("VIN0000000000000A", 21, "Merapi", dt.date(2024, 7, 9), "249,999,999", D(2024, 7, 9, 10, 1)),
    ("VIN0000000000000B", 24, "MERAPI", dt.date(2024, 7, 9), " 150.000.001", D(2024, 7, 9, 11, 2)),
    ("VIN0000000000000C", 22, "Bromo", dt.date(2024, 7, 9), "400000001", D(2024, 7, 9, 12, 3)),
    ("VIN0000000000000D", 25, "Bromo", dt.date(2024, 7, 10), "99.999.999", D(2024, 7, 12, 13, 4)),
]

TICKETS = [
    *((f"t{n}-abCd", "VIN0000000000000A", 21, "Merapi", dt.date(2024, 9, 2), "PM", D(2024, 9, 2, 8, n)) for n in range(5)),
    ("T9-zzzz", "VIN0000000000000C", 25, "Bromo", dt.date(2024, 9, 2), "GR", D(2024, 9, 2, 9, 0)),
]

ADDRESSES = [
    (1, 21, "Jalan Teratai Putih 44", "Kota Malang", "jawa timur", D(2024, 8, 1, 7, 0, 0)),
    (1, 21, "Gang Sawo, Blok C/9", " Malang", "Jawa Timur ", D(2024, 8, 5, 7, 0, 0, 600000)),
    (2, 25, "Jln. Pahlawan 3", "Solo", "Jawa Tengah", D(2024, 8, 3, 7, 0, 0)),
]


@pytest.fixture()
def raw(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMERS, "id long, name string, dob string, created_at timestamp_ntz"),
        "sales": spark.createDataFrame(
            SALES, "vin string, customer_id long, model string, invoice_date date, price string, created_at timestamp_ntz"
        ),
        "tickets": spark.createDataFrame(
            TICKETS,
            "service_ticket string, vin string, customer_id long, model string, service_date date, "
            "service_type string, created_at timestamp_ntz",
        ),
        "addresses": spark.createDataFrame(
            ADDRESSES, "id long, customer_id long, address string, city string, province string, created_at timestamp_ntz"
        ),
    }


def test_clean_tables(raw):
    assert [r["price"] for r in clean_sales(raw["sales"]).collect()] == [249_999_999, 150_000_001, 400_000_001, 99_999_999]
    dobs = {r["customer_id"]: r["dob"] for r in clean_customers(raw["customers"]).collect()}
    assert dobs == {21: None, 22: dt.date(1988, 2, 29), 25: dt.date(1991, 12, 3)}  # names that begin with PT count as companies
    assert {r["service_ticket"] for r in clean_after_sales(raw["tickets"]).collect()} == {*(f"T{n}-ABCD" for n in range(5)), "T9-ZZZZ"}


def test_newest_address_of_each_customer_is_kept(raw):
    rows = {r["customer_id"]: r for r in clean_addresses(raw["addresses"]).collect()}
    assert set(rows) == {21, 25} and sorted(r["id"] for r in rows.values()) == [1, 2]
    assert rows[21]["created_at"] == D(2024, 8, 5, 7, 0, 1) and "awo" in rows[21]["address"]
    assert rows[25]["province"] == "JAWA TENGAH"


@pytest.mark.parametrize(
    "run_date, expected",
    [
        ("2024-07-10", [("2024-07", "HIGH", "Bromo", 400_000_001), ("2024-07", "LOW", "MERAPI", 400_000_000)]),
        ("2024-07-11", [("2024-07", None, "Bromo", 99_999_999)]),
        ("2024-07-12", []),
    ],
)
def test_sales_report(raw, run_date, expected):
    assert [tuple(r) for r in sales_report(clean_sales(raw["sales"]), run_date).collect()] == expected


def test_service_report(raw):
    addresses = clean_addresses(raw["addresses"])
    streets = {r["customer_id"]: r["address"] for r in addresses.collect()}
    out = service_priority_report(clean_after_sales(raw["tickets"]), clean_customers(raw["customers"]), addresses, "2024-09-03")
    assert [tuple(r) for r in out.collect()] == [
        ("2024", "VIN0000000000000A", "Sri Wahyuni", streets[21], 5, "MED"),
        ("2024", "VIN0000000000000C", "Ayu Lestari", streets[25], 1, "LOW"),
    ]


def test_sales_report_groups_case_and_accents_and_orders_classes(spark):
    rows = [
        ("V1", 1, "VELOS", dt.date(2025, 8, 2), 390_000_000),
        ("V2", 1, "Velos", dt.date(2025, 8, 2), 390_000_000),
        ("V3", 1, "VÉLOS", dt.date(2025, 8, 2), 100_000_000),
        ("V4", 1, "RAIZA", dt.date(2025, 8, 2), 5),
        ("V5", 1, "RAIZA", dt.date(2025, 8, 2), 500_000_000),
    ]
    sales = spark.createDataFrame(rows, "vin string, customer_id long, model string, invoice_date date, price long")
    out = [tuple(r) for r in sales_report(sales, "2025-08-03").collect()]
    assert out == [
        ("2025-08", None, "RAIZA", 5),
        ("2025-08", "HIGH", "RAIZA", 500_000_000),
        ("2025-08", "LOW", "VÉLOS", 100_000_000),
        ("2025-08", "MEDIUM", "VELOS", 780_000_000),
    ]


def test_service_report_company_and_repeated_customer(spark):
    tickets = spark.createDataFrame(
        [("T1", "V1", 6, dt.date(2025, 1, 1)), ("T2", "V2", 7, dt.date(2025, 1, 1))],
        "service_ticket string, vin string, customer_id long, service_date date",
    )
    customers = spark.createDataFrame([(7, "Budi"), (7, "Budi")], "customer_id long, name string")
    current = spark.createDataFrame([(6, "Jl. Kantor 1"), (7, "Jl. Rumah 2")], "customer_id long, address string")
    out = {r["vin"]: (r["customer_name"], r["address"], r["count_service"]) for r in service_priority_report(tickets, customers, current, "2025-01-02").collect()}
    assert out == {"V1": (None, "Jl. Kantor 1", 1), "V2": ("Budi", "Jl. Rumah 2", 2)}
