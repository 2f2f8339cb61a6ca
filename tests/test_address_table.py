"""The log-structured address table and atomic publishing. All customers and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from dealerlake.plans.address_table import change_log, compact_addresses, stored_addresses, upsert_addresses
from dealerlake.plans.reports import service_priority_report
from dealerlake.sources.warehouse import Warehouse

COLUMNS = "customer_id int, address string, city string, province string, created_at timestamp_ntz"


def batch(spark, *customers, street="Jl. Mawar"):
    return spark.createDataFrame([(c, street, None, "BALI", dt.datetime(2026, 3, 1)) for c in customers], COLUMNS)


def current(warehouse):
    return {r["customer_id"]: (r["id"], r["address"]) for r in stored_addresses(warehouse).collect()}


def test_updates_write_only_what_they_change(spark):
    warehouse = Warehouse.fresh(spark, "t")
    assert upsert_addresses(warehouse, batch(spark, *range(1, 101))) == 100
    assert compact_addresses(warehouse)
    base = warehouse.stored_name("customer_addresses_clean")
    files = warehouse.table(base).inputFiles()
    assert upsert_addresses(warehouse, batch(spark, 7, 8, 500, street="Jl. Melati")) == 3
    assert upsert_addresses(warehouse, batch(spark, 7, 8, 500, street="Jl. Melati")) == 0  # a replayed batch
    assert upsert_addresses(warehouse, batch(spark, 8, 9, street="Jl. Kenanga")) == 2
    assert upsert_addresses(warehouse, batch(spark).limit(0)) == 0
    assert warehouse.table(change_log(warehouse)).count() == 5
    assert warehouse.table(base).inputFiles() == files
    rows = current(warehouse)
    assert len(rows) == 101 and sorted(i for i, _ in rows.values()) == list(range(1, 102))
    streets = {7: "Jl. Melati", 500: "Jl. Melati", 8: "Jl. Kenanga", 9: "Jl. Kenanga"}
    assert all(address == streets.get(c, "Jl. Mawar") for c, (_, address) in rows.items())
    assert compact_addresses(warehouse) and not compact_addresses(warehouse)
    assert current(warehouse) == rows
    assert upsert_addresses(warehouse, batch(spark, 501)) == 1 and current(warehouse)[501][0] == 102


def test_a_crash_while_replacing_leaves_the_old_table(spark, monkeypatch):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.materialize(spark.range(3), "numbers")
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "_publish", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("lost driver")))
        with pytest.raises(RuntimeError):
            warehouse.replace(spark.range(9), "numbers")
    assert warehouse.table("numbers").count() == 3
    assert warehouse.replace(spark.range(5), "numbers") == 5
    assert warehouse.table("numbers").count() == 5


def test_appends_count_their_own_rows(spark, monkeypatch):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.materialize(spark.range(3), "numbers")
    monkeypatch.setattr(warehouse, "row_count", None)  # nothing may count the stored table
    other = Warehouse(spark, warehouse.database, warehouse.location)
    assert other.append(spark.range(10), "numbers") == 10
    assert warehouse.append(spark.range(4), "numbers") == 4
    assert warehouse.table("numbers").count() == 17


def test_one_days_report_joins_only_that_days_customers(spark):
    customers = spark.range(1000).selectExpr("CAST(id AS INT) AS customer_id", "concat('Name ', id) AS name")
    addresses = spark.range(1000).selectExpr("CAST(id AS INT) AS customer_id", "concat('Jl. ', id) AS address")
    tickets = spark.createDataFrame([("V1", 5, dt.date(2026, 1, 1)), ("V2", 7, dt.date(2026, 1, 2))], "vin string, customer_id int, service_date date")
    report = service_priority_report(tickets, customers, addresses, "2026-01-02")
    assert [(r["vin"], r["customer_name"], r["address"]) for r in report.collect()] == [("V1", "Name 5", "Jl. 5")]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    full = plan.index("Join FullOuter")
    assert plan.count("Join LeftSemi", full) == 2  # both sides are filtered below the full join
