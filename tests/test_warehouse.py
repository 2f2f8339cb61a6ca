"""Warehouse sinks: create-as-select, rebuild guard, literal rows, positional insert, day overwrite, master upsert."""

from __future__ import annotations

import datetime as dt

import pytest
from dealerlake.plans.marts import rebuild_clean_tables
from dealerlake.schemas import ADDRESS_LOAD, RAW_SCHEMAS
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import TableExistsError, Warehouse
from tests.support import scale


def test_rebuild_writes_four_tables_and_refuses_to_overwrite(spark):
    warehouse = Warehouse.fresh(spark, "t")
    raw = RawTables(spark, scale("sf0.001"))
    counts = {r["table_name"]: r["n_rows"] for r in rebuild_clean_tables(spark, raw, warehouse).collect()}
    assert counts["sales_clean"] == raw.sales.count()
    assert counts["after_sales_clean"] == raw.after_sales.count()
    assert all(warehouse.table(t).count() == n for t, n in counts.items())
    with pytest.raises(TableExistsError):
        rebuild_clean_tables(spark, raw, warehouse)
    assert warehouse.table("sales_clean").count() == counts["sales_clean"]


def test_load_rows_and_positional_insert_cast_to_table_types(spark):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.create_raw_tables()
    # Made-up customer rows.
    n = warehouse.load_rows("customers_raw", [(1, "Antonio", "1998-08-04", dt.datetime(2025, 3, 1, 14, 24, 40, 12000))])
    assert n == 1
    df = spark.createDataFrame([("2", "Brandon", None, "2025-03-02 08:12:54.003")], "id string, name string, dob string, created_at string")
    warehouse.insert_into(df, "customers_raw")
    rows = sorted(warehouse.table("customers_raw").collect())
    assert [r["id"] for r in rows] == [1, 2]
    assert rows[1]["created_at"] == dt.datetime(2025, 3, 2, 8, 12, 54, 3000)


def _loaded_row(day: int, customer_id: int) -> tuple:
    return (1, customer_id, "Jl. A", "K", "P", dt.datetime(2026, 3, day), dt.date(2026, 3, day))


def test_day_overwrite_needs_a_dynamic_table(spark):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.create_raw_tables()
    with pytest.raises(ValueError):
        warehouse.overwrite_days(warehouse.table("customers_raw"), "customers_raw")
    warehouse.create_day_partitioned("loaded", ADDRESS_LOAD)
    cols = "id long, customer_id long, address string, city string, province string, created_at timestamp_ntz, biz_date date"
    warehouse.overwrite_days(spark.createDataFrame([_loaded_row(1, 1), _loaded_row(2, 2)], cols), "loaded")
    warehouse.overwrite_days(spark.createDataFrame([_loaded_row(2, 3)], cols), "loaded")
    assert sorted((r["biz_date"].day, r["customer_id"]) for r in warehouse.table("loaded").collect()) == [(1, 1), (2, 3)]


def test_replace_keeps_the_previous_version(spark):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.materialize(spark.range(3), "numbers")
    warehouse.replace(warehouse.table("numbers").where("id > 0"), "numbers")
    assert warehouse.table("numbers").count() == 2
    retired = warehouse.retired_versions("numbers")
    assert len(retired) == 1 and warehouse.table(retired[0]).count() == 3


def test_append_to_a_partitioned_table_binds_by_name(spark):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.create_day_partitioned("loaded", ADDRESS_LOAD)
    cols = "id long, customer_id long, address string, city string, province string, created_at timestamp_ntz, biz_date date"
    first = spark.createDataFrame([_loaded_row(1, 1)], cols)
    assert warehouse.append(first.select(*reversed(first.columns)), "loaded") == 1
    assert warehouse.append(spark.createDataFrame([_loaded_row(2, 2)], cols), "loaded") == 1
    assert sorted((r["biz_date"].day, r["customer_id"]) for r in warehouse.table("loaded").collect()) == [(1, 1), (2, 2)]


def test_raw_tables_are_declared_once_with_their_types(spark):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.create_raw_tables()
    for table, schema in RAW_SCHEMAS.items():
        assert [(f.name, f.dataType) for f in warehouse.table(table).schema.fields] == [
            (f.name, f.dataType) for f in schema.fields
        ]
    # Made-up customer row.
    warehouse.load_rows("customers_raw", [(9, "Dewi", None, dt.datetime(2025, 1, 1))])
    warehouse.create_raw_tables()
    assert warehouse.table("customers_raw").count() == 1
