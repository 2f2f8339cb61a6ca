"""Queries without a single right answer or without SQL, checked against brute-force computations."""

from __future__ import annotations

import bisect
import datetime as dt
import os
import tempfile

import duckdb

from dealerlake.functions import model_key
from dealerlake.plans import sketches
from dealerlake.plans.marts import clean_sales
from dealerlake.plans.refresh import load_raw_tables, refresh_day
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse
from tests.support import scale


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("sales_raw", "after_sales_raw"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_within_five_percent(spark):
    folder = scale("sf0.01")
    out = {r["periode"]: r for r in sketches.approx_distinct_vehicles_monthly(RawTables(spark, folder).after_sales).collect()}
    exact = _duck(
        folder,
        "SELECT strftime(service_date, '%Y-%m'), count(DISTINCT vin), count(DISTINCT customer_id) FROM after_sales_raw GROUP BY 1",
    )
    assert set(out) == {p for p, _, _ in exact}
    for periode, vins, custs in exact:
        assert abs(out[periode]["approx_vehicles"] - vins) <= 0.05 * vins
        assert abs(out[periode]["approx_customers"] - custs) <= 0.05 * custs


def test_approx_quantiles_within_rank_error(spark):
    folder = scale("sf0.01")
    out = sketches.approx_price_quantiles(clean_sales(RawTables(spark, folder).sales)).collect()
    prices = {}
    priced = clean_sales(RawTables(spark, folder).sales).where("price IS NOT NULL")
    for row in priced.select(model_key("model").alias("k"), "price").collect():
        prices.setdefault(row["k"], []).append(row["price"])
    for row in out:
        values = sorted(prices[row["model_key"]])
        n = len(values)
        assert row["n_priced"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            below = bisect.bisect_left(values, v)
            at_or_below = bisect.bisect_right(values, v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = {}
    for vin, cid in pairs:
        find(cid)
        by_vin.setdefault(vin, []).append(cid)
    for members in by_vin.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: (min(g), len(g)) for g in groups.values() for node in g}


def test_daily_refresh_end_to_end(spark):
    # Made-up feed file for the scheduled day.
    feed = tempfile.mkdtemp(prefix="refresh-feed-")
    with open(os.path.join(feed, "customer_addresses_20260302.csv"), "w", encoding="utf-8") as f:
        f.write("id,customer_id,address,city,province,created_at\n1,17,Jl. Baru 1,Kota,Prov,2026-03-02 10:00:00\n")
    warehouse = Warehouse.fresh(spark, "t")
    load_raw_tables(warehouse, scale("sf0.001"))
    before = warehouse.table("customer_addresses_raw").count()
    steps = {(r["step"], r["table_name"]): r["n_rows"] for r in refresh_day(spark, warehouse, feed, dt.date(2026, 3, 3)).collect()}
    assert steps[("ingest", "customer_addresses_raw")] == 1
    assert warehouse.table("customer_addresses_raw").count() == before + 1
    assert steps[("clean", "customer_addresses_clean")] == warehouse.table("customer_addresses_clean").count()
    current = warehouse.table("customer_addresses_clean").where("customer_id = 17").first()
    assert current["address"] == "Jl. Baru 1"
    assert ("report", "service_priority_report") in steps and ("report", "sales_report") in steps
