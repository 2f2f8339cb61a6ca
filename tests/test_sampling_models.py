"""Sampling laws and held-out quality of the trained models on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pyspark.sql import functions as F
from dealerlake.plans.sampling import address_pool, sample_daily, write_daily_files
from dealerlake.sources.tables import RawTables
from tests.support import scale


def test_sample_laws(spark):
    pool = address_pool(RawTables(spark, scale("sf0.01")).addresses)
    pool_rows = {tuple(r) for r in pool.collect()}
    out = sample_daily(pool, "2026-03-01", days=3, rows_per_day=4, seed=42).collect()
    by_day = {}
    for r in out:
        by_day.setdefault(r["biz_date"], []).append(r)
    assert sorted(by_day) == [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    for day, rows in by_day.items():
        assert sorted(r["id"] for r in rows) == [1, 2, 3, 4]
        drawn = [(r["customer_id"], r["address"], r["city"], r["province"]) for r in rows]
        assert len(set(drawn)) == 4 and set(drawn) <= pool_rows
        assert all(r["created_at"] == dt.datetime(day.year, day.month, day.day, 14, 24, 40, 12000) for r in rows)
    again = sample_daily(pool, "2026-03-01", days=3, rows_per_day=4, seed=42).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in out)
    other = sample_daily(pool, "2026-03-01", days=3, rows_per_day=4, seed=43).collect()
    assert sorted(tuple(r) for r in other) != sorted(tuple(r) for r in out)


def test_sample_takes_whole_small_pool_and_writes_named_files(spark):
    # A made-up pool of three addresses.
    pool = spark.createDataFrame(
        [(1, "Jl. A", "K", "P"), (2, 'Jl. "B", 2', "K", "P"), (3, "Jl. C", "K", "P")],
        "customer_id long, address string, city string, province string",
    )
    sample = sample_daily(pool, dt.date(2026, 3, 1), days=2, rows_per_day=4, seed=1)
    assert sample.count() == 6
    out = tempfile.mkdtemp(prefix="sample-files-")
    written = write_daily_files(sample, out)
    assert sorted(os.path.basename(p) for p in written) == ["customer_addresses_20260301.csv", "customer_addresses_20260302.csv"]
    back = spark.read.option("header", True).option("escape", '"').csv(os.path.join(out, "customer_addresses_20260301.csv"))
    assert back.count() == 3 and back.where(F.col("address") == 'Jl. "B", 2').count() == 1


def test_sample_uniformity(spark):
    pool = spark.range(20).select(F.col("id").alias("customer_id"), F.lit("a").alias("address"), F.lit("c").alias("city"), F.lit("p").alias("province"))
    out = sample_daily(pool, "2026-01-01", days=400, rows_per_day=5, seed=9)
    counts = [r["count"] for r in out.groupBy("customer_id").count().collect()]
    assert len(counts) == 20
    assert min(counts) > 60 and max(counts) < 140
