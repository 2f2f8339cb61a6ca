"""Operators: top-1 per key, dense ids, insensitive grouping, connected components, and plan shapes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dealerlake.operators.graph import connected_components
from dealerlake.operators.grouping import insensitive_group_sum
from dealerlake.operators.relational import join_splitting_hot_keys, latest_per_key, rows_that_may_match, with_dense_id
from dealerlake.plans.addresses import address_versions
from dealerlake.plans.marts import current_addresses


def test_dense_id_is_exactly_one_to_n(spark):
    keys = random.Random(1).sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    rows = with_dense_id(df, ["k"], "id").collect()
    assert sorted(r["id"] for r in rows) == list(range(1, 5001))
    by_key = sorted(rows, key=lambda r: r["k"])
    assert [r["id"] for r in by_key] == list(range(1, 5001))


def test_latest_per_key_ignores_input_order_and_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(50), rnd.randrange(1000), rnd.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, x double")
    expected = {}
    for k, t, x in rows:
        if k not in expected or (t, x) > expected[k]:
            expected[k] = (t, x)
    for parts in (1, 5, 13):
        out = latest_per_key(df.repartition(parts), ["k"], [F.desc("t"), F.desc("x")]).collect()
        assert {r["k"]: (r["t"], r["x"]) for r in out} == expected


def test_top1_is_limited_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, 2)], "k long, t long")
    plan = latest_per_key(df, ["k"], [F.desc("t")])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_current_address_picks_newest_then_rounds(spark):
    # Made-up address rows for the test.
    rows = [
        (1, 7, "Jl. Lama 1", "Depok", "Jawa Barat", dt.datetime(2026, 3, 1, 10, 0, 0, 100000)),
        (2, 7, "Jalan Baru 2", " depok ", "Jawa Barat", dt.datetime(2026, 3, 1, 10, 0, 0, 400000)),
        (3, 8, "Jl. Sama 3", "Bekasi", "Jawa Barat", dt.datetime(2026, 3, 2, 9, 0, 0)),
        (4, 8, "Jl. Sama 4", "Bekasi", "Jawa Barat", dt.datetime(2026, 3, 2, 9, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "id long, customer_id long, address string, city string, province string, created_at timestamp_ntz")
    out = {r["customer_id"]: r for r in current_addresses(df).collect()}
    assert out[7]["address"] == "Jl. Baru 2"
    assert out[7]["city"] == "DEPOK"
    assert out[7]["created_at"] == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert out[8]["address"] == "Jl. Sama 4"


def test_insensitive_group_sum(spark):
    rows = [("2025-01", "VELOS", 10), ("2025-01", "Velos", 5), ("2025-01", "VÉLOS", 1), ("2025-01", "VELOS ", 2), ("2025-01", None, 4)]
    df = spark.createDataFrame(rows, "p string, model string, price long")
    out = insensitive_group_sum(df, ["p"], ["model"], {"total": F.sum("price")}).collect()
    totals = {r["model"]: r["total"] for r in out}
    assert totals == {"VELOS": 16, "VELOS ": 2, None: 4}


def test_connected_components_long_chain_and_isolated(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    other = [(100, 101), (102, 101)]
    edges = spark.createDataFrame(chain + other, "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in list(range(1, 61)) + [100, 101, 102, 500]], "node long")
    out = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(out[n] == 1 for n in range(1, 61))
    assert out[100] == out[101] == out[102] == 100
    assert out[500] == 500


def test_address_versions_stitch_across_days(spark):
    D = dt.datetime
    # Made-up address history of two customers.
    rows = [
        (1, 7, "Jl. A", "K", "P", D(2026, 1, 1, 9)),
        (2, 7, "Jl. A", "K", "P", D(2026, 1, 1, 18)),
        (3, 7, "Jl. A", "K", "P", D(2026, 1, 3, 8)),
        (4, 7, "Jl. B", "K", "P", D(2026, 1, 4, 8)),
        (5, 7, "Jl. B", "K", "P", D(2026, 1, 4, 8)),
        (6, 7, "Jl. A", "K", "P", D(2026, 1, 4, 20)),
        (7, 7, "Jl. A", "K", "P", D(2026, 1, 9, 7)),
        (8, 8, "Jl. C", "K", "P", D(2026, 1, 2, 10)),
        (9, 8, "Jl. D", "K", "P", D(2026, 1, 2, 10)),
    ]
    df = spark.createDataFrame(rows, "id long, customer_id long, address string, city string, province string, created_at timestamp_ntz")
    out = sorted(
        (r["customer_id"], r["valid_from"], r["address"], r["valid_to"], r["is_current"], r["n_rows"])
        for r in address_versions(df).collect()
    )
    assert out == [
        (7, D(2026, 1, 1, 9), "Jl. A", D(2026, 1, 4, 8), False, 3),
        (7, D(2026, 1, 4, 8), "Jl. B", D(2026, 1, 4, 20), False, 2),
        (7, D(2026, 1, 4, 20), "Jl. A", None, True, 2),
        (8, D(2026, 1, 2, 10), "Jl. C", D(2026, 1, 2, 10), False, 1),
        (8, D(2026, 1, 2, 10), "Jl. D", None, True, 1),
    ]


def test_a_hot_key_is_split_in_joins_with_its_own_aggregate(spark):
    """A third of all rows have one key; its join partition must be split into several tasks."""
    rows = spark.range(0, 300_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v")
    )
    sizes = rows.groupBy("k").agg(F.count("*").alias("n"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1mb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = join_splitting_hot_keys(rows, sizes, ["k"])
        result = joined.groupBy("n").agg(F.count("*").alias("rows"), F.count_distinct("v").alias("texts"))
        assert {tuple(r) for r in result.collect()} == {(100_000, 100_000, 100_000), (1, 200_000, 200_000)}
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_rows_that_may_match_include_all_that_do(spark):
    rows, keys = spark.range(100_000).withColumn("wide", F.lit("x")), spark.range(0, 200_000, 50)
    found = rows_that_may_match(rows, keys, "id")
    assert found.columns == ["id", "wide"]
    assert found.join(keys, "id").count() == 2_000
    assert found.count() < 20_000
    assert rows_that_may_match(rows, keys, "id", most_bits=1_000).join(keys, "id").count() == 2_000
    assert rows_that_may_match(rows, keys.limit(0), "id").count() == 0
