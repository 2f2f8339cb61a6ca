"""Streaming jobs: results equal the batch answer, restarts add nothing twice, late files are picked up.

All ticket, sales and address rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import types as T

from dealerlake.plans.marts import current_addresses
from dealerlake.schemas import AFTER_SALES_RAW, SALES_RAW
from dealerlake.sources.feed import first_failed_rule, loadable_rows, read_feed_text
from dealerlake.sources.warehouse import Warehouse
from dealerlake.streaming import address_stream, ticket_stream
from dealerlake.streaming.changelog import compact_changes, current_rows, write_changes


def _nullable(schema):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _ticket(ticket, vin, cid, day, created, kind="PM"):
    return (ticket, vin, cid, "MERAPI", day, kind, created)


T0 = dt.datetime(2026, 3, 1, 9, 0, 0)
BATCHES = [
    [
        _ticket("T1-ab", "V1", 17, dt.date(2026, 3, 1), T0),
        _ticket("T2-cd", "V1", 17, dt.date(2026, 3, 1), T0 + dt.timedelta(minutes=5)),
        _ticket("T3-ef", "V2", 5, dt.date(2026, 3, 1), T0 + dt.timedelta(minutes=9)),
    ],
    [
        _ticket("t1-AB", "V1", 17, dt.date(2026, 3, 1), T0 + dt.timedelta(hours=3)),
        _ticket("T4-gh", "V1", 17, dt.date(2026, 3, 2), T0 + dt.timedelta(days=1)),
    ],
    [
        _ticket("T5-ij", "V2", 5, dt.date(2026, 3, 1), T0 + dt.timedelta(days=4)),
        _ticket("T1-AB", "V9", 3, dt.date(2026, 3, 5), T0 + dt.timedelta(days=4, hours=1)),
    ],
]


def _write_batches(spark, batches, schema, folder):
    os.makedirs(folder, exist_ok=True)
    stamp = time.time() - 100
    for i, rows in enumerate(batches):
        out = os.path.join(folder, f"batch-{i}")
        spark.createDataFrame(rows, _nullable(schema)).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:03d}.parquet")
                os.replace(os.path.join(out, name), target)
                os.utime(target, (stamp + i, stamp + i))


def _run_twice(spark, job, schema):
    root = tempfile.mkdtemp(prefix="stream-test-")
    files = os.path.join(root, "in")
    checkpoint = os.path.join(root, "checkpoint")
    warehouse = Warehouse.fresh(spark, "t")
    _write_batches(spark, BATCHES[:2], schema, files)
    job(spark, files, warehouse, checkpoint).collect()
    _write_batches(spark, BATCHES[2:], schema, os.path.join(root, "late"))
    for name in os.listdir(os.path.join(root, "late")):
        if name.endswith(".parquet"):
            os.replace(os.path.join(root, "late", name), os.path.join(files, "late-" + name))
    first = job(spark, files, warehouse, checkpoint).collect()
    again = job(spark, files, warehouse, checkpoint).collect()
    return first, again


def _all_tickets(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], _nullable(AFTER_SALES_RAW))


def test_running_service_counts_equal_batch_and_survive_restart(spark):
    first, again = _run_twice(spark, ticket_stream.running_service_counts, AFTER_SALES_RAW)
    batch = _all_tickets(spark).groupBy("service_date", "vin").count().collect()
    expected = sorted((r["service_date"], r["vin"], r["count"]) for r in batch)
    assert sorted((r["service_date"], r["vin"], r["n_tickets"]) for r in first) == expected
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in first)


def test_ticket_dedup_keeps_earliest_copy(spark):
    first, again = _run_twice(spark, ticket_stream.deduplicate_tickets, AFTER_SALES_RAW)
    by_ticket = {r["service_ticket"]: r for r in first}
    assert len(by_ticket) == len(first) == 5
    assert by_ticket["T1-AB"]["created_at"] == T0 and by_ticket["T1-AB"]["vin"] == "V1"
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in first)


def test_hourly_sales_revenue_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    sales = [
        [("V1", 1, "M", dt.date(2026, 3, 1), "350.000.000", dt.datetime(2026, 3, 1, 9, 10)),
         ("V2", 2, "M", dt.date(2026, 3, 1), "Rp 5", dt.datetime(2026, 3, 1, 9, 50))],
        [("V3", 3, "M", dt.date(2026, 3, 1), "1,000", dt.datetime(2026, 3, 1, 9, 59, 59)),
         ("V4", 4, "M", dt.date(2026, 3, 1), "", dt.datetime(2026, 3, 1, 11, 0))],
    ]
    _write_batches(spark, sales, SALES_RAW, os.path.join(root, "in"))
    out = ticket_stream.hourly_sales_revenue(
        spark, os.path.join(root, "in"), Warehouse.fresh(spark, "t"), os.path.join(root, "cp")
    ).collect()
    assert sorted(tuple(r) for r in out) == [
        (dt.datetime(2026, 3, 1, 9, 0), 3, 350_001_000, 1),
        (dt.datetime(2026, 3, 1, 11, 0), 1, 0, 1),
    ]


HEADER = "id,customer_id,address,city,province,created_at"


def _feed_file(folder, day, lines, header=HEADER):
    path = os.path.join(folder, f"customer_addresses_{day:%Y%m%d}.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + "\n".join(lines) + "\n")
    return path


def test_incremental_ingest_loads_each_file_once_and_picks_up_late_files(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    files = os.path.join(root, "files")
    os.makedirs(files)
    _feed_file(files, dt.date(2026, 3, 1), ["1,1,Jl. A,Kota,Prov,2026-03-01 10:00:00", "1,1,Jl. A,Kota,Prov,2026-03-01 10:00:00"])
    _feed_file(files, dt.date(2026, 3, 2), ["1,2,,Kota,Prov,2026-03-02 10:00:00"])
    warehouse = Warehouse.fresh(spark, "t")
    checkpoint = os.path.join(root, "cp")
    status = {r["file_name"]: r["status"] for r in address_stream.ingest_new_files(spark, files, warehouse, checkpoint).collect()}
    assert status == {"customer_addresses_20260301.csv": "loaded", "customer_addresses_20260302.csv": "rejected"}
    address_stream.ingest_new_files(spark, files, warehouse, checkpoint)
    assert warehouse.table(address_stream.STREAM_ADDRESS_TABLE).count() == 2
    _feed_file(files, dt.date(2026, 2, 20), ["1,3,Jl. B,Kota,Prov,2026-02-20 10:00:00"])
    address_stream.ingest_new_files(spark, files, warehouse, checkpoint)
    rows = warehouse.table(address_stream.STREAM_ADDRESS_TABLE).collect()
    assert sorted((r["biz_date"], r["customer_id"]) for r in rows) == [
        (dt.date(2026, 2, 20), 3),
        (dt.date(2026, 3, 1), 1),
        (dt.date(2026, 3, 1), 1),
    ]


def test_streaming_current_address_equals_batch_rule(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    files = os.path.join(root, "files")
    os.makedirs(files)
    _feed_file(files, dt.date(2026, 3, 1), ["1,1,Jalan Lama 1,Kota,Prov,2026-03-01 10:00:00.400", "2,2,Jl. X,Kota,Prov,bad", '3,3,"Jl. Raya 1,\nLantai ""2""",Kota,Prov,2026-03-01 11:00:00'])
    _feed_file(
        files,
        dt.date(2026, 3, 2),
        ["Prov ,2026-02-27 10:00:00,Jl. Lebih Lama,1,Kota,1", "Prov,2026-03-02 08:00:00,Jl. Baru 2,2,kota,2"],
        header="province,created_at,address,customer_id,city,id",
    )
    out = address_stream.maintain_current_addresses(
        spark, files, Warehouse.fresh(spark, "t"), os.path.join(root, "cp")
    ).collect()
    text = read_feed_text(spark, files)
    accepted = loadable_rows(text.where(first_failed_rule(text).isNull())).drop("file_name")
    expected = current_addresses(accepted).collect()
    strip = sorted((r["customer_id"], r["address"], r["city"], r["province"], r["created_at"]) for r in out)
    assert strip == sorted((r["customer_id"], r["address"], r["city"], r["province"], r["created_at"]) for r in expected)
    assert sorted(r["id"] for r in out) == [1, 2, 3]
    assert {r["customer_id"]: r["address"] for r in out} == {1: "Jl. Lama 1", 2: "Jl. Baru 2", 3: 'Jl. Raya 1,\nlantai "2"'}


def test_a_files_text_is_cut_into_lines_once(spark):
    files = spark.read.format("binaryFile").load(tempfile.mkdtemp(prefix="stream-test-"))
    plan = address_stream.parsed_feed_lines(files)._jdf.queryExecution().optimizedPlan().toString()
    assert "content" in plan
    assert "content" not in plan[: plan.index("Generate explode")]  # what is above runs for each line


def test_daily_counts_close_after_lateness(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    days = [
        [_ticket("A", "V1", 1, dt.date(2026, 3, 1), T0), _ticket("B", "V1", 1, dt.date(2026, 3, 1), T0)],
        [_ticket("C", "V1", 1, dt.date(2026, 3, 10), T0)],
        [_ticket("D", "V1", 1, dt.date(2026, 3, 20), T0)],
        [_ticket("E", "V1", 1, dt.date(2026, 3, 1), T0), _ticket("F", "V1", 1, dt.date(2026, 3, 22), T0)],
    ]
    _write_batches(spark, days, AFTER_SALES_RAW, os.path.join(root, "in"))
    out = ticket_stream.daily_counts_with_lateness(
        spark, os.path.join(root, "in"), Warehouse.fresh(spark, "t"), os.path.join(root, "cp"), "3 days", files_per_batch=1).collect()
    closed = {r["service_date"]: r["n_tickets"] for r in out}
    assert closed[dt.date(2026, 3, 1)] == 2
    assert closed[dt.date(2026, 3, 10)] == 1
    assert dt.date(2026, 3, 22) not in closed


def test_compaction_keeps_current_rows_and_later_changes_win(spark):
    warehouse = Warehouse.fresh(spark, "t")
    sink = write_changes(warehouse, "log")
    for batch_id, rows in enumerate([[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21)]]):
        sink(spark.createDataFrame(rows, "k long, v long"), batch_id)
    before = sorted(tuple(r) for r in current_rows(warehouse, "log", ["k"]).collect())
    assert compact_changes(warehouse, "log", ["k"], max_batches=2)
    assert sorted(tuple(r) for r in current_rows(warehouse, "log", ["k"]).collect()) == before == [(1, 11), (2, 21), (3, 30)]
    sink(spark.createDataFrame([(3, 31)], "k long, v long"), 4)
    assert sorted(tuple(r) for r in current_rows(warehouse, "log", ["k"]).collect()) == [(1, 11), (2, 21), (3, 31)]


def test_a_log_of_one_batch_is_read_without_ranking_its_rows(spark):
    warehouse = Warehouse.fresh(spark, "t")
    sink = write_changes(warehouse, "log")
    sink(spark.createDataFrame([], "k long, v long"), 0)
    assert current_rows(warehouse, "log", ["k"]).count() == 0
    assert not compact_changes(warehouse, "log", ["k"])
    for batch_id, rows in enumerate([[(1, 10), (None, 20)], [(None, 21), (2, None)]], 1):
        sink(spark.createDataFrame(rows, "k long, v long"), batch_id)
    assert compact_changes(warehouse, "log", ["k"])
    found = current_rows(warehouse, "log", ["k"])
    assert {tuple(r) for r in found.collect()} == {(1, 10), (None, 21), (2, None)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
