"""Feed reading, daily ingest, backfill, quarantine and merge on small hand-made CSV files.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dealerlake.plans import ingest
from dealerlake.plans.marts import clean_addresses
from dealerlake.sources.feed import read_feed
from dealerlake.sources.warehouse import Warehouse

HEADER = "id,customer_id,address,city,province,created_at"


def _without_ids(rows):
    return sorted((r["customer_id"], r["address"], r["city"], r["province"], r["created_at"]) for r in rows)


def write_files(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="feed-test-")
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    return folder


GOOD_0301 = HEADER + "\n" + "\n".join(
    [
        '1,1,"Jalan Kenanga, Blok D/2",Surabaya,Jawa Timur,2026-03-01 06:10:11.120',
        "2,2,Gang Merpati 15,Semarang,Jawa Tengah,2026-03-01 06:10:12",
        "3,3,Jl Danau Toba 8,Medan,Sumatera Utara,2026-02-27 09:00:00",
    ]
) + "\n"

REORDERED_0302 = "created_at,province,city,address,customer_id,id\n" + "\n".join(
    [
        '2026-03-02T07:00:00.250,BALI,DENPASAR,"say ""hi"", ok",4,1',
        "2026-03-02 07:00:01.5,Jawa Tengah,Semarang,Gang Merpati 15,2,2",
        "2026-03-02 07:00:01.5,Jawa Tengah,Semarang,Gang Merpati 15,2,2",
    ]
) + "\n"

BAD_0303 = HEADER + "\n" + "\n".join(
    [
        "1,5,Jln. Pelita 60,Manado,NA,2026-03-03 05:00:00",
        "2,6,Jl. Pelabuhan 1,Makassar,Sulawesi Selatan,03/03/2026 05.30",
    ]
) + "\n"

HEADER_ONLY_0304 = HEADER + "\n"


@pytest.fixture()
def feed():
    return write_files(
        {
            "customer_addresses_20260301.csv": GOOD_0301,
            "customer_addresses_20260302.csv": REORDERED_0302,
            "customer_addresses_20260303.csv": BAD_0303,
            "customer_addresses_20260304.csv": HEADER_ONLY_0304,
            "customer_addresses_20260305.csv": "",
        }
    )


def test_read_binds_by_header_and_unquotes(spark, feed):
    rows = read_feed(spark, feed).where(F.col("file_name") == "customer_addresses_20260302.csv").collect()
    first = [r for r in rows if r["id"] == 1][0]
    assert first["address"] == 'say "hi", ok'
    assert first["customer_id"] == 4
    assert first["created_at"] == "2026-03-02T07:00:00.250"
    assert len(rows) == 3


def test_header_order_does_not_change_rows(spark):
    body = ["1,7,Jl. A,Kota,Prov,2026-03-01 10:00:00", "2,8,,Kota,Prov,2026-03-01 11:00:00"]
    straight = write_files({"customer_addresses_20260301.csv": HEADER + "\n" + "\n".join(body) + "\n"})
    cols = HEADER.split(",")
    order = [5, 3, 0, 4, 1, 2]
    shuffled_lines = [",".join(line.split(",")[i] for i in order) for line in body]
    shuffled = write_files(
        {"customer_addresses_20260301.csv": ",".join(cols[i] for i in order) + "\n" + "\n".join(shuffled_lines) + "\n"}
    )
    a = sorted(tuple(r) for r in read_feed(spark, straight).collect())
    b = sorted(tuple(r) for r in read_feed(spark, shuffled).collect())
    assert a == b
    assert a[1][3] is None


def test_a_quoted_line_break_stays_in_its_field(spark):
    body = HEADER + '\n1,7,"Jl. Raya 1\nLantai 2",Kota,Prov,2026-03-01 10:00:00\n2,8,Jl. B,Kota,Prov,2026-03-01 10:00:00\n'
    rows = read_feed(spark, write_files({"customer_addresses_20260301.csv": body})).orderBy("id").collect()
    assert [r["address"] for r in rows] == ["Jl. Raya 1\nLantai 2", "Jl. B"]


def test_several_tasks_read_one_file_with_quoted_line_breaks(spark):
    # Made-up rows: fields with line breaks, commas and doubled quotes, longer than a block of the file.
    street = lambda i: ["Jl. B", 'Jl. ""C"", 2', "Jl. A" + "\nLantai" * (i % 40), '\n""\n', "Jl. D,\r\nRT 3"][i % 5]
    body = "".join(f'{i},{i + 7},"{street(i)}",Kota,,2026-03-01 10:00:00\n' for i in range(1, 300))
    swapped = "city,id,customer_id,address,province,created_at\r\nKota,1,2,Jl. E,Prov,2026-03-02 10:00:00\r\n"
    folder = write_files({"customer_addresses_20260301.csv": HEADER + "\n" + body, "customer_addresses_20260302.csv": swapped})
    whole = sorted(read_feed(spark, folder).collect(), key=str)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    try:
        split = read_feed(spark, folder, split_files=True)
        blocks = spark.read.text(folder).rdd.getNumPartitions()
        found = sorted(split.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert blocks > 20 and len(found) == 300
    assert found == whole


def test_a_header_without_a_column_rejects_only_its_file(spark):
    row = "1,7,Jl. A,Kota,Prov,2026-03-01 10:00:00\n"
    files = {"customer_addresses_20260301.csv": HEADER.replace(",city", ",town") + "\n" + row, "customer_addresses_20260302.csv": HEADER + "\n" + row}
    status = ingest.backfill(spark, write_files(files), dt.date(2026, 3, 1), dt.date(2026, 3, 2), Warehouse.fresh(spark, "t"))
    assert [r["status"] for r in status.orderBy("biz_date").collect()] == ["rejected", "loaded"]


def test_missing_tokens_become_null(spark, feed):
    row = read_feed(spark, feed).where((F.col("file_name") == "customer_addresses_20260303.csv") & (F.col("id") == 1)).first()
    assert row["province"] is None


def test_ingest_day_appends_and_doubles_on_reload(spark, feed):
    warehouse = Warehouse.fresh(spark, "t")
    _, n = ingest.ingest_day(spark, feed, dt.date(2026, 3, 2), warehouse)
    assert n == 3
    _, n = ingest.ingest_day(spark, feed, dt.date(2026, 3, 2), warehouse)
    table = warehouse.table(ingest.RAW_ADDRESS_TABLE)
    assert table.count() == 6
    assert dict(table.dtypes)["created_at"] == "timestamp_ntz"


@pytest.mark.parametrize(
    "interval_start, error",
    [
        (dt.date(2026, 3, 4), ingest.FeedRejected),
        (dt.date(2026, 3, 5), ingest.FeedRejected),
        (dt.date(2026, 3, 6), FileNotFoundError),
        (dt.date(2026, 3, 10), FileNotFoundError),
    ],
)
def test_ingest_day_rejects_and_writes_nothing(spark, feed, interval_start, error):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.create_raw_tables()
    with pytest.raises(error):
        ingest.ingest_day(spark, feed, interval_start, warehouse)
    assert warehouse.table(ingest.RAW_ADDRESS_TABLE).count() == 0


def test_backfill_statuses_and_rerun(spark, feed):
    warehouse = Warehouse.fresh(spark, "t")
    status = {r["biz_date"]: (r["status"], r["n_rows"]) for r in ingest.backfill(spark, feed, "2026-02-28", "2026-03-06", warehouse).collect()}
    assert status[dt.date(2026, 3, 1)] == ("loaded", 3)
    assert status[dt.date(2026, 3, 2)] == ("loaded", 3)
    assert status[dt.date(2026, 3, 3)] == ("rejected", 0)
    assert status[dt.date(2026, 3, 4)] == ("rejected", 0)
    assert status[dt.date(2026, 3, 5)][0] in ("rejected", "missing")
    assert status[dt.date(2026, 2, 28)] == ("missing", 0)
    before = sorted(tuple(r) for r in warehouse.table(ingest.LOADED_ADDRESS_TABLE).collect())
    ingest.backfill(spark, feed, "2026-03-01", "2026-03-02", warehouse)
    ingest.backfill(spark, feed, "2026-03-02", "2026-03-02", warehouse)
    after = sorted(tuple(r) for r in warehouse.table(ingest.LOADED_ADDRESS_TABLE).collect())
    assert before == after and len(after) == 6


def test_arrival_check(spark, feed):
    out = {r["biz_date"]: r["present"] for r in ingest.arrival_check(spark, feed, "2026-03-01", "2026-03-06").collect()}
    assert out == {
        dt.date(2026, 3, 1): True,
        dt.date(2026, 3, 2): True,
        dt.date(2026, 3, 3): True,
        dt.date(2026, 3, 4): True,
        dt.date(2026, 3, 5): False,
        dt.date(2026, 3, 6): False,
    }


def test_quarantine_reasons(spark, feed):
    rows = ingest.quarantine_rows(spark, feed).where(F.col("file_name") == "customer_addresses_20260303.csv").collect()
    assert sorted((r["id"], r["status"], r["reason"]) for r in rows) == [
        (1, "quarantined", "missing_province"),
        (2, "quarantined", "bad_created_at"),
    ]


def test_schema_violations(spark, feed):
    rows = {(r["file_name"][-12:-4], r["column_name"], r["rule"]): r["n_rows"] for r in ingest.feed_schema_violations(spark, feed).collect()}
    assert rows == {("20260303", "province", "missing"): 1, ("20260303", "created_at", "bad_type"): 1}


def test_late_rows(spark, feed):
    rows = ingest.late_address_rows(spark, feed).collect()
    assert [(r["id"], r["days_late"]) for r in rows] == [(3, 2)]


def test_merge_upsert_matches_clean_over_union(spark, feed):
    # Made-up stored history: customer 2 has a newer stored version, customer 9 is untouched.
    stored_rows = [
        (1, 1, "Jl. Lama 1", "Bekasi", "Jawa Barat", dt.datetime(2026, 2, 1, 8, 0, 0)),
        (1, 2, "Jl. Paling Baru 9", "Depok", "Jawa Barat", dt.datetime(2026, 3, 5, 8, 0, 0)),
        (2, 9, "Jl. Tetap 3", "Bogor", "Jawa Barat", dt.datetime(2026, 1, 1, 8, 0, 0)),
    ]
    raw = spark.createDataFrame(
        stored_rows, "id long, customer_id long, address string, city string, province string, created_at timestamp_ntz"
    )
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.materialize(clean_addresses(raw), ingest.CLEAN_ADDRESS_TABLE)
    before = {r["customer_id"]: r for r in warehouse.table(ingest.CLEAN_ADDRESS_TABLE).collect()}
    incoming = ingest.accepted_feed_rows(spark, feed)
    merged = ingest.merge_current_addresses(warehouse, raw, incoming).collect()
    expected = clean_addresses(raw.unionByName(incoming)).collect()
    assert _without_ids(merged) == _without_ids(expected)
    assert sorted(r["id"] for r in merged) == list(range(1, len(merged) + 1))
    after = {r["customer_id"]: r for r in merged}
    assert after[9]["id"] == before[9]["id"] and after[2]["id"] == before[2]["id"]
    assert after[2]["address"] == "Jl. Paling baru 9"


def test_ingest_day_can_skip_a_rejected_file(spark, feed):
    warehouse = Warehouse.fresh(spark, "t")
    warehouse.create_raw_tables()
    rows, n = ingest.ingest_day(spark, feed, dt.date(2026, 3, 4), warehouse, on_reject="skip")
    assert n == 0 and rows.count() == 0
    assert warehouse.table(ingest.RAW_ADDRESS_TABLE).count() == 0
    with pytest.raises(FileNotFoundError):
        ingest.ingest_day(spark, feed, dt.date(2026, 3, 10), warehouse, on_reject="skip")
