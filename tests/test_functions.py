"""Column functions on small hand-made rows, including the awkward cases the cleaning rules name."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dealerlake.functions import (
    age_band,
    clean_price,
    clean_region,
    clean_street,
    completed_years,
    dob_outcome,
    is_company_name,
    match_key,
    model_key,
    parse_dob,
    parse_feed_timestamp,
    price_class,
    round_to_second,
    service_priority,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_price(spark):
    cases = {
        "350.000.000": 350_000_000,
        "350,000,000": 350_000_000,
        " 350000000": 350_000_000,
        "350.000.000 ": 350_000_000,
        "1,250,000": 1_250_000,
        "1.250,50": 125_050,
        "350.000.000,00": 35_000_000_000,
        "-5.000": -5_000,
        "Rp 5.000": None,
        "": None,
        "12a": None,
        "99999999999999999999": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", clean_price("v").alias("p")).collect()
    assert {r["v"]: r["p"] for r in rows} == cases


def test_parse_dob_shapes(spark):
    cases = {
        "1998-08-04": dt.date(1998, 8, 4),
        "1980/11/15": dt.date(1980, 11, 15),
        "14/01/1995": dt.date(1995, 1, 14),
        "03/04/2010": dt.date(2010, 4, 3),
        "1900-01-01": dt.date(1900, 1, 1),
        "14-01-1995": None,
        "1995-1-4": None,
        " 1990-01-02": None,
        "2019-02-30": None,
        "12/25/2010": None,
        "01/01/0000": None,
        "": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", parse_dob("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_dob_outcome(spark):
    cases = {
        None: "null_input",
        "": "unknown_shape",
        "14-01-1995": "unknown_shape",
        "2019-02-30": "impossible",
        "0000-01-01": "impossible",
        "1900-01-01": "placeholder",
        "1990/01/02": "parsed",
    }
    rows = one_column(spark, list(cases)).select("v", dob_outcome("v").alias("o")).collect()
    assert {r["v"]: r["o"] for r in rows} == cases


def test_company_prefix(spark):
    cases = {"PT X": True, "pt. x": True, "Ptolemy": True, "Pt. Maju": True, " PT X": False, "CV Maju": False, "Egypt": False}
    rows = one_column(spark, list(cases)).select("v", is_company_name("v").alias("c")).collect()
    assert {r["v"]: r["c"] for r in rows} == cases


def test_clean_street(spark):
    cases = {
        "JL.MERDEKA 5": "Jl. Merdeka 5",
        "Jln. Merdeka": "Jl. Jln. merdeka",
        "Gang Pejalan Kaki": "Jl. Gang pekaki",
        "Jl.": "Jl. ",
        "": "Jl. ",
        "Jalan Kenanga IX, Blok D/2": "Jl. Kenanga ix, blok d/2",
        "Astra Tower Jalan Yos Sudarso 12": "Jl. Yos sudarso 12",
        "Jl Danau Toba": "Jl. Danau toba",
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", clean_street("v").alias("s")).collect()
    assert {r["v"]: r["s"] for r in rows} == cases


def test_clean_region_trims_spaces_only(spark):
    rows = one_column(spark, [" Kota Harapan ", "\tBekasi"]).select(clean_region("v").alias("r")).collect()
    assert [r["r"] for r in rows] == ["KOTA HARAPAN", "\tBEKASI"]


def test_round_to_second_half_up(spark):
    df = spark.createDataFrame(
        [("2020-12-31 23:59:59.500",), ("2024-01-01 10:00:00.499",), ("1969-12-31 23:59:59.700",), ("2024-03-10 02:30:00.5",)],
        "s string",
    ).select(F.col("s").cast("timestamp_ntz").alias("t"))
    rows = [r["r"] for r in df.select(round_to_second("t").alias("r")).collect()]
    assert rows == [
        dt.datetime(2021, 1, 1, 0, 0, 0),
        dt.datetime(2024, 1, 1, 10, 0, 0),
        dt.datetime(1970, 1, 1, 0, 0, 0),
        dt.datetime(2024, 3, 10, 2, 30, 1),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Jakarta"])
def test_round_to_second_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00.600",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
        assert df.select(round_to_second("t").alias("r")).first()["r"] == dt.datetime(2024, 3, 10, 2, 30, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_price_class_bounds(spark):
    cases = {
        99_999_999: None,
        100_000_000: "LOW",
        250_000_000: "LOW",
        250_000_001: "MEDIUM",
        400_000_000: "MEDIUM",
        400_000_001: "HIGH",
        -5_000: None,
        None: None,
    }
    rows = one_column(spark, list(cases), "v long").select("v", price_class("v").alias("c")).collect()
    assert {r["v"]: r["c"] for r in rows} == cases


def test_service_priority(spark):
    cases = {1: "LOW", 4: "LOW", 5: "MED", 10: "MED", 11: "HIGH"}
    rows = one_column(spark, list(cases), "v long").select("v", service_priority("v").alias("p")).collect()
    assert {r["v"]: r["p"] for r in rows} == cases


def test_model_and_match_keys(spark):
    rows = one_column(spark, ["Sémeru ", "SEMERU", "velos", "VÉLOS", " Bromo"]).select(
        "v", model_key("v").alias("k"), match_key("v").alias("m")
    ).collect()
    keys = {r["v"]: (r["k"], r["m"]) for r in rows}
    assert keys["Sémeru "] == ("SEMERU", "SEMERU ")
    assert keys["SEMERU"] == ("SEMERU", "SEMERU")
    assert keys["VÉLOS"] == ("VELOS", "VELOS")
    assert keys[" Bromo"] == ("BROMO", " BROMO")


def test_feed_timestamp_forms(spark):
    cases = {
        "2026-03-01 14:24:40.012": dt.datetime(2026, 3, 1, 14, 24, 40, 12000),
        "2026-03-01T14:24:40": dt.datetime(2026, 3, 1, 14, 24, 40),
        "2026-03-01 14:24:40": dt.datetime(2026, 3, 1, 14, 24, 40),
        "01/03/2026 14.24": None,
        "n/a": None,
        "2026-02-30 10:00:00": None,
        "": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", parse_feed_timestamp("v").alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == cases


def test_age_bands(spark):
    df = spark.createDataFrame(
        [
            (dt.date(2000, 2, 29), dt.date(2025, 2, 28), "under_25"),
            (dt.date(2000, 2, 29), dt.date(2025, 3, 1), "25_34"),
            (dt.date(1960, 6, 1), dt.date(2025, 6, 1), "65_plus"),
            (dt.date(1960, 6, 2), dt.date(2025, 6, 1), "55_64"),
            (None, dt.date(2025, 6, 1), "unknown"),
        ],
        "born date, sold date, expected string",
    )
    rows = df.select(age_band(completed_years("born", "sold")).alias("band"), "expected").collect()
    assert [r["band"] for r in rows] == [r["expected"] for r in rows]


def test_strict_parsing_fails_on_bad_values(spark):
    with pytest.raises(PySparkException):
        one_column(spark, ["Rp 5.000"]).select(clean_price("v", on_error="fail")).collect()
    with pytest.raises(PySparkException):
        one_column(spark, ["2019-02-30"]).select(parse_dob("v", on_error="fail")).collect()
    ok = one_column(spark, ["1.000", None]).select(clean_price("v", on_error="fail").alias("p")).collect()
    assert [r["p"] for r in ok] == [1000, None]
    shapes = one_column(spark, ["14-01-1995", None]).select(parse_dob("v", on_error="fail").alias("d")).collect()
    assert [r["d"] for r in shapes] == [None, None]
