"""Plan shapes that matter at scale, and cleaning rules checked against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dealerlake.functions import clean_price, parse_dob
from dealerlake.plans import quality, reports
from tests.support import scale


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_date_filter_reaches_the_parquet_scan(spark):
    plan = _plan(reports.sales_report_job(spark, scale("sf0.001"), "2025-11-16"))
    assert "EqualTo(invoice_date,2025-11-15)" in plan
    assert "ReadSchema: struct<model:string,invoice_date:date,price:string>" in plan


def test_service_report_limits_address_rows_map_side_and_stays_in_the_jvm(spark):
    plan = _plan(reports.service_priority_report_job(spark, scale("sf0.001"), "2025-11-16"))
    assert plan.count("WindowGroupLimit") >= 2
    for python_node in ("BatchEvalPython", "ArrowEvalPython"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _price_rule(text):
    if text is None:
        return None
    digits = re.sub(r"^\s+|\s+$", "", text.replace(".", "").replace(",", ""))
    if not re.fullmatch(r"-?[0-9]+", digits):
        return None
    value = int(digits)
    return value if -(2**63) <= value < 2**63 else None


def _dob_rule(text):
    if text is None or len(text) != 10:
        return None
    shapes = (("-", 4, 7, "%Y-%m-%d"), ("/", 4, 7, "%Y/%m/%d"), ("/", 2, 5, "%d/%m/%Y"))
    for sep, a, b, fmt in shapes:
        if text[a] == sep and text[b] == sep:
            parts = text.split(sep)
            if all(p.isascii() and p.isdigit() for p in parts) and [len(p) for p in parts] == (
                [4, 2, 2] if a == 4 else [2, 2, 4]
            ):
                try:
                    return dt.datetime.strptime(text, fmt).date()
                except ValueError:
                    return None
            return None
    return None


price_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,- Rp\t", max_size=16),
    st.builds(lambda n, sep: f"{n:,}".replace(",", sep), st.integers(-(10**12), 10**12), st.sampled_from([".", ","])),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(price_text, min_size=1, max_size=60))
def test_clean_price_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["p"] for r in df.select(clean_price("v").alias("p")).collect()]
    assert got == [_price_rule(t) for t in texts]


dob_text = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31)).flatmap(
        lambda d: st.sampled_from([f"{d:%Y-%m-%d}", f"{d:%Y/%m/%d}", f"{d:%d/%m/%Y}", f"{d:%d-%m-%Y}", f"{d:%m/%d/%Y}"])
    ),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.from_regex(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", fullmatch=True),
    st.text(alphabet="0123456789-/ ", max_size=11),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(dob_text, min_size=1, max_size=60))
def test_parse_dob_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["d"] for r in df.select(parse_dob("v").alias("d")).collect()]
    assert got == [_dob_rule(t) for t in texts]


def test_only_respelled_tickets_are_counted_twice(spark):
    tickets = spark.createDataFrame([("a-1", "V1"), ("A-1", "V2"), ("A-1", "V2"), ("b-1", "V1"), ("b-1", "V3"), ("C-1", "V1")], "service_ticket string, vin string")
    found = quality.ticket_case_collisions(tickets)
    assert [tuple(r) for r in found.collect()] == [("A-1", 2, 3, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Expand") :]  # distinct counts expand only what the join leaves


def test_profiles_group_by_column_number_and_value_alone(spark):
    plan = quality.profile_table(spark.range(3).selectExpr("id", "'x' AS name"), "t")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_pos" in plan and "is_text" not in plan
