"""The all-days reports agree with the daily reports, run date by run date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealerlake.plans import reports
from tests.support import normalise, scale

RUN_DATES = [dt.date(2024, 3, 9), dt.date(2025, 11, 16), dt.date(2026, 1, 2)]


@pytest.fixture(scope="module")
def folder():
    return scale("sf0.01")


def test_sales_report_history_equals_daily_reports(spark, folder):
    history = reports.sales_report_all_days_job(spark, folder)
    for run_date in RUN_DATES:
        day = history.where(F.col("run_date") == F.lit(run_date)).drop("run_date").collect()
        daily = reports.sales_report_job(spark, folder, run_date).collect()
        assert normalise(day) == normalise(daily)


def test_service_report_history_equals_daily_reports(spark, folder):
    history = reports.service_report_all_days_job(spark, folder)
    busiest = (
        spark.read.parquet(f"{folder}/after_sales_raw.parquet")
        .where(F.col("customer_id") == 17)
        .groupBy("service_date")
        .count()
        .orderBy(F.desc("count"))
        .first()["service_date"]
    )
    for run_date in RUN_DATES + [busiest + dt.timedelta(days=1)]:
        day = history.where(F.col("run_date") == F.lit(run_date)).drop("run_date").collect()
        daily = reports.service_priority_report_job(spark, folder, run_date).collect()
        assert normalise(day) == normalise(daily)
        assert len(daily) > 0
