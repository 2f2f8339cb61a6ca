"""Incremental cleaning of sales: any split into runs gives one full run's rows; reruns add nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dealerlake.plans.incremental import (
    INCREMENTAL_TABLE,
    incremental_sales_clean,
    run_incremental_clean,
)
from dealerlake.plans.marts import clean_sales
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse
from tests.support import scale


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_any_split_equals_one_full_run(spark):
    raw = RawTables(spark, scale("sf0.001")).sales
    full = _rows(clean_sales(raw))
    one = Warehouse.fresh(spark, "t")
    run_incremental_clean(one, raw)
    assert _rows(incremental_sales_clean(one)) == full
    many = Warehouse.fresh(spark, "t")
    for upto in (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), dt.datetime(2025, 2, 1), None):
        run_incremental_clean(many, raw, upto)
    assert _rows(incremental_sales_clean(many)) == full
    assert run_incremental_clean(many, raw) == 0
    assert _rows(incremental_sales_clean(many)) == full


def test_interrupted_run_is_redone_once(spark):
    raw = RawTables(spark, scale("sf0.001")).sales
    warehouse = Warehouse.fresh(spark, "t")
    run_incremental_clean(warehouse, raw, dt.datetime(2025, 1, 1))
    # A run that wrote its rows and then died before recording itself.
    orphan = clean_sales(raw.where(F.col("created_at") > F.lit(dt.datetime(2025, 1, 1)))).withColumn("run_id", F.lit(1).cast("long"))
    warehouse.overwrite_days(orphan, INCREMENTAL_TABLE)
    run_incremental_clean(warehouse, raw)
    assert _rows(incremental_sales_clean(warehouse)) == _rows(clean_sales(raw))
    assert warehouse.table(INCREMENTAL_TABLE).count() == raw.count()
