"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from dealerlake.cli import available_jobs, main
from tests.support import scale


def test_lists_jobs_and_writes_a_result(spark):
    jobs = available_jobs()
    assert {"sales_report", "service_priority_report", "warehouse_clean_rebuild"} <= set(jobs)
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    main(["sales_report", "--folder", scale("sf0.001"), "--run-date", "2025-11-16", "--out", out])
    assert spark.read.parquet(out).columns == ["periode", "class", "model", "total"]
