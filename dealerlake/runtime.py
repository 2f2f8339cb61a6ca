"""Session-level helpers: where to keep checkpoints and job-owned working tables.

Lineage is cut with ``DataFrame.checkpoint()`` or with tables written under
the folder the cluster names in ``spark.checkpoint.dir``. That folder is read
from the session; a local one is created only when the session names none,
as in a test on a laptop.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Uses the context's checkpoint folder if one is set, else ``spark.checkpoint.dir``;
    creates a local folder only when neither is set and Spark runs in one process.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="dealerlake-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once as Parquet under the shared checkpoint folder, for jobs that read them several times."""
    path = work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A fresh identifier usable as a database or table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
