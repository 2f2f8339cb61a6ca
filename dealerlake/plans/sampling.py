"""Drawing daily dummy address files from an address pool.

For each day, every pool row gets a pseudo-random rank from a seeded hash
of (seed, day, row); the day's sample is the ``k`` rows with the smallest
ranks. That is a uniform sample without replacement, independent between
days and reproducible for a seed. The days are attached to every pool row
with an ``explode`` (no join), and the per-day top-k is a ``row_number``
filter, which Spark limits map-side before the shuffle, so each day's task
receives at most ``k`` rows per input partition. A day's rows are ranked
in shares first, and what each share keeps is ranked again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.runtime import work_dir
from dealerlake.sources.tables import RawTables

POOL_COLUMNS = ("customer_id", "address", "city", "province")

# Time of day stamped on every drawn row.
STAMP_TIME = "14:24:40.012"

# A day's pool is ranked in so many shares first.
SHARES = 64


def address_pool(addresses_raw: DataFrame) -> DataFrame:
    """Distinct (customer_id, address, city, province) rows of the loaded address table."""
    return addresses_raw.select(*POOL_COLUMNS).distinct()


def _unit_hash(seed: int) -> F.Column:
    """A value in [0, 1) from a 64-bit hash of the seed, the day and the pool row."""
    h = F.xxhash64(F.lit(seed), F.col("biz_date"), *[F.col(c) for c in POOL_COLUMNS])
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))


def sample_daily(pool: DataFrame, start, days: int = 3, rows_per_day: int = 4, seed: int = 42) -> DataFrame:
    """``rows_per_day`` pool rows per day for ``days`` days from ``start``, numbered 1 to k per day."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    last = start + dt.timedelta(days=days - 1)
    spread = pool.select(*POOL_COLUMNS, F.explode(F.sequence(F.lit(start), F.lit(last))).alias("biz_date"))
    ranked = spread.withColumn("_u", _unit_hash(seed))
    # each of a day's shares keeps what could be drawn, so that no task ranks a whole day's pool
    share = Window.partitionBy("biz_date", F.pmod(F.xxhash64(*POOL_COLUMNS), F.lit(SHARES))).orderBy("_u", *POOL_COLUMNS)
    ranked = ranked.withColumn("_rank", F.row_number().over(share)).where(F.col("_rank") <= rows_per_day).drop("_rank")
    w = Window.partitionBy("biz_date").orderBy("_u", *POOL_COLUMNS)
    drawn = ranked.withColumn("id", F.row_number().over(w).cast("long")).where(F.col("id") <= rows_per_day)
    stamp = F.col("biz_date").cast("timestamp_ntz") + F.expr(f"INTERVAL '{STAMP_TIME}' HOUR TO SECOND")
    return drawn.select("biz_date", "id", *POOL_COLUMNS, stamp.alias("created_at")).orderBy("biz_date", "id")


def write_daily_files(sample: DataFrame, out_dir: str) -> list[str]:
    """Write one CSV file per day, ``customer_addresses_YYYYMMDD.csv`` with a header, into ``out_dir``.

    Spark writes each day's rows (at most k) from one task into a day folder;
    the single part file of each folder is then renamed through the Hadoop
    file system, which works the same on local disks and object stores.
    """
    spark = sample.sparkSession
    staging = out_dir.rstrip("/") + "/_staging"
    body = sample.select("biz_date", "id", *POOL_COLUMNS, F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSS").alias("created_at"))
    (
        body.repartition("biz_date")
        .sortWithinPartitions("biz_date", "id")
        .write.mode("errorifexists")
        .partitionBy("biz_date")
        .option("header", True)
        .option("escape", '"')
        .csv(staging)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    written = []
    for day_dir in fs.listStatus(staging_path):
        name = day_dir.getPath().getName()
        if not name.startswith("biz_date="):
            continue
        day = dt.date.fromisoformat(name.split("=", 1)[1])
        parts = [s.getPath() for s in fs.listStatus(day_dir.getPath()) if s.getPath().getName().startswith("part-")]
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/customer_addresses_{day:%Y%m%d}.csv")
        if len(parts) != 1:
            raise ValueError(f"one file was expected for {day}, not {len(parts)}: unset spark.sql.files.maxRecordsPerFile")
        fs.rename(parts[0], target)
        written.append(str(target))
    fs.delete(staging_path, True)
    return sorted(written)


def sample_daily_feed_job(
    spark: SparkSession,
    folder: str,
    start=dt.date(2026, 3, 1),
    days: int = 3,
    rows_per_day: int = 4,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Draw the daily dummy files from the loaded address table and write them as CSV files.

    Files go to ``out_dir``, or to a new folder under the session's shared
    checkpoint folder. Returns the drawn rows.
    """
    sample = sample_daily(address_pool(RawTables(spark, folder).addresses), start, days, rows_per_day, seed)
    sample = sample.checkpoint()
    write_daily_files(sample, out_dir or work_dir(spark, "daily-feed"))
    return sample
