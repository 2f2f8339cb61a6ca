"""The daily customer-address CSV feed: listing, arrival, reading by header name, row checks.

Files are named ``customer_addresses_YYYYMMDD.csv``; the date is the business
day the file stands for. Each file has a header row whose column order may
differ from file to file, so the reader binds columns by the file's own
header rather than by position:

* every file is read positionally as text, in one scan;
* a file's header is its first line: the row with the smallest row id among
  the rows read from the split that starts at byte 0 of that file;
* each data row takes its values by header name.

This keeps the read one distributed scan however many files there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.functions.cleaning import (
    FEED_NULL_TOKENS,
    feed_null,
    parse_feed_integer,
    parse_feed_timestamp,
)
from dealerlake.schemas import FEED_COLUMNS, FEED_TEXT_LIMITS

FEED_GLOB = "customer_addresses_*.csv"
FEED_NAME_PATTERN = r"customer_addresses_([0-9]{8})\.csv$"

# Row-level rules in the order they are reported.
ROW_RULES = (
    "missing_id",
    "missing_customer_id",
    "missing_address",
    "missing_city",
    "missing_province",
    "address_too_long",
    "city_too_long",
    "province_too_long",
    "bad_created_at",
)

_POSITIONAL = [f"_c{i}" for i in range(len(FEED_COLUMNS))]


def feed_file_name(day) -> str:
    """File name of a business day's feed file."""
    return f"customer_addresses_{day:%Y%m%d}.csv"


def file_date(name_col) -> Column:
    """The business day in a feed file name, or null for other names."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    return F.to_date(F.regexp_extract(c, FEED_NAME_PATTERN, 1), "yyyyMMdd")


def list_feed_files(spark: SparkSession, folder: str, name_glob: str = FEED_GLOB) -> DataFrame:
    """Feed files in a folder: ``path, file_name, biz_date, length``. File contents are not read.

    ``name_glob`` narrows the listing, for example to one day's file name.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_glob)
        .load(folder)
        .select("path", "length")
    )
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return listing.select("path", name.alias("file_name"), file_date(name).alias("biz_date"), "length")


def _positional_read(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Rows by field position, each file read by one task."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in _POSITIONAL])
    reader = spark.read.schema(schema).options(header=False, sep=",", quote='"', escape='"', multiLine=True, mode="PERMISSIVE")
    if isinstance(paths, str):
        reader = reader.option("pathGlobFilter", FEED_GLOB)
    return reader.csv(paths).select(*_POSITIONAL, *_positions())


def _positions() -> list[Column]:
    """Where a row was read: file, block of the file, and a number that grows within the block."""
    return [
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.monotonically_increasing_id().alias("_row"),
    ]


# Commas that separate fields: those followed by an even number of quotes up to the end of the record.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record: split on commas outside quotes, outer quotes removed, doubled quotes read as one.

    Built from plain string functions, so the optimizer may inline it into
    every column that uses a field without any per-call allocation cost.
    """

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0)))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.split(record, FIELD_SEPARATOR, -1), unquote)


def _split_read(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Like ``_positional_read``, but several tasks read one file, each a block of it.

    A line is inside a quoted field if an odd number of quotes comes before it. Each block counts its
    quotes, the counts of the blocks before tell how a block begins, and lines inside a field join
    the record that they continue, across blocks too.
    """
    reader = spark.read.option("lineSep", "\n")
    if isinstance(paths, str):
        reader = reader.option("pathGlobFilter", FEED_GLOB)
    lines = reader.text(paths).select(F.col("value").alias("_line"), *_positions())
    quotes = F.length("_line") - F.length(F.translate("_line", '"', ""))
    in_block = Window.partitionBy("_path", "_block_start").orderBy("_row")
    blocks_before = Window.partitionBy("_path").orderBy("_block_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(quotes).over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    block = ["_path", "_block_start"]
    opened = lines.groupBy(*block).agg(F.sum(quotes).alias("_quotes"))  # one row for each block, as below
    opened = opened.select(*block, F.coalesce(F.sum("_quotes").over(blocks_before), F.lit(0)).alias("_opened"))
    lines = lines.withColumn("_before", before).join(opened, block)
    lines = lines.withColumn("_inside", (F.col("_before") + F.col("_opened")) % 2 == 1)
    begins = F.when(~F.col("_inside"), F.col("_row"))
    carried = lines.groupBy(*block).agg(F.max(begins).alias("_last"))
    carried = carried.select(*block, F.last("_last", ignorenulls=True).over(blocks_before).alias("_carried"))

    continued = lines.withColumn("_begin", F.max(begins).over(in_block)).where("_inside").join(carried, block)
    parts = F.array_sort(F.collect_list(F.struct("_block_start", "_row", "_line")))
    continued = continued.groupBy("_path", F.coalesce("_begin", "_carried").alias("_row")).agg(
        F.array_join(F.transform(parts, lambda part: part["_line"]), "\n").alias("_rest")
    )
    records = lines.where("NOT _inside").join(continued, ["_path", "_row"], "left")
    record = F.regexp_replace(F.concat_ws("\n", "_line", "_rest"), "\r\\z", "")
    fields = records.withColumn("_record", record).where("_record != ''").withColumn("_fields", csv_fields(F.col("_record")))
    values = [F.get("_fields", F.lit(i)).alias(name) for i, name in enumerate(_POSITIONAL)]
    return fields.select(*values, "_path", "file_name", "_block_start", "_row")


def read_feed_text(
    spark: SparkSession,
    paths: Sequence[str] | str,
    null_tokens: Sequence[str] = FEED_NULL_TOKENS,
    split_files: bool = False,
) -> DataFrame:
    """Feed rows as text bound by header name: ``file_name`` and the six feed columns.

    ``paths`` is a folder (all feed files in it) or a list of files. Fields are
    unquoted with doubled quotes read as one; nothing is trimmed; the missing-
    value tokens become null, and so does a column that a file's header lacks.
    Quoted fields may hold line breaks. Each file is read by one task; with
    ``split_files`` several share a large one, at the cost of a shuffle.
    """
    rows = (_split_read if split_files else _positional_read)(spark, paths)
    first_rows = rows.where(F.col("_block_start") == 0)
    headers = first_rows.groupBy("_path").agg(
        F.min_by(F.struct(*_POSITIONAL), "_row").alias("_header"), F.min("_row").alias("_header_row")
    )
    data = rows.join(headers, "_path").where(F.col("_row") != F.col("_header_row"))
    header = F.array(*[F.col(f"_header.{p}") for p in _POSITIONAL])
    fields = F.array(*[F.col(p) for p in _POSITIONAL])
    by_name = []
    for name in FEED_COLUMNS:
        position = F.array_position(header, F.lit(name)).cast("int")
        value = F.when(position > 0, F.element_at(fields, F.greatest(position, F.lit(1))))
        by_name.append(feed_null(value, null_tokens).alias(name))
    return data.select("file_name", *by_name, "_row")


def typed_feed(text: DataFrame) -> DataFrame:
    """Feed text with ids as 64-bit integers (null when missing or not an integer), other text unchanged."""
    return text.select(
        "file_name",
        parse_feed_integer("id").alias("id"),
        parse_feed_integer("customer_id").alias("customer_id"),
        "address",
        "city",
        "province",
        "created_at",
        *([c for c in ("_row",) if c in text.columns]),
    )


def read_feed(
    spark: SparkSession,
    paths: Sequence[str] | str,
    null_tokens: Sequence[str] = FEED_NULL_TOKENS,
    split_files: bool = False,
) -> DataFrame:
    """Feed rows with typed ids: ``file_name, id, customer_id, address, city, province, created_at``."""
    return typed_feed(read_feed_text(spark, paths, null_tokens, split_files)).drop("_row")


def first_failed_rule(text: DataFrame) -> Column:
    """The first row rule a feed row breaks (see ``ROW_RULES``), or null for a loadable row.

    A non-integer id or customer id counts as missing, since it cannot be read
    as an integer.
    """
    limits = dict(FEED_TEXT_LIMITS)
    checks = [
        ("missing_id", parse_feed_integer("id").isNull()),
        ("missing_customer_id", parse_feed_integer("customer_id").isNull()),
        ("missing_address", F.col("address").isNull()),
        ("missing_city", F.col("city").isNull()),
        ("missing_province", F.col("province").isNull()),
        ("address_too_long", F.char_length("address") > limits["address"]),
        ("city_too_long", F.char_length("city") > limits["city"]),
        ("province_too_long", F.char_length("province") > limits["province"]),
        ("bad_created_at", parse_feed_timestamp("created_at").isNull()),
    ]
    expr = None
    for rule, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr


def rule_violations(text: DataFrame) -> DataFrame:
    """Per (file, column, rule): the rows breaking it. Rules: missing, too_long, bad_type."""
    limits = dict(FEED_TEXT_LIMITS)
    flags = []
    for column in FEED_COLUMNS:
        flags.append((column, "missing", F.col(column).isNull()))
    for column, limit in FEED_TEXT_LIMITS:
        flags.append((column, "too_long", F.char_length(column) > limits[column]))
    for column in ("id", "customer_id"):
        flags.append((column, "bad_type", F.col(column).isNotNull() & parse_feed_integer(column).isNull()))
    flags.append(("created_at", "bad_type", F.col("created_at").isNotNull() & parse_feed_timestamp("created_at").isNull()))
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.coalesce(cond, F.lit(False)).alias("hit"))
            for c, r, cond in flags
        ]
    )
    hits = text.select("file_name", F.inline(cells)).where("hit")
    return hits.groupBy("file_name", "column_name", "rule").agg(F.count(F.lit(1)).alias("n_rows"))


def loadable_rows(text: DataFrame) -> DataFrame:
    """Feed rows in the raw address table's shape, created_at parsed."""
    return text.select(
        "file_name",
        parse_feed_integer("id").alias("id"),
        parse_feed_integer("customer_id").alias("customer_id"),
        "address",
        "city",
        "province",
        parse_feed_timestamp("created_at").alias("created_at"),
    )


def file_outcomes(text: DataFrame) -> DataFrame:
    """Per file read: data rows, rows breaking a rule, and whether the whole file would load."""
    per_file = text.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(first_failed_rule(text)).alias("n_bad"),
    )
    return per_file.withColumn("loadable", (F.col("n_rows") > 0) & (F.col("n_bad") == 0))
