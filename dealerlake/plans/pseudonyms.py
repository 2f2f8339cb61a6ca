"""Copies of the raw tables for analysts: no personal data, but still joinable.

Customer ids and vehicle numbers become keyed hashes (HMAC-SHA256), which
nobody can compute without the secret. The hash runs in a Python function,
because a secret inside a Spark expression would show in plans and event logs.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import parse_dob
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse


def keyed_hashes(secret: bytes, kind: str):
    """A function that gives each text its token; null stays null. It sets the key up once for a series, not for each text."""

    def tokens(values: pd.Series) -> pd.Series:
        keyed = hmac.new(secret, f"{kind}:".encode(), "sha256")

        def token(value: str) -> str:
            code = keyed.copy()
            code.update(value.encode())
            return code.hexdigest()

        return values.map(token, na_action="ignore")

    return tokens


def tokenizer(secret: bytes, kind: str):
    """A column function that gives each value its token; null stays null. Equal values of another ``kind`` differ."""
    token = F.pandas_udf(keyed_hashes(secret, kind), "string")
    return lambda col: token(F.col(col).cast("string"))


def pseudonymised_copies(raw: RawTables, secret: bytes) -> dict[str, DataFrame]:
    """The copy of each raw table, by the table's name: every row, without names, birth dates and streets."""
    customer, vehicle = tokenizer(secret, "customer"), tokenizer(secret, "vehicle")
    people = raw.customers.withColumns({"id": customer("id"), "birth_year": F.year(parse_dob("dob"))})
    traded = {"customer_id": customer("customer_id"), "vin": vehicle("vin")}
    return {
        "customers_raw": people.drop("name", "dob"),
        "sales_raw": raw.sales.withColumns(traded),
        "after_sales_raw": raw.after_sales.withColumns(traded),
        "customer_addresses_raw": raw.addresses.withColumn("customer_id", customer("customer_id")).drop("address"),
    }


def write_pseudonymised_copies(raw: RawTables, warehouse: Warehouse, secret: bytes) -> DataFrame:
    """Write the copies under the raw tables' names; returns rows and distinct customers of each."""
    counts = None
    for table, rows in pseudonymised_copies(raw, secret).items():
        # The rows are counted below, along with the customers. Zstandard halves the hexadecimal tokens, which Snappy can't shorten.
        warehouse.materialize(rows, table, counted=False, compression="zstd")
        customer = "id" if table == "customers_raw" else "customer_id"
        # A token's bytes take half the room of its hexadecimal text in the shuffle that finds the distinct ones.
        distinct = F.count_distinct(F.unhex(customer))
        count = warehouse.table(table).agg(F.count("*").alias("n_rows"), distinct.alias("n_customers"))
        count = count.select(F.lit(table).alias("table_name"), "n_rows", "n_customers")
        counts = count if counts is None else counts.unionByName(count)
    return counts


def pseudonymised_warehouse_copy_job(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None, secret: bytes | None = None
) -> DataFrame:
    """Copy the raw tables of ``folder``. Without a ``secret`` a new one is drawn, and tokens match in this copy only."""
    warehouse = warehouse or Warehouse.fresh(spark, "pseudonymised")
    return write_pseudonymised_copies(RawTables(spark, folder), warehouse, secret or secrets.token_bytes(32))
