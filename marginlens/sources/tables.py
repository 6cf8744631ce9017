"""Readers for the ledger tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def ledger_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales lines: load metadata and 22 text columns."""
    return read_table(spark, base_dir, "ledger_raw")


def ledger_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines of the already-typed feed."""
    return read_table(spark, base_dir, "ledger_typed")


def ledger_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical lines of dropped CSV files: file name, line number, text."""
    return read_table(spark, base_dir, "ledger_csv")


def load_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivery batch of the raw ledger."""
    return read_table(spark, base_dir, "load_manifest")


def area_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference list of area codes and their territory, market and size."""
    return read_table(spark, base_dir, "area_codes")


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference list of products and their line, type and caffeine type."""
    return read_table(spark, base_dir, "product_catalog")


def describe_columns(df: DataFrame) -> DataFrame:
    """Column positions, names and simple type names; reads the schema only."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` unchanged rows of a table, as a smoke test."""
    return df.limit(n)
