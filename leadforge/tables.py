"""Reading the named input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """Drop shipped-twice copies: rows equal in ``key`` are copies, keep one."""
    return df.dropDuplicates([key])
