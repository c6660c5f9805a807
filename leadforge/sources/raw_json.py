"""Raw record snapshots as UTF-8 JSON.

Readers take JSON arrays of objects (one array per file, the crawler's format) or JSON
Lines, always with the declared raw schema. Writers emit JSON Lines, which split across
tasks; non-ASCII text is written as is, and null fields are written as null. Each write
is a new version of the snapshot (see ``versions``); readers see the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadforge.schemas import RAW_SCHEMA
from leadforge.sources.versions import latest_path, new_version_path


class EmptyInputError(ValueError):
    """The raw input holds no records."""


def read_raw_json(spark: SparkSession, path: str, arrays: bool = True) -> DataFrame:
    """Read raw records; a missing path, an empty file or zero records is an error."""
    reader = spark.read.schema(RAW_SCHEMA).option("mode", "FAILFAST").option("encoding", "UTF-8")
    df = reader.option("multiLine", arrays).json(latest_path(spark, path)).select(*RAW_SCHEMA.fieldNames())
    if df.isEmpty():
        raise EmptyInputError(f"no raw records in {path}")
    return df


def write_raw_json(df: DataFrame, path: str) -> str:
    """Write a new snapshot version at ``path``, one JSON object per line; returns its folder."""
    target = new_version_path(path)
    (
        df.select(*[c.name for c in RAW_SCHEMA.fields if c.name in df.columns])
        .write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .json(target)
    )
    return target
