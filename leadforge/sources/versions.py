"""Versioned outputs: every write goes to a new ``v=<version>`` folder under the target
path and readers take the newest one. A newer snapshot replaces an older one for every
reader, and nothing is ever deleted.

A table that grows by loads has one such set of versions per load, under
``<column>=<load>``. A load that is written again after a failure replaces its earlier
rows, and a write that has not finished is not seen.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARK = "_SUCCESS"  # the file that ends a finished write


def new_version_path(path: str) -> str:
    """A fresh version folder under ``path``; versions sort by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def _names(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in the folder ``path``; nothing if there is no such folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def latest_path(spark: SparkSession, path: str) -> str:
    """The newest version folder under ``path``, or ``path`` itself when it has none."""
    versions = [n for n in _names(spark, path) if n.startswith("v=")]
    return f"{path.rstrip('/')}/{max(versions)}" if versions else path


def write_load(df: DataFrame, path: str, column: str, load: str) -> None:
    """Write ``df`` as the rows of ``load``, in place of those of an earlier write of it."""
    name = "".join(c if c.isalnum() or c in "-_" or ord(c) > 127 else f"%{ord(c):02X}" for c in load)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(new_version_path(f"{path.rstrip('/')}/{column}={name}"))


def read_loads(spark: SparkSession, path: str, column: str, schema: StructType) -> DataFrame:
    """The newest finished write of every load under ``path``; ``schema`` includes ``column``."""
    found = []
    for load in _names(spark, path):
        if load.startswith(f"{column}="):
            folder = f"{path.rstrip('/')}/{load}"
            versions = sorted((n for n in _names(spark, folder) if n.startswith("v=")), reverse=True)
            found += [f"{folder}/{v}" for v in versions if _MARK in _names(spark, f"{folder}/{v}")][:1]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found).select(*schema.fieldNames())
