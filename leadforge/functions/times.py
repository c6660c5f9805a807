"""Zone-free timestamp literals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly the wall-clock value given, whatever the
    session or process time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
