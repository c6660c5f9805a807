"""Watch over crawls: sources whose pages were fetched but whose records did not arrive.

The fetch log and the raw feed are two streams, joined by crawl and source in a state of our
own. It holds a crawl's pages and landings only as long as either may still come: both
streams must have passed the end of the crawl's delivery time. A crawl's records are spread
over several states, so that one huge crawl doesn't end up in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leadforge.functions.times import ntz_literal
from leadforge.streaming.common import file_pattern, file_stream, read_epochs, run_until_done, write_epoch
from leadforge.streaming.ingest import RAW_RECORDS_SCHEMA
from leadforge.streaming.monitors import FETCHED_PAGES_SCHEMA

REFRESH_HOURS = 24
_SHARES = 8
_EPOCH = dt.datetime(1970, 1, 1)
_KEYS = ["run_id", "source", "share"]
# Page ids, the time of the last page, and ids and times of the records, in microseconds.
_STATE = "pages array<bigint>, last_fetched bigint, records array<bigint>, landed array<bigint>"
_ROW = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("source", T.StringType()), T.StructField("share", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in ("pages", "last_fetched", "records")]
)


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), F.col(time))


def _events(spark: SparkSession, pages_path: str, raw_path: str, lateness: str) -> DataFrame:
    """Fetched pages and landed records as one stream whose watermark is that of the slower one."""
    pages = file_stream(spark, file_pattern(pages_path), FETCHED_PAGES_SCHEMA).filter("status = 200")
    # Every share needs the pages, of which a crawl has few.
    pages = pages.select("run_id", "source", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))).alias("share"), F.lit(True).alias("is_page"),
                         F.col("page_id").alias("id"), _micros("fetched_at").alias("micros"), F.col("fetched_at").cast("timestamp").alias("at"))
    records = file_stream(spark, file_pattern(raw_path), RAW_RECORDS_SCHEMA).filter("source is not null")
    records = records.select(F.col("batch_id").alias("run_id"), "source", F.pmod("ingest_seq", F.lit(_SHARES)).cast("int").alias("share"), F.lit(False).alias("is_page"),
                             F.col("ingest_seq").alias("id"), _micros("landed_at").alias("micros"), F.col("landed_at").cast("timestamp").alias("at"))
    return pages.withWatermark("at", lateness).unionByName(records.withWatermark("at", lateness))


def _follow(hours: int):
    wait = hours * 3_600_000_000

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()  # its last row stands
            return
        pages, last, records, landed = state.get if state.exists else ([], None, [], [])
        rows = pd.concat(list(frames))
        new = rows[rows.is_page]
        pages = np.union1d(np.array(pages, np.int64), new.id)
        last = max([t for t in (last, new.micros.max() if len(new) else None) if t is not None], default=None)
        records, first = np.unique(np.concatenate([np.array(records, np.int64), rows.id[~rows.is_page]]), return_index=True)
        landed = np.concatenate([np.array(landed, np.int64), rows.micros[~rows.is_page]])[first]
        state.update((pages.tolist(), None if last is None else int(last), records.tolist(), landed.tolist()))
        latest = last if last is not None else landed.max()
        state.setTimeoutTimestamp(max(int(latest + wait) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if last is not None:
            yield pd.DataFrame([(*key, len(pages), int(last), int((landed <= last + wait).sum()))], columns=_ROW.fieldNames())

    return follow


def crawl_delivery_watch(
    spark: SparkSession, pages_path: str, raw_path: str, root: str, hours: int = REFRESH_HOURS, lateness: str = "30 days"
) -> DataFrame:
    """Take in all that has landed; returns each crawl and source with fetched pages, the
    number of its records that landed within ``hours`` of the last page, and whether it is
    ``missing``, having none.

    Rows that come again count once. Rows that come more than ``lateness`` after later ones of
    the slower stream are not seen; until then a crawl's state is kept, so the split into
    micro-batches and the order of the streams don't matter. A crawl's pages must be fetched
    less than ``hours`` apart.
    """
    followed = _events(spark, pages_path, raw_path, lateness).groupBy(*_KEYS).applyInPandasWithState(
        _follow(hours), _ROW, _STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    writer = followed.writeStream.outputMode("update").foreachBatch(lambda rows, epoch: write_epoch(rows, f"{root}/crawls", epoch))
    run_until_done(writer, f"{root}/checkpoint")

    newest = Window.partitionBy(*_KEYS).orderBy(F.desc("epoch"))
    current = read_epochs(spark, f"{root}/crawls", _ROW).withColumn("place", F.row_number().over(newest)).filter("place = 1")
    crawls = current.groupBy("run_id", "source").agg(F.max("pages").alias("pages"), F.max("last_fetched").alias("last"), F.sum("records").alias("records"))
    last = F.timestamp_add("MICROSECOND", F.col("last"), ntz_literal(_EPOCH))
    return crawls.select("run_id", "source", "pages", last.alias("last_fetched_at"), "records", (F.col("records") == 0).alias("missing"))


# Expected-result SQL (DuckDB) over the whole tables.
CRAWL_DELIVERY_SQL = """
WITH p AS (SELECT run_id, source, count(DISTINCT page_id) AS pages, max(fetched_at) AS last_fetched_at
           FROM fetched_pages WHERE status = 200 GROUP BY ALL),
r AS (SELECT DISTINCT ingest_seq, batch_id, source, landed_at FROM raw_records)
SELECT p.run_id, p.source, p.pages, p.last_fetched_at, count(r.ingest_seq)::BIGINT AS records, count(r.ingest_seq) = 0 AS missing
FROM p LEFT JOIN r ON r.batch_id = p.run_id AND r.source = p.source AND r.landed_at <= p.last_fetched_at + INTERVAL 24 HOURS GROUP BY ALL"""
