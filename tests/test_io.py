"""Round trips through the raw JSON and lead CSV formats, and the export text."""

import json
import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType
from leadforge.sources import  raw_json, versions


def test_raw_json_keeps_text(spark, scratch):
    # made-up records with non-ASCII text and nulls
    rows = [(1, "Ärzte ₹ दिल्ली", None, "", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "ingest_seq long, startup_name string, funding_amount string, funding_round string, "
                               "sector string, investor_names string, city string, date_published string, article_url string, source string")
    raw_json.write_raw_json(df, f"{scratch}/raw")
    raw_json.write_raw_json(df, f"{scratch}/raw")
    written = [os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/raw") for f in fs if f.endswith(".json")]
    text = "".join(open(f, encoding="utf-8").read() for f in written)
    assert "दिल्ली" in text and "₹" in text and "\\u" not in text
    assert json.loads(text.strip().splitlines()[0])["funding_amount"] is None
    back = raw_json.read_raw_json(spark, f"{scratch}/raw", arrays=False).collect()
    assert len(back) == 1 and back[0]["startup_name"] == "Ärzte ₹ दिल्ली" and back[0]["funding_round"] == ""


def test_raw_json_errors(spark, scratch):
    with pytest.raises(Exception):
        raw_json.read_raw_json(spark, f"{scratch}/missing")
    os.makedirs(f"{scratch}/empty")
    open(f"{scratch}/empty/a.json", "w").close()
    with pytest.raises(raw_json.EmptyInputError):
        raw_json.read_raw_json(spark, f"{scratch}/empty")
    os.makedirs(f"{scratch}/zero")
    with open(f"{scratch}/zero/a.json", "w") as fh:
        fh.write("[]")
    with pytest.raises(raw_json.EmptyInputError):
        raw_json.read_raw_json(spark, f"{scratch}/zero")
    os.makedirs(f"{scratch}/arrays")
    with open(f"{scratch}/arrays/a.json", "w", encoding="utf-8") as fh:
        json.dump([{"ingest_seq": 5, "startup_name": "X", "city": None}, {"ingest_seq": 6, "startup_name": "₹Y"}], fh, ensure_ascii=False)
    got = raw_json.read_raw_json(spark, f"{scratch}/arrays").orderBy("ingest_seq").collect()
    assert [(r["ingest_seq"], r["startup_name"]) for r in got] == [(5, "X"), (6, "₹Y")]


def test_newest_finished_write_of_a_load_counts(spark, scratch):
    path, schema = f"{scratch}/loads", StructType([StructField("n", LongType()), StructField("load", StringType())])
    assert versions.read_loads(spark, path, "load", schema).isEmpty()
    for load, rows in [("a/b", 2), ("c", 3), ("a/b", 5), ("d", 4), ("d", 0)]:
        versions.write_load(spark.range(rows).toDF("n"), path, "load", load)
    unfinished = spark.range(9).toDF("n").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(versions.new_version_path(f"{path}/load=c"))
    counts = versions.read_loads(spark, path, "load", schema).groupBy("load").count().collect()
    assert sorted(map(tuple, counts)) == [("a/b", 5), ("c", 3)]
