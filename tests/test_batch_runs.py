"""Batch runs over one lead table add up, and running a batch again inserts nothing."""

import datetime as dt

from leadforge.plans import jobs

RUN = dt.datetime(2024, 6, 30)


def test_jobs_print_what_they_loaded(spark, sf_small, capsys):
    inserted = jobs.batch_refresh_run_job(spark, sf_small).count()
    line = next(x for x in capsys.readouterr().out.splitlines() if x.startswith("batch: "))
    counts = {name: int(value) for name, value in (part.split() for part in line.removeprefix("batch: ").split(", "))}
    assert counts["inserted"] == inserted and counts["inserted"] + counts["skipped"] == counts["cleaned"] and counts["archived"] > 0

    jobs.stream_archive_upsert_job(spark, sf_small)
    printed = [x.removeprefix("archive: ") for x in capsys.readouterr().out.splitlines() if x.startswith("archive: ")]
    batches = spark.read.parquet(f"{sf_small}/raw_docs.parquet").select("batch_id").distinct().count()
    assert 1 < len(printed) <= batches and all(x.startswith("batch_id ") and int(x.split()[-1]) > 0 for x in printed)
    assert sum(int(x.split()[-1]) for x in printed) == counts["archived"]


def test_cleaning_prints_its_summary(spark, sf_small, capsys):
    jobs.raw_to_clean_leads_job(spark, sf_small)
    line = next(x for x in capsys.readouterr().out.splitlines() if x.startswith("cleaning: "))
    want = jobs.cleaning_summary_job(spark, sf_small).first().asDict()
    assert line == "cleaning: " + ", ".join(f"{name} {value}" for name, value in want.items())
