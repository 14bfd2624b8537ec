"""Whole-run behaviour and learned models on the test tables."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from kvartal import jobs
from kvartal.plans.refresh import RefreshRun

RUN_TS = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_resume_matches_uninterrupted_run(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    full = RefreshRun(spark, folder, RUN_TS, run_id="full")
    expected = full.run()
    part = RefreshRun(spark, folder, RUN_TS, run_id="stopped")
    assert part.run(stop_after="reconciled") is None
    resumed = RefreshRun(spark, folder, RUN_TS, run_id="stopped").run()
    cols = expected.columns
    assert expected.count() == resumed.count()
    assert expected.select(*cols).exceptAll(resumed.select(*cols)).count() == 0
    assert resumed.groupBy("source", "source_id").count().where("count > 1").count() == 0
    again = RefreshRun(spark, folder, RUN_TS, run_id="stopped")
    again.run()
    assert again.snapshot().exceptAll(resumed).count() == 0


def test_models_on_held_out_rows(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    ls = spark.read.parquet(f"{folder}/listings.parquet")
    pred = jobs.price_model(spark, folder).join(
        ls.select("id", F.col("price_uzs_normalized").cast("double").alias("y")), "id")
    err = pred.select(F.median(F.abs(F.col("predicted_price_uzs") - F.col("y")) / F.col("y"))).first()[0]
    assert err <= 0.35
    typed = jobs.property_type_classifier(spark, folder).join(ls.select("id", "property_type"), "id")
    held = typed.where(F.col("property_type").isNotNull())
    acc = held.select(F.avg((F.col("predicted_type") == F.col("property_type")).cast("double"))).first()[0]
    assert acc >= 0.9
