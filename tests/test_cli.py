"""The command line lists the jobs and runs one into an output folder."""

import os

from ridemart.__main__ import available_jobs, main

from .conftest import feeds_dir


def test_every_job_is_listed_with_a_description():
    registry = available_jobs()
    assert "duration_by_weekday" in registry and "warehouse_refresh" in registry
    assert all((fn.__doc__ or "").strip() for fn in registry.values())


def test_runs_a_job_into_an_output_folder(spark, scratch):
    out = os.path.join(scratch, "spend_by_year")
    assert main(["spend_by_year", feeds_dir("sf0.001"), "--output", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["year", "yearly_amount"] and back.count() > 0
