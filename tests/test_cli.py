"""The command-line runner lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os
import uuid

from tagtide.__main__ import list_jobs, main


def test_lists_every_job():
    jobs = list_jobs()
    assert "daily_view_delta" in jobs and "cluster_question_titles" in jobs and len(jobs) >= 75


def test_runs_a_job_into_parquet(spark, scratch, sf0001):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["tag_view_totals", sf0001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["snapshot_date", "queried_tag", "total_views", "row_count"]
    assert written.count() > 0
