"""The command-line runner runs a named job and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from carestar.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_every_job_is_listed():
    names = set(available_jobs())
    assert {"readmission_by_rating", "warehouse_build", "incremental_feed_load"} <= names
    assert "quality_star" not in names


def test_runs_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="carestar-cli-"), "by_rating")
    main(["readmission_by_rating", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns[0] == "overall_rating"
    assert spark.read.parquet(out).count() > 0
