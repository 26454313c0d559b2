"""The exit status that a scheduler sees."""

import sys

import pytest

from barlake import __main__ as command
from barlake import jobs


@pytest.mark.parametrize("verdict", [0, 1, 2])
def test_verification_exits_with_its_verdict(spark, small_dir, monkeypatch, verdict):
    checks = spark.createDataFrame(
        [("stage_check", "any", None), ("overall", "any", verdict)], "check string, status string, exit_code int")
    monkeypatch.setattr(command, "job_names", lambda: ["stage_verification"])
    monkeypatch.setattr(jobs, "stage_verification", lambda spark, folder: checks)
    monkeypatch.setattr(sys, "argv", ["barlake", "stage_verification", small_dir])
    assert command.main() == verdict


def test_other_jobs_exit_with_zero(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sys, "argv", ["barlake", "ticker_counts", small_dir])
    assert command.main() == 0
