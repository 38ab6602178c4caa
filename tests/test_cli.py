"""The command-line runner finds jobs by name."""

from __future__ import annotations

from tagpulse.__main__ import find_job, job_names
from tagpulse.plans import hashtag_jobs


def test_jobs_are_found_by_name():
    assert find_job("hashtag_counter_run") is hashtag_jobs.hashtag_counter_run
    assert find_job("no_such_job") is None
    names = job_names()
    assert "team_ranking_run" in names and "cumulative_snapshots" in names
    assert "build_session" not in names
