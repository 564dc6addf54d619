"""Tests that the jobs match their SQL definitions and run from the command line."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rookledger.catalog import get_module_jobs
from rookledger.llm import jobs
from rookledger.llm.definitions import load_job_sql
from tests.support import assert_matches_sql

DEFINED = [
    "url_verdicts",
    "nearest_vectors",
    "repeated_passage_report",
    "exact_duplicates",
    "importance_sample",
    "benchmark_matches",
]


@pytest.mark.parametrize("name", DEFINED)
def test_job_matches_sql_definition(spark, sample_dir, name):
    assert_matches_sql(
        get_module_jobs(jobs)[name](spark, sample_dir), load_job_sql(name), sample_dir
    )


def test_cli_runs_job_when_package_is_not_on_worker_path(sample_dir, tmp_path):
    launch_script = (
        f"import runpy, sys; sys.path.insert(0, {str(Path(jobs.__file__).parents[2])!r});"
        "runpy.run_module('rookledger.llm', run_name='__main__')"
    )
    arguments = ["language_report", sample_dir, "--save", "result"]
    subprocess.run(
        [sys.executable, "-c", launch_script, *arguments],
        cwd=tmp_path,
        check=True,
        timeout=600,
    )
    assert set(pq.read_table(tmp_path / "result")["lang_pred"].to_pylist()) >= {
        "en",
        "de",
    }
