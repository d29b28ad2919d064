"""Test built-in jobs on realistic, edge-case and empty data, against reference SQL if available."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from airtally.plans.catalog import all_jobs, has_sql
from tests.comparison import assert_same_rows, get_physical_plan, run_reference_sql

JOBS = all_jobs()
JOBS_DOC_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython"


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"realistic": small_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently and yield their futures, keyed by (job, dataset).

    Running them sequentially would leave most cores idle.
    """

    def run_job(job: str, dataset: str) -> pa.Table:
        result_df = JOBS[job](spark, folders[dataset])
        arrow_table = result_df.toArrow()
        assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result_df))
        return arrow_table

    selected_cases = dict.fromkeys(
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "results" in test.fixturenames
    )
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if has_sql(job)])
def test_job_matches_reference_sql(results, folders, job, tables):
    assert_same_rows(
        results[job, tables].result(), run_reference_sql(job, folders[tables])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if not has_sql(job)])
def test_empty_input_returns_no_rows(results, job, tables):
    assert results[job, tables].result().num_rows == 0


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", JOBS)
def test_documented_columns_match_output_schema(results, job, tables):
    [line] = [
        line
        for line in JOBS_DOC_PATH.read_text().splitlines()
        if line.startswith(f"| `{job}` |")
    ]
    assert line.split("|")[-2].strip() == ", ".join(
        results[job, tables].result().column_names
    )


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in JOBS.values())
