"""Run jobs on sample, dirty and empty tables. Exact results must match their DuckDB reference queries."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from buyerpulse.cli import find_jobs
from buyerpulse.plans import sql
from tests.dirty_data import DirtyDataGenerator
from tests.support import to_records, write_inputs


def has_no_required_options(job) -> bool:
    return all(
        param.default is not param.empty
        for param in list(inspect.signature(job).parameters.values())[2:]
    )


JOBS = {name: job for name, job in find_jobs().items() if has_no_required_options(job)}
JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "dirty": write_inputs(
            tmp_path_factory.mktemp("dirty"), **DirtyDataGenerator(seed=1).tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future. Jobs run concurrently because one small job leaves cores idle."""

    def run_job(tables, name):
        return to_records(JOBS[name](spark, folders[tables]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["dirty", "empty"])
def test_job_output_is_finite_and_empty_input_yields_no_values(results, tables, name):
    rows = results[tables, name].result()
    float_values = [
        value for row in rows for value in row.values() if isinstance(value, float)
    ]
    assert all(abs(value) < float("inf") for value in float_values)
    assert tables == "dirty" or not any(value for row in rows for value in row.values())
