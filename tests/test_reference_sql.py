"""Every job whose result SQL can state is compared with that SQL run by DuckDB, on a\nregular sample and on one full of NULLs, repeated rows and repeated keys."""

import pytest

from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck
from tidemark.plans import expected_sql, jobs
from tidemark.streaming import jobs as stream_jobs

BATCH_JOBS = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and hasattr(expected_sql, name.upper() + "_SQL")
)
STREAM_JOBS = ["event_stream_ingest", "streaming_daily_event_counts", "incremental_fct_events"]


SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request):
    return data_dir(request.param), duck(data_dir(request.param))


def test_every_report_has_reference_sql():
    assert len(BATCH_JOBS) >= 60


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql(spark, sample, name):
    folder, con = sample
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, getattr(expected_sql, name.upper() + "_SQL"), con)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job_matches_sql(spark, sample, name):
    folder, con = sample
    got = getattr(stream_jobs, name)(spark, folder)
    assert_same_rows(got, getattr(expected_sql, name.upper() + "_SQL"), con)
