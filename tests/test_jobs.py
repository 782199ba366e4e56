"""Test every job against its reference SQL query or brute-force check in four scenarios."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from footfall.catalog import all_jobs
from footfall.plans.cleaning import BotThresholds
from tests.comparison import assert_matches_sql
from tests.expectations import CHECKS
from tests.made_up import generate_edge_case_tables, write_tables

JOBS = all_jobs()

# Fixture names for each scenario's Spark session and data directory.
SETTINGS = {
    "awkward": ("spark", "awkward_dir"),
    "strained": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
    "sample": ("spark", "sample_dir"),
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request: pytest.FixtureRequest) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield the data directory and a future for each selected job. Jobs run concurrently to save time."""
    spark, data_dir = map(request.getfixturevalue, SETTINGS[request.param])
    cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    job_names = [case["name"] for case in cases if case["runs"] == request.param]
    pool = ThreadPoolExecutor(6)
    yield data_dir, {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference(
    runs: tuple[str, dict[str, Future]], empty_dir: str, name: str
) -> None:
    data_dir, futures = runs
    result = futures[name].result()
    assert (
        result.num_rows or data_dir == empty_dir
    ), "The tables give this job nothing to find"
    if name in CHECKS:
        CHECKS[name](result, data_dir)
    else:
        assert_matches_sql(
            result,
            data_dir,
            getattr(inspect.getmodule(JOBS[name]), f"{name.upper()}_SQL"),
        )


class RaisingLimits(BotThresholds):
    def reached(self):
        raise InterruptedError


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if "limits" in inspect.signature(JOBS[name]).parameters],
)
def test_job_uses_custom_bot_thresholds(
    spark: SparkSession, empty_dir: str, name: str
) -> None:
    with pytest.raises(InterruptedError):
        JOBS[name](spark, empty_dir, limits=RaisingLimits())
