"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from activitymart.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings, write_folder

# Spark config overrides per dataset. The edge-case dataset exercises the large-table code paths.
SPARK_CONF_BY_DATASET = {"sample": {}, "awkward": LARGE_DATA_CONF, "empty": {}}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "activitymart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a non-UTC zone with DST to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Avoid session-scoped class lookups in each of the many small test jobs.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.system.home", str(scratch_dir))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths and hot key detection, even on small inputs."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=SPARK_CONF_BY_DATASET)
def folder(request, spark):
    """Yield each dataset's folder with its Spark config applied."""
    with settings(spark, SPARK_CONF_BY_DATASET[request.param]):
        yield request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def sql_comparisons(request, spark) -> dict[object, Future]:
    """Map each selected ``job`` to a future comparing it with its SQL in the module's ``JOBS``.

    Comparisons run four at a time, because a single job on small tables leaves most cores idle.
    """
    folder = request.getfixturevalue(f"{request.param}_folder")
    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
        and request.fixturename in test.fixturenames
        and test.callspec.params[request.fixturename] == request.param
    ]

    def compare_with_sql(job) -> None:
        assert_matches_sql(job(spark, folder), folder, request.module.JOBS[job])

    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {job: pool.submit(compare_with_sql, job) for job in selected_jobs}
