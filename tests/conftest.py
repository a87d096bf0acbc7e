"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starcast.session import build_session, session_settings
from tests.messy_data import generate_messy_tables
from tests.support import LARGE_SCALE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, so startup overhead dominates the runtime.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def as_if_huge(spark):
    """Force small data through the code paths for skewed keys and tables too big to broadcast."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def for_every_job(spark, request):
    """Call ``run(session, job)`` for the ``job`` of each selected test that uses ``fixture``.

    Tiny Spark jobs spend most of their time waiting, so they run concurrently, each in its own
    session. Results are returned as futures, so a failure is raised in the failing job's test.
    """
    with ThreadPoolExecutor(5) as pool:

        def submit_jobs(fixture: str, run, settings=None) -> dict:
            def run_in_new_session(job):
                session = spark.newSession()
                with session_settings(session, settings or {}):
                    return run(session, job)

            tests = (
                item for item in request.session.items if fixture in item.fixturenames
            )
            jobs = (test.callspec.params["job"] for test in tests)
            return {job: pool.submit(run_in_new_session, job) for job in jobs}

        yield submit_jobs
