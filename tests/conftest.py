"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import partial

import pytest

from skygauge.session import build_session, session_settings
from tests.building import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow each task to fail once so that tests can exercise retries.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A data directory of realistic size and content."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small data directory of edge cases: nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def plan(capsys):
    """Return a helper that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df) -> str:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def stage_total(spark):
    """Return a helper that runs an action and sums a metric over the stages of its Spark jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()

    def sum_stage_metric(metric, action) -> int:
        first_job_id = jvm_context.dagScheduler().numTotalJobs()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
        )
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            getattr(status_store.lastStageAttempt(stage_id), metric)()
            for stage_id in stage_ids
        )

    return sum_stage_metric


@pytest.fixture
def shuffled_rows(stage_total):
    """Return a helper that runs an action and counts the rows its Spark jobs shuffled."""
    return partial(stage_total, "shuffleWriteRecords")


@pytest.fixture
def scanned_rows(stage_total):
    """Return a helper that runs an action and counts the rows its Spark jobs read."""
    return partial(stage_total, "inputRecords")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
