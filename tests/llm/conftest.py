"""Fixtures that make small inputs exercise the same code paths as a large corpus."""

import pytest

from skygauge.session import session_settings


@pytest.fixture
def small_batches(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        yield
