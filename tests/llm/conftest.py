"""Fixtures that force small test data through the large-scale code paths."""

import pytest

from starcast.session import session_settings


@pytest.fixture
def small_batches(spark):
    """Shrink Arrow batches and disable coalescing so that groups span batches and partitions."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
