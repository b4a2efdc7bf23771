import pytest

from starmart.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark):
    """Use few shuffle partitions and small Arrow batches, so that small tables still span several of each."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with session_settings(spark, settings):
        yield
