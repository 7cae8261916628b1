import pytest
from hypothesis import settings

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def small_partitions(spark):
    """Use several partitions and tiny Arrow batches so that groups and windows cross their boundaries."""
    overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
