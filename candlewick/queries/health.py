"""Health reports based on streaming host heartbeats."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import health
from candlewick.plans.health import check_health
from candlewick.queries.common import format_report, create_scratch_warehouse
from candlewick.sources.dataset import read_table


def heartbeat_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each heartbeat reading as unreadable, stale, stalled or ok."""
    statuses = health.with_heartbeat_status(read_table(spark, data_dir, "heartbeats"))
    counter_cols = ("counter", "previous_counter", "counter_delta")
    return format_report(
        statuses, *health.SERVICE_KEY, "checked_at", "status", "age_s", *counter_cols
    )


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's health per check, based on both of its services. Degraded checks are recorded as alerts."""
    return format_report(
        check_health(create_scratch_warehouse(spark, data_dir, "heartbeats"))
    )


def health_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed heartbeat readings into incidents and report the time to recovery."""
    return format_report(
        health.find_health_incidents(heartbeat_status(spark, data_dir))
    )
