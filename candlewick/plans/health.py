"""Scheduled health checks: read and evaluate service heartbeats, and record alerts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.times import (
    EPOCH,
    floor_minutes,
    timestamp_literal,
    add_minutes,
    seconds_between,
    utc_date,
)
from candlewick.operators.health import (
    POLICIES,
    SERVICE_KEY,
    build_health_report,
    with_heartbeat_status,
)
from candlewick.sources.scratch import materialize
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.counters import FRAMES_PER_HEARTBEAT, SLOT_MINUTES
from candlewick.streaming.heartbeat import read_last_heartbeat


def record_heartbeat_readings(
    warehouse: Warehouse, now: datetime, host_id: int
) -> None:
    """Append the latest heartbeats of this warehouse's receiver and aggregator. A missing one counts as unreadable."""
    map_args = [
        F.lit(arg).cast("string")
        for service in POLICIES
        for arg in (service, read_last_heartbeat(warehouse, service))
    ]
    readings_df = warehouse.spark.range(1).select(
        F.explode(F.create_map(*map_args)).alias("service", "body")
    )
    heartbeats_df = readings_df.withColumns(
        {"host_id": F.lit(host_id), "checked_at": timestamp_literal(now)}
    )
    warehouse.heartbeats.append(heartbeats_df, keep_together=["host_id"])


def simulate_heartbeat_readings(warehouse: Warehouse, host_id: int) -> DataFrame:
    """Simulate five-minute heartbeat readings for both jobs, using arrival time as the clock, as in a replay.

    Checks cover every hour that has a record. Each reading is derived from the job's stored counters and includes
    cumulative `records_read` and `produced` counts. The aggregator emits a heartbeat at every check, even when idle.
    """
    receiver_df = warehouse.receiver_counters.read().select(
        "slot_start", "beat_at", "received", "published"
    )
    aggregator_df = warehouse.stream_counters.read().selectExpr(
        "slot_start", "received AS consumed", "windows_written"
    )
    hours_df = receiver_df.select(
        floor_minutes("slot_start", 60).alias("hour")
    ).distinct()
    offsets_df = hours_df.withColumn(
        "step", F.explode(F.lit(list(range(0, 60, SLOT_MINUTES))))
    )
    slots_df = offsets_df.select(add_minutes("hour", F.col("step")).alias("slot_start"))
    for counters_df in (receiver_df, aggregator_df):
        slots_df = slots_df.unionByName(counters_df, allowMissingColumns=True)

    # The unpartitioned window runs after the aggregation, so it only processes one row per slot.
    running_max_cols = [
        F.max(F.max(name)).over(Window.orderBy("slot_start")).alias(name)
        for name in slots_df.columns[1:]
    ]
    checks_df = slots_df.groupBy("slot_start").agg(*running_max_cols).fillna(0)
    readings_df = checks_df.withColumn(
        "checked_at", add_minutes("slot_start", SLOT_MINUTES)
    ).selectExpr(
        f"{host_id}L AS host_id",
        "checked_at",
        f"""stack(2, 'receiver', received, published, beat_at, published - published % {FRAMES_PER_HEARTBEAT},
                     'aggregator', consumed, windows_written, checked_at, windows_written)
            AS (service, records_read, produced, beat_at, counter)""",
    )
    body = F.concat(
        seconds_between(timestamp_literal(EPOCH), "beat_at"), F.lit(" "), "counter"
    )
    return readings_df.withColumn("body", body).drop("beat_at", "counter")


def check_health(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Evaluate each host at every check from `since` on, record alerts for degraded ones and return the full report."""
    heartbeats_df = warehouse.heartbeats.read()
    check_date = utc_date("checked_at")
    if since is None:
        statuses_df = with_heartbeat_status(heartbeats_df)
    else:
        # Each service's latest reading before `since`, however old, is the counter baseline for its first check.
        latest_aggs = [
            F.max("checked_at").alias("checked_at"),
            F.max_by("body", "checked_at").alias("body"),
        ]
        baseline_df = (
            heartbeats_df.filter(check_date < since)
            .groupBy(*SERVICE_KEY)
            .agg(*latest_aggs)
        )
        statuses_df = with_heartbeat_status(
            heartbeats_df.filter(check_date >= since).unionByName(baseline_df)
        ).filter(check_date >= since)
    report_df = materialize(build_health_report(statuses_df))
    warehouse.health_alerts.replace_partitions(
        report_df.filter("NOT is_healthy").withColumn("dt", utc_date("checked_at"))
    )
    return report_df
