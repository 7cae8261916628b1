"""Health checks for the streaming services, based on their heartbeats.

A heartbeat is the string "<epoch seconds> <counter>". A recent timestamp indicates liveness, and an
increasing counter indicates progress. A process can be alive without making progress.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import (
    AMOUNT_TYPE,
    PLAIN_DECIMAL_PATTERN,
    INTEGER_PATTERN,
    subtract_amounts,
)
from candlewick.functions.times import (
    EPOCH,
    timestamp_literal,
    seconds_between,
    since_epoch,
)
from candlewick.operators.sequences import find_consecutive_runs, with_previous
from candlewick.sources.scratch import materialize


@dataclass(frozen=True)
class HealthPolicy:
    """A service's maximum heartbeat age, and whether its counter must increase between checks."""

    max_age_s: float
    must_progress: bool = False


# The receiver only needs a recent heartbeat: requiring progress would report a quiet market as an outage.
POLICIES = {
    "receiver": HealthPolicy(120),
    "aggregator": HealthPolicy(180, must_progress=True),
}
DEFAULT_POLICY = HealthPolicy(120)

SERVICE_KEY = ["host_id", "service"]

_HEARTBEAT_PATTERN = rf"\A\s*({PLAIN_DECIMAL_PATTERN})\s+({INTEGER_PATTERN})\s*\z"


def _check_window_args() -> dict:
    return {
        "keys": SERVICE_KEY,
        "order": "checked_at",
        "block": since_epoch("HOUR", "checked_at"),
    }


def _policy_setting(setting: str, policies: Mapping[str, HealthPolicy]) -> Column:
    overrides = [
        F.when(F.col("service") == name, getattr(policy, setting))
        for name, policy in policies.items()
    ]
    return F.coalesce(*overrides, F.lit(getattr(DEFAULT_POLICY, setting)))


def with_heartbeat_status(
    heartbeats: DataFrame, policies: Mapping[str, HealthPolicy] = POLICIES
) -> DataFrame:
    """Add a `status` to each heartbeat: 'unreadable', 'stale', 'stalled' or 'ok', whichever applies first."""
    written_at_s, counter = (
        F.nullif(F.regexp_extract("body", _HEARTBEAT_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    checked_at_s = seconds_between(timestamp_literal(EPOCH), "checked_at")
    age = F.when(
        F.isnotnull("counter"),
        subtract_amounts(checked_at_s, written_at_s.try_cast(AMOUNT_TYPE)),
    )
    parsed = (
        heartbeats.withColumn("counter", counter.try_cast("bigint"))
        .withColumn("age_s", age)
        .drop("body")
    )
    status = (
        F.when(F.isnull("counter"), "unreadable")
        .when(F.col("age_s") > _policy_setting("max_age_s", policies), "stale")
        .when(
            _policy_setting("must_progress", policies)
            & F.expr("counter <= previous_counter"),
            "stalled",
        )
        .otherwise("ok")
    )
    return with_previous(parsed, ["counter"], **_check_window_args()).withColumns(
        {
            "status": status,
            "counter_delta": F.try_subtract("counter", "previous_counter"),
        }
    )


def alert(policies: Mapping[str, HealthPolicy] = POLICIES) -> Column:
    """Build the alert message for a failed check, or null if its status is 'ok'."""
    age = F.ceil("age_s").cast("string")
    limit = F.ceil(_policy_setting("max_age_s", policies))
    details = (
        F.when(
            F.col("status") == "stale",
            F.format_string(" (%s s old, limit %s s)", age, limit),
        )
        .when(
            F.col("status") == "stalled",
            F.format_string(" (counter stuck at %s)", "counter"),
        )
        .when(F.col("status") != "ok", "")
    )
    return F.concat("service", F.lit(" is "), "status", details)


def build_health_report(
    statuses: DataFrame, policies: Mapping[str, HealthPolicy] = POLICIES
) -> DataFrame:
    """Build a health report with one row per host and check.

    A host is healthy only if every service with a policy is 'ok'. A missing service counts as 'unreadable'.
    """

    def service_value(service: str, value: Column) -> Column:
        return F.max(F.when(F.col("service") == service, value))

    status = {
        service: F.coalesce(
            service_value(service, F.col("status")), F.lit("unreadable")
        )
        for service in policies
    }
    failed_services = [F.when(status[service] != "ok", service) for service in policies]
    alerts = [
        F.when(status[service] == "unreadable", f"{service} is unreadable").otherwise(
            service_value(service, alert(policies))
        )
        for service in policies
    ]
    is_healthy = F.coalesce(*failed_services).isNull()
    return statuses.groupBy("host_id", "checked_at").agg(
        *[status[service].alias(f"{service}_status") for service in policies],
        is_healthy.alias("is_healthy"),
        F.concat_ws(",", *failed_services).alias("failed_services"),
        F.when(is_healthy, "healthy")
        .otherwise(F.concat(F.lit("degraded: "), F.concat_ws("; ", *alerts)))
        .alias("summary"),
    )


def get_latest_checks(report: DataFrame) -> DataFrame:
    """Return the latest health report row for each host."""
    return (
        report.groupBy("host_id")
        .agg(F.max_by(F.struct("*"), "checked_at").alias("latest"))
        .select("latest.*")
    )


def find_health_incidents(statuses: DataFrame) -> DataFrame:
    """Group each service's consecutive failed checks into incidents, with the downtime if it has recovered."""
    checks = materialize(statuses.select(*SERVICE_KEY, "checked_at", "status"))
    failed_checks = find_consecutive_runs(
        checks, F.col("status") != "ok", **_check_window_args()
    )
    incidents = failed_checks.groupBy(*SERVICE_KEY, "ended_at").agg(
        F.min("checked_at").alias("started_at"),
        F.min_by("status", "checked_at").alias("first_status"),
        F.count("*").alias("failed_checks"),
    )
    downtime = seconds_between("started_at", "ended_at").cast("double")
    return incidents.withColumns(
        {"recovered_at": F.col("ended_at"), "downtime_s": downtime}
    ).drop("ended_at")


def status_changes(statuses: DataFrame) -> DataFrame:
    """Return the checks whose status differs from the previous check. Each service is assumed to start as 'ok'."""
    return with_previous(statuses, ["status"], **_check_window_args()).filter(
        "status != coalesce(previous_status, 'ok')"
    )
