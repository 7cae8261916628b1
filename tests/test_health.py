from candlewick.operators.health import find_health_incidents, with_heartbeat_status
from candlewick.plans.health import check_health
from candlewick.sources.schemas import HEARTBEATS
from tests.rows import at, day, frame, make_heartbeat, overwrite_table, values


def get_health_statuses(spark, *heartbeats):
    status_df = with_heartbeat_status(frame(spark, HEARTBEATS, heartbeats))
    return [status for _, status in values(status_df, "checked_at", "status")]


def test_malformed_bodies_are_marked_unreadable(spark):
    # Synthetic, deliberately malformed heartbeat bodies.
    bodies = [
        None,
        "",
        "starting up",
        "1",
        "1 2 3",
        "1 2.5",
        "1e9 2",
        "nan 2",
        f"1 {2**63}",
        "1 2",
    ]
    heartbeats = [
        make_heartbeat(check, 0) | {"body": body} for check, body in enumerate(bodies)
    ]
    status_df = with_heartbeat_status(frame(spark, HEARTBEATS, heartbeats))
    assert values(status_df, "status", "age_s", "counter") == [
        ("unreadable", None, None)
    ] * len(bodies)


def test_staleness_threshold_is_per_service(spark):
    ages = [
        ("receiver", 120),
        ("receiver", 120.001),
        ("aggregator", 180),
        ("aggregator", 180.5),
        ("other", 121),
    ]
    heartbeats = [
        make_heartbeat(check, check, age, service)
        for check, (service, age) in enumerate(ages)
    ]
    assert get_health_statuses(spark, *heartbeats) == [
        "ok",
        "stale",
        "ok",
        "stale",
        "stale",
    ]


def test_stall_detection_applies_only_to_aggregator(spark):
    counters = [500, 500, 530, 3, "?", 1]
    for service, expected in (("aggregator", "stalled"), ("receiver", "ok")):
        heartbeats = [
            make_heartbeat(check * 7, counter, service=service)
            for check, counter in enumerate(counters)
        ]
        assert get_health_statuses(spark, *heartbeats) == [
            "ok",
            expected,
            "ok",
            expected,
            "unreadable",
            "ok",
        ]


def test_incident_ends_at_next_healthy_heartbeat(spark):
    heartbeats = [
        make_heartbeat(0, 1),
        make_heartbeat(1, 1),
        make_heartbeat(30, 2, age_s=900),
        make_heartbeat(60, 3),
        make_heartbeat(61, "?"),
    ]
    incidents_df = find_health_incidents(
        with_heartbeat_status(frame(spark, HEARTBEATS, heartbeats))
    )
    assert values(
        incidents_df, "started_at", "first_status", "failed_checks", "downtime_s"
    ) == [
        (at(minutes=5), "stalled", 2, 59 * 300),
        (at(minutes=305), "unreadable", 1, None),
    ]


def test_report_since_date_uses_previous_counter_regardless_of_age(warehouse):
    overwrite_table(
        warehouse.heartbeats,
        [make_heartbeat(0, 1), make_heartbeat(1, 60), make_heartbeat(3 * 288, 60)],
    )
    recent_df = check_health(warehouse, since=day(3))
    assert values(recent_df, "summary") == [
        "degraded: receiver is unreadable; aggregator is stalled (counter stuck at 60)"
    ]
    assert recent_df.exceptAll(check_health(warehouse)).isEmpty()


def test_each_degraded_check_records_one_alert_listing_only_failed_services(warehouse):
    receiver_heartbeats = [
        make_heartbeat(check, 900, service="receiver") for check in (0, 1)
    ]
    overwrite_table(
        warehouse.heartbeats,
        [
            *receiver_heartbeats,
            make_heartbeat(0, 60),
            make_heartbeat(1, 61, 900),
            make_heartbeat(2, 1, service="other"),
        ],
    )
    check_health(warehouse)
    assert values(check_health(warehouse), "failed_services") == [
        "",
        "aggregator",
        "receiver,aggregator",
    ]
    assert values(warehouse.health_alerts.read(), "summary") == [
        "degraded: aggregator is stale (900 s old, limit 180 s)",
        "degraded: receiver is unreadable; aggregator is unreadable",
    ]
