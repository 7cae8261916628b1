"""Heartbeats that running jobs write for the periodic health check: a timestamp and a cumulative counter."""

import time
from threading import RLock

from pyspark.sql.streaming import StreamingQuery

from candlewick.sources import files
from candlewick.sources.warehouse import Warehouse

IDLE_HEARTBEAT_INTERVAL_S = 10

_write_lock = RLock()


def _path(warehouse: Warehouse, service: str) -> str:
    return f"{warehouse.root}/ops/heartbeats/{service}"


def read_last_heartbeat(warehouse: Warehouse, service: str) -> str | None:
    """Return the body of the service's latest heartbeat, or None if there is none."""
    return files.read_text(warehouse.spark, _path(warehouse, service))


def beat(warehouse: Warehouse, service: str, counter: int) -> None:
    """Write a heartbeat with the current wall-clock time, regardless of the age of the records being processed."""
    with _write_lock:
        files.write_text(
            warehouse.spark, _path(warehouse, service), f"{time.time():.3f} {counter}\n"
        )


def await_with_heartbeat(
    query: StreamingQuery,
    warehouse: Warehouse,
    service: str,
    duration_s: float | None = None,
) -> None:
    """Wait for a query, refreshing its heartbeat while it is idle. The heartbeat goes stale if a batch hangs."""
    deadline = time.monotonic() + (float("inf") if duration_s is None else duration_s)
    while (
        remaining_s := deadline - time.monotonic()
    ) > 0.001 and not query.awaitTermination(
        min(remaining_s, IDLE_HEARTBEAT_INTERVAL_S)
    ):
        with _write_lock:
            if not query.status["isDataAvailable"]:
                beat(
                    warehouse,
                    service,
                    int((read_last_heartbeat(warehouse, service) or "0").split()[-1]),
                )
