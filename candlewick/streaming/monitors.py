"""Streaming monitors. Each applies a batch operator to a micro-batch and the state from the previous one."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.times import utc_date
from candlewick.operators.bars import BAR_KEY
from candlewick.operators.calendar import distinct_dates
from candlewick.operators.feed_audit import (
    MAX_SILENCE_S,
    compute_activity_spans,
    silences,
)
from candlewick.operators.health import (
    SERVICE_KEY,
    with_heartbeat_status,
    status_changes,
)
from candlewick.operators.reconciliation import bar_alerts
from candlewick.session import run_in_parallel
from candlewick.sources import files
from candlewick.sources.changes import DateMetadataStore, date_states, get_state_digests
from candlewick.sources.schemas import HEARTBEATS, TIMESTAMP
from candlewick.sources.scratch import cached
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.runner import (
    BatchStateStore,
    get_checkpoint_path,
    with_periodic_task,
    start_foreach_batch,
)

_LAST_ACTIVITY_SCHEMA = {"msg_partition": "bigint", "active_until": TIMESTAMP}

# Sentinel batch ID for alerts raised by a recheck.
_RECHECK_BATCH_ID = -2


def start_silence_monitor(
    warehouse: Warehouse,
    feed: DataFrame | None = None,
    *,
    every: timedelta | None = None,
    max_silence_s: int = MAX_SILENCE_S,
) -> StreamingQuery:
    """Record each gap in a feed partition once its next record arrives. A gap indicates a dead socket."""
    job = "silence_monitor"
    state_store = BatchStateStore(warehouse, job, _LAST_ACTIVITY_SCHEMA)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        previous_activity = state_store.read(batch_id).withColumn(
            "active_from", F.col("active_until")
        )
        with cached(
            compute_activity_spans(records, max_silence_s).unionByName(
                previous_activity
            )
        ) as spans:
            warehouse.feed_silences.append_batch(
                silences(spans, max_silence_s), batch_id
            )
            latest_activity = spans.groupBy("msg_partition").agg(
                F.max("active_until").alias("active_until")
            )
            state_store.write(latest_activity, batch_id)

    stream = warehouse.trade_feed.read_stream() if feed is None else feed
    return start_foreach_batch(
        stream,
        process_batch,
        get_checkpoint_path(warehouse, job, warehouse.feed_silences),
        every,
    )


def start_health_monitor(
    warehouse: Warehouse, *, every: timedelta | None = None
) -> StreamingQuery:
    """Record an event whenever an incoming heartbeat changes its service's status.

    Each service's last two readings are kept as state to derive its previous counter and status.
    """
    job = "health_monitor"
    state_store = BatchStateStore(warehouse, job, HEARTBEATS)

    def process_batch(heartbeats: DataFrame, batch_id: int) -> None:
        previous_readings = state_store.read(batch_id).withColumn(
            "is_new", F.lit(False)
        )
        readings = heartbeats.withColumn("is_new", F.lit(True)).unionByName(
            previous_readings
        )
        events = status_changes(with_heartbeat_status(readings)).filter("is_new")
        recency = F.row_number().over(
            Window.partitionBy(*SERVICE_KEY).orderBy(F.desc("checked_at"))
        )
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.status_changes.append_batch(events, batch_id),
            lambda: state_store.write(
                readings.withColumn("recency", recency).filter("recency <= 2"), batch_id
            ),
        )

    checkpoint = get_checkpoint_path(warehouse, job, warehouse.status_changes)
    return start_foreach_batch(
        warehouse.heartbeats.read_stream(), process_batch, checkpoint, every
    )


def _find_new_alerts(
    warehouse: Warehouse, bars: DataFrame, existing_alert_filter: Column
) -> DataFrame:
    raw_candles = warehouse.raw_candles
    dates = distinct_dates(bars.select(utc_date("minute").alias("dt")))
    # Loaded candles are partitioned by their own date. An attached table does not guarantee this.
    candles = (
        raw_candles.read_partitions(dates)
        if raw_candles.partition_by
        else raw_candles.read().filter(utc_date("minute").isin(dates))
    )
    # Deduplicate because a bar is written again when the aggregator retries a batch.
    alerts = bar_alerts(candles, bars).distinct().withColumn("dt", utc_date("minute"))
    warehouse.bar_alerts.recover()
    existing_alerts = warehouse.bar_alerts.read_partitions(dates).filter(
        existing_alert_filter
    )
    return alerts.join(existing_alerts.select(*BAR_KEY), BAR_KEY, "left_anti")


def recheck_bars(warehouse: Warehouse) -> None:
    """Reconcile stored bars again for dates with new or changed candles, without raising duplicate alerts."""
    digest_store = DateMetadataStore(warehouse, "inputs_of_bar_alerts")
    candle_digests = get_state_digests(date_states(warehouse, "raw_candles"))
    if changed_dates := digest_store.differing(candle_digests):
        alerts = _find_new_alerts(
            warehouse, warehouse.bronze_bars.read_dates(changed_dates), F.lit(True)
        )
        warehouse.bar_alerts.append(
            alerts.withColumn("batch_id", F.lit(_RECHECK_BATCH_ID))
        )
    digest_store.save(candle_digests)


def start_live_reconciliation(
    warehouse: Warehouse,
    *,
    every: timedelta | None = None,
    recheck_every: timedelta | None = None,
) -> StreamingQuery:
    """Record an alert for each incoming bar that differs from an already loaded candle.

    A candle usually loads a day after its bar. If `recheck_every` is set, the job checks for such candles at startup
    and then at that interval.
    """

    def process_batch(bars: DataFrame, batch_id: int) -> None:
        warehouse.bar_alerts.append_batch(
            _find_new_alerts(warehouse, bars, F.col("batch_id") < batch_id), batch_id
        )

    checkpoint = get_checkpoint_path(
        warehouse, "live_reconciliation", warehouse.bar_alerts
    )
    if recheck_every is not None:
        files.make_folder(warehouse.spark, checkpoint)
        recheck_bars(warehouse)
    process_with_rechecks = with_periodic_task(
        process_batch, lambda: recheck_bars(warehouse), recheck_every
    )
    return start_foreach_batch(
        warehouse.bronze_bars.read_stream(), process_with_rechecks, checkpoint, every
    )
