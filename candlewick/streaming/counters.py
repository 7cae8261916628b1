"""Cumulative receiver and aggregator counters at the end of each five-minute arrival-time slot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.times import floor_minutes, since_epoch, utc_date
from candlewick.operators.sequences import with_running_aggregate
from candlewick.sources.scratch import cached
from candlewick.sources.table import Table

SLOT_MINUTES = 5
FRAMES_PER_HEARTBEAT = 500
COUNTERS = ("received", "consumed", "late", "malformed", "windows_written")


def _compute_increments(
    trades: DataFrame, rejected: DataFrame, closed_bars: DataFrame
) -> DataFrame:
    """Return the counter increments per record. A bar is counted at the arrival time that closed its window."""
    events = (
        trades.selectExpr("received_at", "IF(is_late, 'late', 'consumed') AS counter")
        .union(rejected.selectExpr("received_at", "'malformed'"))
        .union(closed_bars.selectExpr("closed_by.received_at", "'windows_written'"))
    )
    return events.selectExpr(
        "received_at",
        *[
            f"IF(counter = 'windows_written', 0, 1) AS {name}"
            for name in ("received", "slot_records")
        ],
        *[
            f"IF(counter = '{name}', 1, 0) AS {name}"
            for name in COUNTERS
            if name != "received"
        ],
    )


def _read_last_slot(table: Table, batch_id: int) -> DataFrame:
    slots = table.read_batch(batch_id) if batch_id >= 0 else table.empty()
    return slots.orderBy(F.desc("slot_start")).limit(1).drop("dt", "batch_id")


def _clamped_slot_start(last_slot: DataFrame) -> Column:
    """Return each record's slot start, clamping late deliveries to the current slot so counters never decrease."""
    return F.greatest(
        floor_minutes("received_at", SLOT_MINUTES),
        last_slot.select("slot_start").scalar(),
    )


def record_counters(
    table: Table,
    trades: DataFrame,
    rejected: DataFrame,
    closed_bars: DataFrame,
    batch_id: int,
) -> None:
    """Write cumulative counters for each slot in a batch, continuing from the previous batch's totals.

    The previous batch's last slot is written again, so each batch only needs to read its predecessor's rows.
    """
    last_slot = _read_last_slot(table, batch_id - 1)
    increments = _compute_increments(trades, rejected, closed_bars).withColumn(
        "slot_start", _clamped_slot_start(last_slot)
    )
    slots = (
        increments.unionByName(last_slot)
        .groupBy("slot_start")
        .agg(
            F.max("received_at").alias("received_at"),
            *[F.sum(name).alias(name) for name in (*COUNTERS, "slot_records")],
        )
    )
    # The unpartitioned window processes only one row per slot, regardless of batch size.
    running_window = Window.orderBy("slot_start")
    totals = {name: F.sum(name).over(running_window) for name in COUNTERS}
    table.append_batch(
        slots.withColumns(totals | {"dt": utc_date("slot_start")}), batch_id
    )


def record_receiver_counters(
    table: Table, received: DataFrame, published: DataFrame, batch_id: int
) -> None:
    """Write cumulative `received` and `published` frame counts for each slot in a batch, like `record_counters`.

    `beat_at` is the arrival time at which the published count last reached a multiple of `FRAMES_PER_HEARTBEAT`.
    """
    events = received.selectExpr("received_at", "false AS is_sent").union(
        published.selectExpr("received_at", "true")
    )
    counts = F.count_if(~F.col("is_sent")).alias("received"), F.count_if(
        "is_sent"
    ).alias("published")
    with cached(events.groupBy("received_at").agg(*counts)) as arrival_counts:
        table.append_batch(
            _aggregate_receiver_slots(
                arrival_counts, _read_last_slot(table, batch_id - 1)
            ),
            batch_id,
        )


def _aggregate_receiver_slots(
    arrival_counts: DataFrame, last_slot: DataFrame
) -> DataFrame:
    minute = since_epoch("MINUTE", "received_at")
    running = with_running_aggregate(
        arrival_counts,
        "so_far",
        F.sum,
        F.col("published"),
        keys=[],
        order="received_at",
        block=minute,
    )
    frames_since_heartbeat = (
        F.col("so_far") + F.zeroifnull(last_slot.select("published").scalar())
    ) % FRAMES_PER_HEARTBEAT
    beat_at = F.when(
        frames_since_heartbeat < F.col("published"), F.col("received_at")
    ).alias("beat_at")
    increments = running.select(
        _clamped_slot_start(last_slot).alias("slot_start"),
        beat_at,
        "received",
        "published",
    )

    aggregates = {
        "beat_at": F.max("beat_at"),
        "received": F.sum("received"),
        "published": F.sum("published"),
    }
    slots = (
        increments.unionByName(last_slot)
        .groupBy("slot_start")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    running_aggregates = {
        name: expr.over(Window.orderBy("slot_start"))
        for name, expr in aggregates.items()
    }
    return slots.withColumns(running_aggregates | {"dt": utc_date("slot_start")})


def get_counter_after_batch(table: Table, name: str, batch_id: int) -> int:
    """Return a stored counter's value at the end of a batch."""
    return max(
        (count for (count,) in table.read_batch(batch_id).select(name).collect()),
        default=0,
    )


def stream_metrics(counters: DataFrame) -> DataFrame:
    """Return the final counters and record rate per slot. Several batches may have written the same slot."""
    return counters.groupBy("slot_start").agg(
        *[F.max(name).alias(name) for name in COUNTERS],
        (F.max("slot_records") / (SLOT_MINUTES * 60)).alias("rate_per_s"),
    )
