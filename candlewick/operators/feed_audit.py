"""Audit the trade feed for missing, duplicate and delayed trades, idle partitions and hot keys."""

import math
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import QUANTITY_TYPE, TRADE_SCALE, parse_decimal
from candlewick.functions.times import (
    floor_minutes,
    seconds_between,
    since_epoch,
    utc_date,
)
from candlewick.operators.lookup import Lookup
from candlewick.operators.quantiles import sketch_quantiles
from candlewick.operators.sequences import with_previous
from candlewick.operators.trades import ARRIVAL_ORDER
from candlewick.sources.scratch import materialize

MAX_SILENCE_S = 30
HOT_KEY_PERCENT = 5

_ID_BLOCK_BITS = 16

# No price, quantity or notional reaches this value, so larger limits can safely be clamped to it.
_TRADE_VALUE_UPPER_BOUND = 10**21

# A HyperLogLog sketch with 2**13 registers estimates distinct counts with a standard error of about 1.2%.
_SKETCH_BITS = 13


def find_trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find gaps in each symbol's trade ID sequence, with the event times of the trades on either side."""
    trade_ids = trades.groupBy("symbol", "trade_id").agg(
        F.min("event_time").alias("event_time")
    )
    id_block = F.shiftright("trade_id", _ID_BLOCK_BITS)
    lagged = with_previous(
        trade_ids,
        ["trade_id", "event_time"],
        keys=["symbol"],
        order="trade_id",
        block=id_block,
    )
    return lagged.filter("previous_trade_id + 1 < trade_id").selectExpr(
        "symbol",
        "previous_trade_id + 1 AS first_missing_id",
        "trade_id - 1 AS last_missing_id",
        "try_subtract(trade_id - 1, previous_trade_id) AS missing_trades",
        "previous_event_time AS time_before",
        "event_time AS time_after",
    )


def resent_trades(trades: DataFrame) -> DataFrame:
    """Find trades delivered more than once and flag duplicates with conflicting payloads.

    Duplicate keys are identified with a cheap count first, so only their rows need a full comparison.
    """
    key_cols = ["symbol", "trade_id"]
    payload_sql = "struct(price, qty, event_time_ms, is_buyer_maker)"
    materialized = materialize(
        trades.select(
            *key_cols, *ARRIVAL_ORDER, "price", "qty", "event_time_ms", "is_buyer_maker"
        )
    )
    duplicate_keys = Lookup(
        materialize(materialized.groupBy(*key_cols).count().filter("count > 1")),
        key_cols,
    )
    return (
        duplicate_keys.join(materialized, "left_semi")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.sum("qty") - F.min_by("qty", F.struct(*ARRIVAL_ORDER))).alias(
                "surplus_volume"
            ),
            F.expr(f"min({payload_sql}) != max({payload_sql}) AS is_conflicting"),
        )
    )


def estimate_distinct_trades(trades: DataFrame) -> DataFrame:
    """Return the approximate distinct trade count, message count and trade ID span for each symbol-day.

    An estimate well below the ID span indicates data loss; one well below the message count indicates replays.
    """
    daily_stats = trades.groupBy("symbol", utc_date("event_time").alias("dt")).agg(
        F.count("*").alias("messages"),
        F.expr("try_add(try_subtract(max(trade_id), min(trade_id)), 1) AS id_span"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trade_id", _SKETCH_BITS)).alias(
            "distinct_trades"
        ),
    )
    return daily_stats.withColumn(
        "distinct_trades", F.least("distinct_trades", "messages", "id_span")
    )


def compute_latency_quantiles(trades: DataFrame) -> DataFrame:
    """Compute event-to-arrival latency percentiles per partition and arrival hour."""
    latencies = trades.select(
        "msg_partition",
        floor_minutes("received_at", 60).alias("hour_start"),
        (seconds_between("event_time", "received_at") * 1000)
        .cast("double")
        .alias("delay_ms"),
    )
    return latencies.groupBy("msg_partition", "hour_start").agg(
        F.count("*").alias("trades"),
        *sketch_quantiles("delay_ms", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        F.max("delay_ms").alias("max_ms"),
    )


def find_hot_keys(feed: DataFrame, min_percent: int = HOT_KEY_PERCENT) -> DataFrame:
    """Find keys that account for at least `min_percent` of their partition's keyed records, using exact counts."""
    keyed_records = feed.filter("msg_key IS NOT NULL AND msg_partition IS NOT NULL")
    key_counts = keyed_records.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("key_records")
    )
    partition_counts = key_counts.groupBy("msg_partition").agg(
        F.sum("key_records").alias("partition_records")
    )
    return key_counts.join(partition_counts, "msg_partition").filter(
        f"100 * key_records >= {min_percent} * partition_records"
    )


def compute_activity_spans(
    feed: DataFrame, max_silence_s: int = MAX_SILENCE_S
) -> DataFrame:
    """Return the first and last arrival per partition and time bucket.

    Buckets are `max_silence_s` seconds wide, so a longer idle period cannot fall within a single bucket.
    """
    time_bucket = F.floor(since_epoch("SECOND", "received_at") / max_silence_s).alias(
        "slot"
    )
    spans = feed.groupBy("msg_partition", time_bucket).agg(
        F.min("received_at").alias("active_from"),
        F.max("received_at").alias("active_until"),
    )
    return spans.drop("slot")


def silences(spans: DataFrame, max_silence_s: int = MAX_SILENCE_S) -> DataFrame:
    """Find idle periods longer than `max_silence_s` between each partition's activity spans."""
    preceding_window = (
        Window.partitionBy("msg_partition")
        .orderBy("active_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.select(
        "msg_partition",
        F.max("active_until").over(preceding_window).alias("silent_from"),
        F.col("active_from").alias("silent_until"),
    )
    gaps_with_duration = gaps.withColumn(
        "silence_s", seconds_between("silent_from", "silent_until").cast("double")
    )
    return gaps_with_duration.filter(F.col("silence_s") > max_silence_s)


def _normalise_limit(limit_col: str, is_step: bool) -> Column:
    """Convert a limit to a decimal that validates trades identically, or null if it is not a positive number.

    Limits may have arbitrary precision. A step size becomes its smallest multiple representable at trade scale, and a
    minimum is rounded up to the scale of price * quantity. The conversion runs once per listing row.
    """

    def normalise_value(text: str | None) -> Decimal | None:
        if text is None or (value := Fraction(Decimal(text))) <= 0:
            return None
        scale = TRADE_SCALE if is_step else 2 * TRADE_SCALE
        unscaled = (
            (value * 10**scale).numerator if is_step else math.ceil(value * 10**scale)
        )
        return Decimal(
            f"{min(unscaled, _TRADE_VALUE_UPPER_BOUND * 10**scale)}E-{scale}"
        )

    @F.arrow_udf("decimal(38,16)")
    def normalise_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(normalise_value, texts.to_pylist()), pa.decimal128(38, 16))

    return normalise_batch(
        F.when(parse_decimal(F.col(limit_col), "double").isNotNull(), F.col(limit_col))
    ).alias(limit_col)


def _scaled_integer_sql(value_col: str) -> str:
    """Build SQL that scales `value_col` by 10**TRADE_SCALE, giving null unless the result is an exact bigint."""
    cast_sql = f"try_cast({value_col} AS {QUANTITY_TYPE})"
    return f"IF({cast_sql} = {value_col}, try_cast({cast_sql} * {10**TRADE_SCALE} AS bigint), NULL)"


def _count_step_violations(value_col: str, step_col: str) -> Column:
    """Count values that are not a multiple of `step_col`. Try integer modulo first, as decimal modulo is slow."""
    int_remainder_sql = (
        f"try_cast({value_col} * {10**TRADE_SCALE} AS bigint) % {step_col}_units"
    )
    return F.expr(
        f"count_if(coalesce({int_remainder_sql} != 0, {value_col} % {step_col} != 0))"
    )


def _forward_fill_daily_rules(listings: DataFrame) -> DataFrame:
    """Forward-fill each symbol's limits to one row per `rules_day`, through the latest listing snapshot."""
    next_snapshot_date = F.lead("snapshot_date").over(
        Window.partitionBy("symbol").orderBy("snapshot_date")
    )
    rules = listings.select(
        "symbol",
        F.col("snapshot_date").alias("rules_date"),
        F.coalesce(
            F.date_sub(next_snapshot_date, 1),
            listings.agg(F.max("snapshot_date")).scalar(),
        ).alias("last_day"),
        _normalise_limit("tick_size", is_step=True),
        _normalise_limit("step_size", is_step=True),
        _normalise_limit("min_notional", is_step=False),
    )
    return rules.selectExpr(
        "* EXCEPT (last_day)",
        *[
            f"{_scaled_integer_sql(step_col)} AS {step_col}_units"
            for step_col in ("tick_size", "step_size")
        ],
        "explode(sequence(rules_date, last_day)) AS rules_day",
    )


def count_trade_rule_violations(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Count trades per symbol-day that violate the tick size, step size or minimum notional in effect that day."""
    rules = materialize(_forward_fill_daily_rules(listings))
    rules_day = F.least("dt", rules.agg(F.max("rules_day")).scalar())
    dated_trades = trades.withColumn("dt", utc_date("event_time")).withColumn(
        "rules_day", rules_day
    )
    trades_with_rules = Lookup(rules, ["symbol", "rules_day"]).join(
        dated_trades, "left", salt_by="msg_offset"
    )
    return trades_with_rules.groupBy("symbol", "dt", "rules_date").agg(
        F.count("*").alias("trades"),
        _count_step_violations("price", "tick_size").alias("off_tick"),
        _count_step_violations("qty", "step_size").alias("off_step"),
        F.expr("count_if(price * qty < min_notional) AS below_notional"),
    )
