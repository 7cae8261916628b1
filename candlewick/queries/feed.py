"""Reports on the stored trade feed."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import bars, feed_audit, lateness, trades
from candlewick.operators.listings import flatten_listings
from candlewick.plans.audit import quarantine_feed
from candlewick.queries.common import format_report, create_scratch_warehouse
from candlewick.sources.dataset import read_table
from candlewick.sources.partitioning import repartition_feed

_RECORD_COLUMNS = ("msg_partition", "msg_offset", "received_at")


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.decode_trades(
        repartition_feed(read_table(spark, data_dir, "trade_feed"))
    )


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid trade message, with or without an envelope, into typed columns."""
    trade_columns = (
        "symbol",
        "trade_id",
        "event_time",
        "price",
        "qty",
        "is_buyer_maker",
    )
    return format_report(
        _read_trades(spark, data_dir), *_RECORD_COLUMNS, *trade_columns
    )


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that are not valid trades, and return them with their rejection reasons."""
    warehouse = create_scratch_warehouse(spark, data_dir, "trade_feed")
    quarantine_feed(warehouse)
    return format_report(
        warehouse.quarantine.read(), *_RECORD_COLUMNS, "msg_value", "reason"
    )


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole feed into one-minute OHLCV bars, taking open and close prices in arrival order."""
    return format_report(bars.ohlcv_bars(_read_trades(spark, data_dir)).drop("dt"))


def replay_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the watermark at its arrival, classified as late, in a closed bar or in an open bar."""
    feed = read_table(spark, data_dir, "trade_feed")
    return format_report(
        lateness.replay_lateness(_read_trades(spark, data_dir), arrivals=feed)
    )


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data that each candidate grace period would drop, to help choose one."""
    return format_report(lateness.grace_period_sweep(_read_trades(spark, data_dir)))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades missing from the feed by detecting gaps in each symbol's trade IDs."""
    return format_report(feed_audit.find_trade_id_gaps(_read_trades(spark, data_dir)))


def resent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades delivered more than once, which cause double counting in bars."""
    return format_report(feed_audit.resent_trades(_read_trades(spark, data_dir)))


def distinct_trades_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades per symbol-day as a cheap check for large-scale data loss or replays."""
    return format_report(
        feed_audit.estimate_distinct_trades(_read_trades(spark, data_dir))
    )


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery latency quantiles per partition and hour, to size the grace period and detect backlogs."""
    return format_report(
        feed_audit.compute_latency_quantiles(_read_trades(spark, data_dir))
    )


def feed_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that dominate each partition, to detect skew before it stalls a consumer."""
    return format_report(
        feed_audit.find_hot_keys(read_table(spark, data_dir, "trade_feed"))
    )


def trade_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades per symbol-day that violate the trading rules in effect at trade time."""
    listings = flatten_listings(read_table(spark, data_dir, "symbol_responses"))
    return format_report(
        feed_audit.count_trade_rule_violations(_read_trades(spark, data_dir), listings)
    )
