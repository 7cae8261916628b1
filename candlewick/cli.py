"""Run warehouse jobs from a terminal or a scheduler. Exits with code 1 if a job reports a failure."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.times import as_utc
from candlewick.operators.calendar import days_ending
from candlewick.operators.health import get_latest_checks
from candlewick.operators.lateness import GRACE_S
from candlewick.plans import audit, daily, end_to_end, health, ingest, loads
from candlewick.plans.star import RefreshMode
from candlewick.session import build_session
from candlewick.sources.broker import KafkaTopic
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming import (
    aggregator,
    compaction,
    corrections,
    monitors,
    pages,
    receiver,
    watermark,
)
from candlewick.streaming.heartbeat import read_last_heartbeat, await_with_heartbeat

log = logging.getLogger(__name__)

LANDED_TABLES = (
    "trade_feed",
    "candle_pages",
    "symbol_responses",
    "symbol_universe",
    "heartbeats",
)

_FEED_JOBS = {
    "watermark-bars": watermark.start_watermark_bars,
    "corrections": corrections.start_corrections,
    "silences": monitors.start_silence_monitor,
}
_FILE_JOBS = {
    "pages": pages.start_page_ingest,
    "health": monitors.start_health_monitor,
    "reconciliation": monitors.start_live_reconciliation,
}

_LOAD_FAILURE_STATUSES = {"incomplete", "rejected", "failed"}

Options = argparse.Namespace


def _recent_dates(options: Options) -> list[date] | None:
    return (
        days_ending(as_utc(options.now).date(), options.days) if options.days else None
    )


def _ingest(warehouse: Warehouse, options: Options) -> bool:
    """Ingest and validate candles for the given dates (default: yesterday)."""
    dates = options.dates or [as_utc(options.now).date() - timedelta(days=1)]
    if options.load:
        return _LOAD_FAILURE_STATUSES.isdisjoint(
            ingest.ingest_and_load(warehouse, options.now, dates).values()
        )
    return "failed" not in ingest.ingest_candles(warehouse, dates, options.now).values()


def _backfill(warehouse: Warehouse, options: Options) -> bool:
    """Backfill the symbol-days missing from Bronze."""
    report = ingest.backfill_candles(
        warehouse,
        options.now,
        days=options.days,
        start=options.start,
        end=options.end,
        force=options.force,
    )
    return report.totals["failed"] == 0


def _load(warehouse: Warehouse, options: Options) -> bool:
    """Load Bronze candles into the raw table."""
    outcomes = loads.load_candles(
        warehouse,
        options.now,
        force=options.force,
        allow_partial=options.allow_partial,
        by_register=options.by_register,
        dates=options.dates or None,
    )
    return all(outcome.status not in ("rejected", "failed") for outcome in outcomes)


def _repair(warehouse: Warehouse, options: Options) -> bool:
    """Replace invalid Bronze symbol-days with valid refetched data. Fails if any still need a refetch."""
    totals = ingest.repair_bronze(warehouse, options.now)
    return totals["repaired"] == sum(totals.values())


def _daily(warehouse: Warehouse, options: Options) -> bool:
    """Load candles, listings and bars, then build and validate every mart for the dates that have changed."""
    report = daily.run_daily(
        warehouse,
        options.now,
        dates=_recent_dates(options),
        refresh=options.refresh,
        strict=options.strict,
        merge_history=options.merge_history,
        by_register=options.by_register,
        inventory=options.inventory,
    )
    past_loads = [
        load
        for outcomes in report.loads.values()
        for load in outcomes
        if load.day < as_utc(options.now).date()
    ]
    return not report.failed and _LOAD_FAILURE_STATUSES.isdisjoint(
        load.status for load in past_loads
    )


def _publish(warehouse: Warehouse, options: Options) -> bool:
    """Publish a unified candle table from exchange candles, filling gaps with streaming bars."""
    audit.publish_candles(warehouse)
    return True


def _compact(warehouse: Warehouse, options: Options) -> bool:
    """Compact the small files in the completed date partitions of a stopped streaming job."""
    log.info("compacted: %s", compaction.compact_stores(warehouse, options.job))
    return True


def _reconcile(warehouse: Warehouse, options: Options) -> bool:
    """Run the batch and streaming pipelines from their landed inputs and reconcile the results."""
    end_to_end.reconcile_end_to_end(warehouse, options.now)
    log.info(
        "verdicts: %s",
        dict(
            warehouse.layer_reconciliation.read().groupBy("verdict").count().collect()
        ),
    )
    return True


def _health(warehouse: Warehouse, options: Options) -> bool:
    """Record alerts for degraded health checks. Fails if any host's latest check is degraded."""
    if options.read_as is not None:
        health.record_heartbeat_readings(warehouse, options.now, options.read_as)
    recent_dates = _recent_dates(options)
    report = health.check_health(
        warehouse, since=recent_dates[0] if recent_dates else None
    )
    degraded_count = get_latest_checks(report).filter("NOT is_healthy").count()
    log.info("%d hosts are degraded", degraded_count)
    return degraded_count == 0


def _build_topic(options: Options, name: str | None) -> KafkaTopic | None:
    if name is None:
        return None
    if not options.brokers:
        raise SystemExit("a topic needs --brokers")
    return KafkaTopic(
        options.brokers,
        name,
        dict(setting.split("=", 1) for setting in options.broker_option),
    )


def _read_feed(warehouse: Warehouse, options: Options) -> DataFrame | None:
    topic = _build_topic(options, options.topic)
    return topic.read_stream(warehouse.spark) if topic else None


def _await_query(query: StreamingQuery, options: Options) -> bool:
    query.awaitTermination(options.duration)
    query.stop()
    return True


def _run_service(
    query: StreamingQuery, warehouse: Warehouse, service: str, options: Options
) -> bool:
    await_with_heartbeat(query, warehouse, service, options.duration)
    query.stop()
    log.info(
        "last heartbeat of the %s: %s", service, read_last_heartbeat(warehouse, service)
    )
    return True


def _receive(warehouse: Warehouse, options: Options) -> bool:
    """Forward live frames, keyed by symbol."""
    target_topic = _build_topic(options, options.to_topic)
    query = receiver.start_receiver_stream(
        warehouse,
        _read_feed(warehouse, options),
        topic=target_topic,
        every=options.every,
    )
    return _run_service(query, warehouse, receiver.JOB, options)


def _aggregate(warehouse: Warehouse, options: Options) -> bool:
    """Aggregate the live feed into one-minute bars and store late trades separately."""
    read_files = (
        partial(receiver.forwarded_feed, warehouse)
        if options.forwarded
        else warehouse.trade_feed.read_stream
    )
    query = aggregator.start_aggregator(
        warehouse,
        (
            _read_feed(warehouse, options)
            if options.topic
            else read_files(options.batch_bytes)
        ),
        every=options.every,
        grace_s=options.grace,
        max_lead_s=options.max_lead,
        compact_every=options.compact_every,
    )
    return _run_service(query, warehouse, aggregator.JOB, options)


def _stream(warehouse: Warehouse, options: Options) -> bool:
    """Run one of the other streaming jobs."""
    if options.job in _FEED_JOBS:
        return _await_query(
            _FEED_JOBS[options.job](
                warehouse, _read_feed(warehouse, options), every=options.every
            ),
            options,
        )
    recheck_kwargs = (
        {"recheck_every": options.recheck_every}
        if options.job == "reconciliation"
        else {}
    )
    return _await_query(
        _FILE_JOBS[options.job](warehouse, every=options.every, **recheck_kwargs),
        options,
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running; by default drain and stop",
    )
    parser.add_argument(
        "--duration", type=float, metavar="SECONDS", help="stop after this long"
    )
    parser.add_argument(
        "--topic", help="read this Kafka topic instead of the landed feed"
    )
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--broker-option", action="append", default=[], metavar="KEY=VALUE"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="the warehouse folder")
    parser.add_argument(
        "--inputs", help="read the landed tables from this dataset folder"
    )
    parser.add_argument(
        "--symbol-folders",
        action="store_true",
        help="give each Bronze symbol-day its own folder",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the run time, in UTC",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Warehouse, Options], bool],
        *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("ingest", _ingest)
    add_arg("dates", nargs="*", type=date.fromisoformat)
    add_arg("--load", action="store_true", help="also load the dates that pass")

    add_arg = add_command("backfill", _backfill)
    add_arg(
        "--days",
        type=int,
        default=ingest.BACKFILL_DAYS,
        help="length of the range, unless --start is given",
    )
    add_arg("--start", type=date.fromisoformat)
    add_arg("--end", type=date.fromisoformat, help="yesterday by default")
    add_arg(
        "--force",
        action="store_true",
        help="also replace the symbol-days that are stored",
    )

    by_register_help = (
        "load the dates that the ingest passed, even if a tracked symbol is halted"
    )
    add_arg = add_command("load", _load)
    add_arg("dates", nargs="*", type=date.fromisoformat)
    add_arg("--force", action="store_true", help="also reload the dates that are held")
    add_arg(
        "--allow-partial",
        action="store_true",
        help="also load the dates that are short of symbols",
    )
    add_arg("--by-register", action="store_true", help=by_register_help)

    add_command("repair", _repair)

    add_arg = add_command("daily", _daily)
    add_arg(
        "--days",
        type=int,
        help="also redo this many dates up to today, even if they have not changed",
    )
    add_arg("--by-register", action="store_true", help=by_register_help)
    add_arg(
        "--inventory", action="store_true", help="also store the size of every table"
    )
    add_arg(
        "--refresh",
        type=RefreshMode,
        choices=list(RefreshMode),
        default=RefreshMode.DATES,
        help="how to update the fact",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="let every failed check block the tables that depend on it",
    )
    add_arg(
        "--merge-history",
        action="store_true",
        help="merge the newest snapshot instead of rebuilding the history",
    )

    add_command("reconcile", _reconcile)
    add_command("publish", _publish)
    add_command("compact", _compact)(
        "job", nargs="?", choices=list(compaction.STORES_BY_JOB), default=aggregator.JOB
    )

    add_arg = add_command("health", _health)
    add_arg("--days", type=int, help="judge only this many dates, up to today")
    add_arg(
        "--read-as",
        type=int,
        metavar="HOST_ID",
        help="first take readings of this warehouse's own streaming jobs",
    )

    add_arg = add_command("receive", _receive, _build_stream_parser())
    add_arg("--to-topic", help="publish to this Kafka topic instead of the warehouse")

    add_arg = add_command("aggregate", _aggregate, _build_stream_parser())
    add_arg(
        "--grace",
        type=int,
        default=GRACE_S,
        metavar="SECONDS",
        help="how long a minute stays open after its end",
    )
    add_arg(
        "--max-lead",
        type=int,
        metavar="SECONDS",
        help="quarantine trades stamped this far after their arrival",
    )
    add_arg(
        "--forwarded",
        action="store_true",
        help="read the frames that the receiver stored",
    )
    add_arg(
        "--batch-bytes",
        type=int,
        help="split a backlog into batches of this size; files must land in arrival order",
    )
    add_arg(
        "--compact-every",
        type=_parse_seconds,
        default="3600",
        metavar="SECONDS",
        help="how often to compact finished dates",
    )

    add_arg = add_command("stream", _stream, _build_stream_parser())
    add_arg("job", choices=[*_FEED_JOBS, *_FILE_JOBS])
    add_arg(
        "--recheck-every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="compare bars again once their candles have loaded",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), options.warehouse, options.symbol_folders)
    if options.inputs:
        warehouse.attach(options.inputs, *LANDED_TABLES)
    return 0 if options.run(warehouse, options) else 1
