"""Reports on the candle pipeline, from landed pages through Bronze to the raw table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import completeness, loading, pages
from candlewick.operators.calendar import (
    date_array,
    days_ending,
    distinct_dates,
    date_filter,
    cross_join_dates,
)
from candlewick.operators.listings import get_current_listing, get_tradable_symbols
from candlewick.plans.ingest import (
    BACKFILL_DAYS,
    backfill_candles,
    ingest_and_load,
    ingest_candles,
    repair_bronze,
)
from candlewick.plans.loads import load_candles
from candlewick.quality.gates import candle_gate
from candlewick.queries.common import (
    AS_OF,
    format_report,
    read_tables,
    create_scratch_warehouse,
)
from candlewick.sources.dataset import read_table
from candlewick.sources.partitioning import spread
from candlewick.sources.schemas import MEASURES


def decode_candle_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all pages into one row per candle with named columns, preserving the exchange's numeric strings."""
    return format_report(
        pages.decode_pages(read_table(spark, data_dir, "candle_pages"))
    )


def dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candles, keeping the first fetched copy and dropping those outside the requested date."""
    candles = pages.dedup_candles(
        spread(read_table(spark, data_dir, "candle_pages"), *pages.PAGE_KEY)
    )
    return format_report(candles, *pages.CANDLE_KEY, *MEASURES, "copies")


def symbol_day_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarise completeness for each tradable symbol and fetched date."""
    candle_pages, responses, universe = read_tables(
        spark, data_dir, "candle_pages", "symbol_responses", "symbol_universe"
    )
    expected_symbol_days = cross_join_dates(
        get_tradable_symbols(universe, get_current_listing(responses)), candle_pages
    )
    candles = pages.get_first_fetched_candles(spread(candle_pages, *pages.PAGE_KEY))
    return format_report(
        completeness.summarise_completeness(candles, expected_symbol_days, now)
    )


def completeness_gate(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Check each fetched date for completeness. A date fails if any symbol has under 99% of its expected minutes."""
    return format_report(
        completeness.check_date_completeness(symbol_day_summary(spark, data_dir, now))
    )


def candle_ingest_daily(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Ingest all fetched dates into an empty Bronze table, rerun the latest to simulate a retry, and return Bronze."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "candle_pages", "symbol_responses", "symbol_universe"
    )
    dates = [
        day
        for day in distinct_dates(warehouse.candle_pages.read())
        if day <= now.date()
    ]
    statuses = ingest_candles(warehouse, dates, now) | ingest_candles(
        warehouse, dates[-1:], now
    )
    date_passed = date_filter(
        "dt", [day for day, status in statuses.items() if status == "passed"]
    )
    bronze = warehouse.bronze_candles.read().withColumn("date_passed", date_passed)
    return format_report(bronze, *pages.CANDLE_KEY, *MEASURES, "date_passed")


def candle_backfill(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days: int = 4
) -> DataFrame:
    """Backfill the `days` ending yesterday into a copy of Bronze, and return each symbol-day's outcome."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "candle_pages", "symbol_universe"
    )
    warehouse.restore(data_dir, "bronze_candles")
    return format_report(backfill_candles(warehouse, now, days=days).symbol_days)


def ingest_to_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Ingest all fetched dates, load those that pass, and return Bronze and raw totals per symbol-day."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "candle_pages", "symbol_responses", "symbol_universe"
    )
    outcomes = ingest_and_load(warehouse.restore(data_dir, "raw_candles"), now)
    join_key = completeness.SYMBOL_DAY_KEY
    bronze_counts = (
        warehouse.bronze_candles.read()
        .groupBy(*join_key)
        .agg(F.count("*").alias("bronze_rows"))
    )
    raw_totals = (
        warehouse.raw_candles.read_dates(outcomes)
        .groupBy(*join_key)
        .agg(
            F.count("*").alias("raw_rows"),
            F.sum("trades").alias("trades"),
            F.sum("quote_volume").alias("quote_volume"),
        )
    )
    symbols = warehouse.symbol_universe.read().join(
        warehouse.untradable_symbols.read(), "symbol", "left"
    )
    outcome_by_date = F.map_from_arrays(
        date_array(outcomes), F.lit(list(outcomes.values())).cast("array<string>")
    )
    symbol_days = symbols.select(
        "symbol",
        F.isnull("is_listed").alias("is_tradable"),
        F.explode(outcome_by_date).alias("dt", "outcome"),
    )
    return format_report(
        symbol_days.join(bronze_counts, join_key, "left")
        .join(raw_totals, join_key, "left")
        .fillna(0, ["bronze_rows", "raw_rows"])
    )


def bronze_repair(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Repair a copy of Bronze. Return each faulty symbol-day's outcome and whether its date can now be loaded."""
    warehouse = create_scratch_warehouse(spark, data_dir, "candle_pages").restore(
        data_dir, "bronze_candles"
    )
    repair_bronze(warehouse, now)
    repairs = warehouse.bronze_repairs.read()
    bronze = warehouse.bronze_candles.read_dates(distinct_dates(repairs))
    row_counts = bronze.groupBy(*completeness.SYMBOL_DAY_KEY).agg(
        F.count("*").alias("rows_after")
    )
    date_accepted = date_filter(
        "dt", distinct_dates(candle_gate(bronze).filter("is_accepted"))
    )
    return repairs.join(row_counts, completeness.SYMBOL_DAY_KEY).withColumn(
        "date_accepted", date_accepted
    )


def backfill_worklist(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the tracked symbol-days missing from Bronze in the 90 days ending yesterday."""
    bronze, universe = read_tables(spark, data_dir, "bronze_candles", "symbol_universe")
    dates = days_ending(now.date() - timedelta(days=1), BACKFILL_DAYS)
    return format_report(completeness.find_missing_symbol_days(bronze, universe, dates))


def symbol_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the Bronze candles by symbol."""
    return format_report(
        completeness.summarise_by_symbol(read_table(spark, data_dir, "bronze_candles"))
    )


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Bronze date as loaded, ready to load or incomplete."""
    bronze, raw, universe = read_tables(
        spark, data_dir, "bronze_candles", "raw_candles", "symbol_universe"
    )
    return format_report(completeness.classify_bronze_dates(bronze, raw, universe))


def warehouse_load_pending(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load every complete, accepted Bronze date missing from the raw table, and return the raw candles."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "bronze_candles", "symbol_universe"
    ).restore(data_dir, "raw_candles")
    load_candles(warehouse, now)
    return format_report(warehouse.raw_candles.read())


def warehouse_reload_forced(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Reload every accepted Bronze date, overwriting existing data, and return the raw candles."""
    warehouse = create_scratch_warehouse(spark, data_dir, "bronze_candles").restore(
        data_dir, "raw_candles"
    )
    load_candles(warehouse, now, force=True, allow_partial=True)
    return format_report(warehouse.raw_candles.read())


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the candles that a forced reload would add, remove or change on already loaded dates."""
    bronze, raw = read_tables(spark, data_dir, "bronze_candles", "raw_candles")
    gate_results = candle_gate(bronze.filter(date_filter("dt", distinct_dates(raw))))
    reload_filter = date_filter(
        "dt", distinct_dates(gate_results.filter("is_accepted"))
    )
    return format_report(
        loading.find_candle_revisions(
            bronze.filter(reload_filter), raw.filter(reload_filter)
        )
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each loaded date for post-load verification."""
    return format_report(
        completeness.summarise_loaded_dates(read_table(spark, data_dir, "raw_candles"))
    )


def missing_candle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the loaded history as ranges to refetch."""
    return format_report(
        completeness.missing_candle_runs(read_table(spark, data_dir, "raw_candles"))
    )
