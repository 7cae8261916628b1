"""Parse landed listing API responses into daily snapshots of symbol metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import with_pushdown_barrier
from candlewick.functions.documents import parse_document
from candlewick.operators.calendar import distinct_dates, date_filter, cross_join_dates
from candlewick.sources.scratch import materialize

# Target column name and type for each JSON field of a listing entry.
ATTRIBUTES = {
    "status": ("status", "string"),
    "baseAsset": ("base_asset", "string"),
    "quoteAsset": ("quote_asset", "string"),
    "baseAssetPrecision": ("base_precision", "bigint"),
    "quotePrecision": ("quote_precision", "bigint"),
    "isSpotTradingAllowed": ("spot_trading_allowed", "boolean"),
    "isMarginTradingAllowed": ("margin_trading_allowed", "boolean"),
}

# Source filter type and JSON field for each trading limit.
LIMIT_SOURCES = {
    "tick_size": ("PRICE_FILTER", "tickSize"),
    "min_price": ("PRICE_FILTER", "minPrice"),
    "max_price": ("PRICE_FILTER", "maxPrice"),
    "step_size": ("LOT_SIZE", "stepSize"),
    "min_qty": ("LOT_SIZE", "minQty"),
    "max_qty": ("LOT_SIZE", "maxQty"),
    "min_notional": ("NOTIONAL", "minNotional"),
    "max_notional": ("NOTIONAL", "maxNotional"),
}

SNAPSHOT_KEY = ["snapshot_date", "symbol"]
DELISTED = "DELISTED"


def _string_fields_ddl(*names: str) -> str:
    return ",".join(f"{name}:string" for name in names)


def flatten_listings(responses: DataFrame) -> DataFrame:
    """Flatten responses to one row of attributes and limits per date and symbol, keeping the last fetched entry.

    Entries and filters are parsed individually, so a malformed one does not affect the others.
    """
    entry_schema = (
        f"struct<{_string_fields_ddl('symbol', *ATTRIBUTES)},filters:array<string>>"
    )
    filter_schema = f"struct<{_string_fields_ddl('filterType', *(field for _, field in LIMIT_SOURCES.values()))}>"
    raw_entries = parse_document(
        "body", "struct<symbols:array<string>>", '{"symbols":[%s]}'
    )["symbols"]
    entries = (
        responses.select(
            "snapshot_date",
            "response_id",
            F.posexplode(raw_entries).alias("place", "entry"),
        )
        .select(
            "snapshot_date",
            "response_id",
            "place",
            with_pushdown_barrier(entry=F.from_json("entry", entry_schema)),
        )
        .filter("entry.symbol IS NOT NULL AND entry.status IS NOT NULL")
        .withColumn(
            "filters",
            F.transform(
                "entry.filters", lambda raw_json: F.from_json(raw_json, filter_schema)
            ),
        )
    )
    attributes = [
        f"try_cast(entry.{field} AS {dtype}) AS {name}"
        for field, (name, dtype) in ATTRIBUTES.items()
    ]
    limits = [
        f"try_element_at(filter(filters, f -> f.filterType = '{filter_type}'), -1).{field} AS {name}"
        for name, (filter_type, field) in LIMIT_SOURCES.items()
    ]
    flattened = entries.selectExpr(
        "snapshot_date",
        "entry.symbol",
        f"struct(response_id, place, {', '.join(attributes + limits)}) AS entry",
    )
    latest_entries = flattened.groupBy(*SNAPSHOT_KEY).agg(F.max("entry").alias("entry"))
    return latest_entries.select(*SNAPSHOT_KEY, "entry.*").drop("response_id", "place")


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows for the latest snapshot date. Symbols that only appear on earlier dates are excluded."""
    return snapshots.filter(
        F.col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
    )


def get_current_listing(responses: DataFrame) -> DataFrame:
    """Return the listing for the latest date with valid entries. Older responses are not parsed."""
    for day in reversed(distinct_dates(responses, "snapshot_date")):
        listing = materialize(
            flatten_listings(responses.filter(date_filter("snapshot_date", [day])))
        )
        if not listing.isEmpty():
            return listing
    return flatten_listings(responses.limit(0))


def get_universe_status(universe: DataFrame, listings: DataFrame) -> DataFrame:
    """Return whether each tracked symbol is listed and tradable in the latest snapshot."""
    return universe.join(get_latest_snapshot(listings), "symbol", "left").selectExpr(
        "symbol",
        "status IS NOT NULL AS is_listed",
        "status",
        "coalesce(status = 'TRADING' AND spot_trading_allowed, false) AS is_tradable",
    )


def get_tradable_symbols(universe: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the tracked symbols that are currently tradable."""
    return (
        get_universe_status(universe, listings).filter("is_tradable").select("symbol")
    )


def build_universe_snapshots(universe: DataFrame, listings: DataFrame) -> DataFrame:
    """Build exactly one row per tracked symbol and snapshot date. Unlisted symbols are marked as delisted."""
    expected_keys = cross_join_dates(universe, listings, "snapshot_date")
    return expected_keys.join(listings, SNAPSHOT_KEY, "left").fillna(
        {"status": DELISTED}
    )
