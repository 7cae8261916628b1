"""Parse landed candle API responses into Bronze candles.

Prices and volumes are kept as the strings that the exchange sent. Casting is deferred to the warehouse
load, where an invalid value can be detected and refetched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import with_pushdown_barrier
from candlewick.functions.documents import parse_document
from candlewick.functions.numbers import parse_long
from candlewick.functions.times import MIN_EPOCH_MS, MAX_EPOCH_MS, from_epoch_ms
from candlewick.operators.lookup import Lookup
from candlewick.sources.schemas import MEASURES
from candlewick.sources.scratch import materialize

# Candle fields in the order the API returns them.
API_CANDLE_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "trades",
    "taker_base",
    "taker_quote",
    "ignore",
)

PAGE_KEY = ["symbol", "dt", "page"]
CANDLE_KEY = ["symbol", "open_time", "minute", "dt"]
FETCH_ORDER = ("page", "page_position")


def _explode_candles(pages: DataFrame) -> DataFrame:
    exploded = F.posexplode(
        parse_document("body", "array<array<string>>", "[[%s]]")
    ).alias("page_position", "fields")
    complete_rows = pages.select(*PAGE_KEY, exploded).filter(
        F.size("fields") == len(API_CANDLE_FIELDS)
    )
    fields = {
        name: F.expr(f"get(fields, {index})")
        for index, name in enumerate(API_CANDLE_FIELDS)
    }
    fields["trades"] = parse_long(fields["trades"])
    parsed = complete_rows.select(
        "*", with_pushdown_barrier(open_time=parse_long(fields["open_time"]))
    )
    is_valid_timestamp = F.col("open_time").between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    return parsed.filter("open_time IS NOT NULL").select(
        *PAGE_KEY,
        "page_position",
        "open_time",
        F.when(is_valid_timestamp, from_epoch_ms("open_time")).alias("minute"),
        *[fields[name].alias(name) for name in MEASURES],
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Decode each page into one row per candle, deduplicating pages and skipping malformed ones.

    Duplicates are detected from the key columns, so only the bodies of duplicate pages are shuffled.
    """
    duplicate_keys = Lookup(
        materialize(pages.groupBy(*PAGE_KEY).count().filter("count > 1")), PAGE_KEY
    )
    deduplicated = duplicate_keys.join(pages, "left_semi").dropDuplicates(PAGE_KEY)
    return _explode_candles(
        duplicate_keys.join(pages, "left_anti").unionByName(deduplicated)
    )


def _dedup_by_fetch_order(pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    same_day = _explode_candles(pages).filter("CAST(minute AS date) = dt")
    candles = same_day.groupBy(*CANDLE_KEY).agg(
        F.min(F.struct(*FETCH_ORDER, *MEASURES)).alias("first_fetched"), *extra_aggs
    )
    return candles.select("*", "first_fetched.*").drop("first_fetched")


def get_first_fetched_candles(pages: DataFrame) -> DataFrame:
    """Return the first fetched copy of each candle in `pages`, dropping candles outside the requested day.

    The API's time ranges are end-inclusive, so a day's last page can contain the next day's midnight candle. A
    duplicate page only produces duplicate candles, so the pages themselves do not need to be shuffled.
    """
    return _dedup_by_fetch_order(pages)


def dedup_candles(pages: DataFrame) -> DataFrame:
    """Deduplicate like `get_first_fetched_candles`, counting each candle's distinct page positions as `copies`."""
    return _dedup_by_fetch_order(
        pages, F.size(F.collect_set(F.struct(*FETCH_ORDER))).alias("copies")
    )


def filter_new_or_earlier_candles(candles: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `candles` that are missing from `existing` or precede the existing copy in fetch order."""
    position = F.struct(*FETCH_ORDER)
    earliest = existing.groupBy(*CANDLE_KEY).agg(F.min(position).alias("held"))
    return (
        candles.join(earliest, CANDLE_KEY, "left")
        .filter(F.isnull("held") | (position < F.col("held")))
        .drop("held")
    )
