"""Parse raw feed messages into typed trades.

A message is a JSON object containing a trade, either under `data` or at the top level. A trade has the fields
`s` (symbol), `t` (trade id), `p` (price), `q` (quantity), `T` (event time in epoch milliseconds) and
`m` (whether the buyer was the maker).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import with_pushdown_barrier
from candlewick.functions.documents import (
    as_boolean,
    as_number_text,
    as_object,
    as_string,
    has_member,
    get_member,
    parse_object,
)
from candlewick.functions.numbers import (
    PRICE_TYPE,
    QUANTITY_TYPE,
    parse_exact_decimal,
    parse_long,
)
from candlewick.functions.times import MAX_EPOCH_MS, from_epoch_ms, utc_date

ARRIVAL_ORDER = ("received_at", "msg_partition", "msg_offset")

# Column name and type of each trade field, in the order the exchange sends them.
_TRADE_JSON_FIELDS = {
    "s": ("symbol", "string"),
    "t": ("trade_id", "bigint"),
    "p": ("price", PRICE_TYPE),
    "q": ("qty", QUANTITY_TYPE),
    "T": ("event_time_ms", "bigint"),
    "m": ("is_buyer_maker", "boolean"),
}

# The exchange's standard format for a valid trade. Matching this regex is several times cheaper than parsing
# JSON. Any message that does not match, valid or not, falls back to the JSON parser.
_FAST_PATH_PATTERN = (
    r'\{"stream":"[\w@]*+","data":\{"e":"trade",(?:"E":[1-9]\d{0,13}+,)?'
    r'"s":"(\w++)","t":([1-9]\d{0,17}+),"p":"(\d{1,10}+\.\d{1,8}+)","q":"(\d{1,11}+\.\d{1,8}+)",'
    r'"T":([1-9]\d{0,13}+),"m":(true|false)(?:,"M":(?:true|false))?\}\}'
)


def _parse_frames(feed_df: DataFrame) -> DataFrame:
    """Add `usual` (field strings of messages matching the fast path) and `frame` (parsed JSON of all others)."""
    # Other messages match the catch-all alternative, so only the separating spaces remain.
    captured_groups = F.regexp_replace(
        "msg_value", rf"(?s)\A(?:{_FAST_PATH_PATTERN}|.*+)\z", "$1 $2 $3 $4 $5 $6"
    )
    fast_path_fields = F.when(~F.col("usual").startswith(" "), F.split("usual", " "))
    extracted_df = feed_df.withColumn("usual", captured_groups).withColumn(
        "usual", fast_path_fields
    )
    return extracted_df.withColumn(
        "frame", F.when(F.isnull("usual"), parse_object("msg_value"))
    )


def _validate_frames(frames_df: DataFrame) -> DataFrame:
    """Add `parsed`, a struct of the typed trade fields in `frame`. Missing or invalid fields are null."""
    frame = F.col("frame")
    trade = F.when(
        has_member(frame, "data"), as_object(get_member(frame, "data"))
    ).otherwise(frame)
    values = F.when(
        frame.isNotNull(),
        F.array(*[get_member(F.col("trade"), key) for key in _TRADE_JSON_FIELDS]),
    )
    value_by_key = {
        key: F.col("values")[index] for index, key in enumerate(_TRADE_JSON_FIELDS)
    }
    text_cols = {
        f"{_TRADE_JSON_FIELDS[key][0]}_text": as_number_text(value_by_key[key])
        for key in "tpqT"
    }
    event_time_ms = parse_long(F.col("event_time_ms_text"))
    parsed = F.struct(
        as_string(value_by_key["s"]).alias("symbol"),
        parse_long(F.col("trade_id_text")).alias("trade_id"),
        parse_exact_decimal(F.col("price_text"), PRICE_TYPE).alias("price"),
        parse_exact_decimal(F.col("qty_text"), QUANTITY_TYPE).alias("qty"),
        F.when(event_time_ms.between(0, MAX_EPOCH_MS), event_time_ms).alias(
            "event_time_ms"
        ),
        as_boolean(value_by_key["m"]).alias("is_buyer_maker"),
        # `exists` also excludes this struct from whole-stage codegen, whose output would be too large to compile.
        F.exists("values", F.isnull).alias("is_incomplete"),
    )
    extracted_df = frames_df.withColumn("trade", trade).withColumn("values", values)
    return extracted_df.withColumns(text_cols).withColumn(
        "parsed", F.when(frame.isNotNull(), parsed)
    )


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Add the trade columns and a rejection `reason` to every record. `reason` is null for valid records."""
    trade_cols = {
        name: F.expr(f"coalesce(CAST(usual[{index}] AS {data_type}), parsed.{name})")
        for index, (name, data_type) in enumerate(_TRADE_JSON_FIELDS.values())
    }
    has_invalid_field = " OR ".join(f"parsed.{name} IS NULL" for name in trade_cols)
    reason = F.expr(f"""CASE WHEN usual IS NOT NULL THEN NULL
                 WHEN parsed IS NULL THEN 'not_an_object'
                 WHEN parsed.is_incomplete THEN 'missing_field'
                 WHEN {has_invalid_field} THEN 'bad_value' END""")
    frames_df = _validate_frames(_parse_frames(feed_df))
    return frames_df.select(
        *feed_df.columns, with_pushdown_barrier(**trade_cols, reason=reason)
    )


def get_valid_trades(parsed_df: DataFrame) -> DataFrame:
    """Return the valid trades with `event_time` and `minute` added. Duplicates are not removed."""
    time_cols = {
        "event_time": from_epoch_ms("event_time_ms"),
        "minute": from_epoch_ms(F.expr("event_time_ms - event_time_ms % 60000")),
    }
    return (
        parsed_df.filter("reason IS NULL")
        .drop("reason", "msg_key", "msg_value")
        .withColumns(time_cols)
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records with their original payload, rejection reason and date received."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "msg_partition",
        "msg_offset",
        "received_at",
        "msg_value",
        "reason",
        utc_date("received_at").alias("dt"),
    )


def decode_trades(feed_df: DataFrame) -> DataFrame:
    """Parse the feed and return one typed trade per valid record."""
    return get_valid_trades(parse_feed(feed_df))


def reject_future_trades(parsed_df: DataFrame, max_lead_s: int) -> DataFrame:
    """Mark trades as invalid if their event time is more than `max_lead_s` seconds after their arrival.

    A single future timestamp would otherwise advance the watermark and make every subsequent trade late.
    """
    max_event_time = F.timestamp_add("SECOND", F.lit(max_lead_s), "received_at")
    future_reason = F.when(
        from_epoch_ms("event_time_ms") > max_event_time, "future_event_time"
    )
    return parsed_df.withColumn("reason", F.coalesce("reason", future_reason))


def with_route_key(feed_df: DataFrame) -> DataFrame:
    """Add `route_key`: the symbol for frames with a `data` envelope, otherwise null. Nothing else is validated."""
    frames_df = _parse_frames(feed_df).withColumn(
        "s", get_member(as_object(get_member(F.col("frame"), "data")), "s")
    )
    symbol = F.coalesce(F.get("usual", 0), as_string(F.col("s")))
    return frames_df.select(
        *ARRIVAL_ORDER,
        "msg_value",
        with_pushdown_barrier(route_key=symbol),
        utc_date("received_at").alias("dt"),
    )


def route_frames(feed_df: DataFrame) -> DataFrame:
    """Key frames by symbol, dropping those without a routing key."""
    return with_route_key(feed_df).filter("route_key IS NOT NULL")
