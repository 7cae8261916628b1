"""Test that parsing and comparisons preserve full numeric precision. The malformed messages are synthetic."""

import json
import random
import re
from decimal import Decimal, localcontext
from fractions import Fraction

from pyspark.sql import functions as F

from candlewick.functions.numbers import (
    AMOUNT_TYPE,
    compare_to_share,
    subtract_amounts,
    decimal_sort_key,
)
from candlewick.operators.bars import aggregate_late_trades
from candlewick.operators.feed_audit import count_trade_rule_violations
from candlewick.operators.listings import flatten_listings
from candlewick.operators.pages import decode_pages
from candlewick.operators.trades import decode_trades, parse_feed, route_frames
from candlewick.quality.audits import count_candle_rule_violations
from candlewick.sources import schemas
from tests.rows import (
    at,
    candle,
    entry,
    feed,
    frame,
    make_trade_message,
    page,
    make_symbol_response,
    values,
)


class RawJsonNumber(str):
    """The original text of a JSON number."""


def reference_decode_trade(text):
    """Decode a message with Python's JSON parser and return its trade fields or a rejection reason."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(value, pattern, low, high):
        parsed = (
            Fraction(Decimal(value))
            if isinstance(value, str) and re.fullmatch(pattern, value)
            else None
        )
        return (
            parsed
            if parsed is not None
            and low <= parsed < high
            and (parsed * 10**8).denominator == 1
            else None
        )

    try:
        trade = json.loads(
            text,
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
            parse_constant=reject_constant,
        )
        trade = trade.get("data", trade)
    except (ValueError, AttributeError):
        return "not_an_object"
    if not isinstance(trade, dict) or any(trade.get(key) is None for key in "stpqTm"):
        return "missing_field"
    integer_pattern = r"[+-]?\d+"
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?"
    fields = (
        trade["s"] if type(trade["s"]) is str else None,
        parse_number(trade["t"], integer_pattern, -(2**63), 2**63),
        parse_number(trade["p"], decimal_pattern, Fraction(1, 10**8) - 10**10, 10**10),
        parse_number(trade["q"], decimal_pattern, Fraction(1, 10**8) - 10**11, 10**11),
        parse_number(trade["T"], integer_pattern, 0, 253_402_300_800_000),
        trade["m"] if isinstance(trade["m"], bool) else None,
    )
    return "bad_value" if None in fields else fields


def generate_messages(count):
    rng = random.Random(5)
    defaults = {
        "s": '"AAA"',
        "t": "7",
        "p": "10.50",
        "q": '"2"',
        "T": "1700000000000",
        "m": "true",
    }
    edge_cases = [
        *"9.99999999999999999e9 1.23456789012345678e9 1e-400 1.00000000000000001e0 1000.0 -0 01 1. -5 1E2 NaN".split(),
        *r'"true" "1000.0" "7" "|" "1|" "" "a\"1.5" "\\" "A" false null [1] {"a":1,"a":2} "{\"s\":1}" {1:2}'.split(),
    ]
    for _ in range(count):
        members = [
            (key, rng.choice(edge_cases) if rng.random() < 0.1 else value)
            for key, value in defaults.items()
        ]
        members += [
            (rng.choice([*defaults, "note", "S", "data"]), rng.choice(edge_cases))
        ] * rng.choice([0, 0, 1])
        rng.shuffle(members)
        text = (
            "{"
            + rng.choice([",", " ,\n"]).join(
                f'"{key}":{value}' for key, value in members
            )
            + "}"
        )
        text = rng.choice(["%s", '{"data":%s}', '{"data":1, "data" : %s} ']) % text
        index = rng.randrange(len(text))
        suffixes = ["}]", "}] junk", ',"x":1', '},{"y":1', "]", ",{}", ',{"mark":"0"}]']
        yield rng.choice(
            [text] * 6
            + [
                text + rng.choice(suffixes),
                text[:index],
                text[:index] + text[index + 1 :],
                f"[{text}]",
            ]
        )


def test_fuzzed_messages_match_reference_decoder(spark):
    texts = list(generate_messages(3000))
    parsed = parse_feed(feed(spark, *texts)).collect()
    results = [
        row.reason
        or (
            row.symbol,
            row.trade_id,
            row.price,
            row.qty,
            row.event_time_ms,
            row.is_buyer_maker,
        )
        for row in parsed
    ]
    assert [
        (text, actual)
        for text, actual in zip(texts, results)
        if actual != reference_decode_trade(text)
    ] == []
    assert sum(isinstance(result, tuple) for result in results) > 800


def test_routing_accepts_duplicate_keys_and_rejects_trailing_data(spark):
    texts = [
        '{"data":{"s":"OLD","s":"NEW","note":{"a":1,"a":1}}}',
        make_trade_message() + "}]",
        make_trade_message() + ',"x":1',
    ]
    assert values(route_frames(feed(spark, *texts)), "route_key") == ["NEW"]


def test_unquoted_numbers_in_pages_and_listings_preserve_original_text(spark):
    body = '[[1710036300000,10.50,0.00001230,12345678.123456789012,-0,"4.0",1,1e3,3,7,"1.5 2.50","0"]]'
    raw_pages = [
        page([], i) | {"body": body + suffix}
        for i, suffix in enumerate(["", "}]", ',"x":1', "]", ",[]"])
    ]
    decoded_df = decode_pages(frame(spark, schemas.CANDLE_PAGES, raw_pages))
    assert values(decoded_df, *schemas.MEASURES) == [
        (
            "10.50",
            "0.00001230",
            "12345678.123456789012",
            "-0",
            "4.0",
            "1e3",
            3,
            "7",
            "1.5 2.50",
        )
    ]
    response = make_symbol_response(
        entry("AAA", filters=[{"filterType": "PRICE_FILTER", "tickSize": 123}])
    )
    response["body"] = response["body"].replace("123", "0.00000100")
    assert values(
        flatten_listings(frame(spark, schemas.SYMBOL_RESPONSES, [response])),
        "tick_size",
    ) == ["0.00000100"]


def test_decimal_sort_key_orders_at_full_precision(spark):
    suffixes = [
        "",
        ".0",
        ".5",
        *[
            f".000000000000{digits}"
            for digits in ("0", "05", "5", "50", "55", "9" * 40)
        ],
        ".000000000001",
    ]
    texts = [
        sign + integer + suffix
        for sign in ("", "-")
        for integer in ("0", "1", "9" * 26)
        for suffix in suffixes
    ]
    keyed = values(
        frame(spark, {"x": "string"}, ({"x": x} for x in texts)).withColumn(
            "key", decimal_sort_key("x")
        ),
        "key",
        "x",
    )
    assert all((a < b) == (Decimal(x) < Decimal(y)) for a, x in keyed for b, y in keyed)


def test_candle_rules_detect_violations_at_thirteenth_decimal_place(spark):
    eps = "0.0000000000001"
    rows = [
        candle(0, open=eps, low=eps),
        candle(1, volume=f"-{eps}"),
        candle(2, high="11", close="11.0000000000001"),
    ]
    violations_df = count_candle_rule_violations(
        frame(spark, schemas.TEXT_CANDLES, rows)
    )
    assert values(violations_df, "minute", "rule_name") == [
        (at(60), "volume_negative"),
        (at(120), "high_below_close"),
    ]


def test_trade_limits_are_enforced_at_arbitrary_precision(spark):
    def make_listing(symbol, tick_size, min_notional):
        filters = [
            {"filterType": "PRICE_FILTER", "tickSize": tick_size},
            {"filterType": "NOTIONAL", "minNotional": min_notional},
        ]
        return entry(symbol, filters=filters)

    response = make_symbol_response(
        make_listing("A", "3e-20", "100." + "0" * 40 + "1"),
        make_listing("B", "25e-30", "100"),
        make_listing("C", "1." + "0" * 20 + "1", "0"),
    )
    trades_df = decode_trades(
        feed(spark, *[make_trade_message(s=symbol) for symbol in "ABC"])
    )
    violations_df = count_trade_rule_violations(
        trades_df, flatten_listings(frame(spark, schemas.SYMBOL_RESPONSES, [response]))
    )
    assert values(violations_df, "symbol", "off_tick", "below_notional") == [
        ("A", 1, 1),
        ("B", 0, 0),
        ("C", 1, 0),
    ]


def test_arithmetic_on_largest_amounts_preserves_precision(spark):
    largest = "9" * 26 + "." + "9" * 12
    third = "3" * 26 + "." + "3" * 12
    pairs = [
        (third, largest),
        (third[:-1] + "4", largest),
        ("-" + third[:-1] + "4", "-" + largest),
        (largest, "-1"),
    ]
    df = frame(
        spark,
        {"a": AMOUNT_TYPE, "b": AMOUNT_TYPE},
        ({"a": a, "b": b} for a, b in pairs),
    )
    results = df.select(
        subtract_amounts("a", "b"),
        compare_to_share(F.col("a"), F.col("b"), Fraction(1, 3)),
    ).collect()
    with localcontext(prec=60):
        assert [row[0] for row in results] == [
            Decimal(a) - Decimal(b) for a, b in pairs[:3]
        ] + [None]
        assert [row[1] for row in results] == [0, 1, -1, 1]

        price = Decimal("123456789012345.12345678")
        qty = Decimal("98765432109.87654321")
        schema = schemas.FLOAT_LATE_TRADES | {"price": AMOUNT_TYPE, "qty": AMOUNT_TYPE}
        late_df = frame(
            spark,
            schema,
            [
                {
                    "symbol": "A",
                    "minute": at(),
                    "trade_id": 1,
                    "price": price,
                    "qty": qty,
                }
            ],
        )
        assert values(aggregate_late_trades(late_df), "late_quote_volume") == [
            round(price * qty, 12)
        ]
