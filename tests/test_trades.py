import json
from decimal import Decimal

import pytest

from candlewick.operators.trades import (
    decode_trades,
    parse_feed,
    reject_future_trades,
    route_frames,
)
from candlewick.sources.broker import from_kafka_records, to_kafka_records
from tests.rows import at, epoch_ms, feed, make_trade_message, values

TRADE_COLUMNS = ("symbol", "trade_id", "price", "qty", "event_time", "is_buyer_maker")
UNWRAPPED_MESSAGE = json.dumps(json.loads(make_trade_message())["data"])


def with_price(text: str) -> str:
    return make_trade_message().replace('"100.0"', text)


# Synthetic malformed messages, keyed by expected rejection reason.
MALFORMED_MESSAGES = {
    "not_an_object": [
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            "7",
            '"text"',
            "<p>down</p>",
            f"[{make_trade_message()}]",
            make_trade_message().replace('"', "'"),
        ),
        *(
            make_trade_message()[:-1],
            make_trade_message() + "}",
            make_trade_message() + " x",
            make_trade_message() * 2,
            f"{make_trade_message()},{make_trade_message()}",
        ),
    ],
    "missing_field": [
        *(
            "{}",
            '{"data":{}}',
            '{"data":null}',
            '{"data":[1]}',
            '{"data":null,' + UNWRAPPED_MESSAGE[1:],
        ),
        *(
            json.dumps({"data": UNWRAPPED_MESSAGE}),
            make_trade_message(p=None),
            make_trade_message(p="x", q=None),
            make_trade_message().replace('"s"', '"S"'),
        ),
    ],
    "bad_value": [
        *(
            make_trade_message(p=text)
            for text in (
                "NaN",
                "Infinity",
                "",
                ".",
                "1,5",
                " 1",
                "1\n",
                "0x10",
                "1e",
                "١",
            )
        ),
        *(
            make_trade_message(p=text)
            for text in ("0.000000001", "1e-9", "1e-9999", "1e9999", "10000000000.0")
        ),
        *(
            make_trade_message(p="1." + "0" * 40 + "1"),
            make_trade_message(p=True),
            make_trade_message(p=[1]),
            make_trade_message(q="100000000000.0"),
        ),
        *(
            make_trade_message(m="false"),
            make_trade_message(m=0),
            make_trade_message(s=7),
            make_trade_message(t=1.5),
            make_trade_message(t=2**63),
            make_trade_message(t="1 "),
        ),
        *(make_trade_message(T=-1), make_trade_message(T=253_402_300_800_000)),
    ],
}


@pytest.mark.parametrize("reason", MALFORMED_MESSAGES)
def test_malformed_messages_have_expected_rejection_reason(spark, reason):
    parsed_df = parse_feed(feed(spark, *MALFORMED_MESSAGES[reason]))
    assert dict(values(parsed_df, "msg_value", "reason")) == dict.fromkeys(
        MALFORMED_MESSAGES[reason], reason
    )


def test_equivalent_json_messages_decode_to_same_trade(spark):
    messages = [
        make_trade_message(),
        UNWRAPPED_MESSAGE,
        json.dumps(json.loads(make_trade_message()), indent=2, sort_keys=True),
        make_trade_message(t="1", T=str(epoch_ms(at())), q=1),
        make_trade_message(note={"s": "BBB", "T": 5, "text": "é" * 5000}),
        make_trade_message(M=True).replace('"s":', '"E":1700000000000,"s":'),
        make_trade_message().replace("AAA", "\\u0041AA"),
        *map(
            with_price,
            ("100.000", "1e2", '"1E+2"', '"100.0000000000"', '"00000000000100"'),
        ),
    ]
    assert values(decode_trades(feed(spark, *messages)), *TRADE_COLUMNS) == [
        ("AAA", 1, 100, 1, at(), False)
    ] * len(messages)


def test_prices_decode_exactly_at_precision_and_scale_limits(spark):
    prices = [
        "9999999999.99999999",
        "1234567890.12345678",
        "0.00000001",
        "1e-8",
        "1200e-10",
        "-2.5",
        "0e-20",
    ]
    messages = [with_price(text) for price in prices for text in (price, f'"{price}"')]
    assert values(decode_trades(feed(spark, *messages)), "price") == sorted(
        map(Decimal, prices * 2)
    )


def test_boundary_trade_ids_and_timestamps_are_valid(spark):
    trades_df = decode_trades(
        feed(
            spark,
            make_trade_message(t=2**63 - 1, T=253_402_300_799_999),
            make_trade_message(t=-(2**63), T=0),
        )
    )
    assert values(
        trades_df.selectExpr("trade_id", "CAST(minute AS string) AS minute"),
        "trade_id",
        "minute",
    ) == [
        (-(2**63), "1970-01-01 00:00:00"),
        (2**63 - 1, "9999-12-31 23:59:00"),
    ]


def test_future_trades_beyond_max_lead_are_rejected(spark):
    parsed_df = reject_future_trades(
        parse_feed(feed(spark, make_trade_message(3660), make_trade_message(3662))),
        max_lead_s=60,
    )
    assert values(parsed_df, "msg_offset", "reason") == [
        (0, None),
        (1, "future_event_time"),
    ]


def test_routing_requires_only_symbol_in_data_envelope(spark):
    forwarded = [
        make_trade_message(),
        make_trade_message(s="b b", p="oops"),
        ' {"data": {"s": ""}} ',
    ]
    skipped = [
        UNWRAPPED_MESSAGE,
        None,
        '{"data":{}}',
        make_trade_message(s=7),
        make_trade_message()[:-1],
    ]
    routed_df = route_frames(feed(spark, *forwarded, *skipped))
    assert dict(values(routed_df, "msg_value", "route_key")) == dict(
        zip(forwarded, ["AAA", "b b", ""], strict=True)
    )


def test_kafka_records_round_trip(spark):
    kafka_df = spark.sql(
        """SELECT CAST('AAA' AS binary) AS key, CAST(:text AS binary) AS value, 3 AS partition, 9L AS offset,
                  timestamp_millis(:arrival) AS timestamp""",
        args={"text": make_trade_message(), "arrival": epoch_ms(at(1))},
    )
    assert values(
        from_kafka_records(kafka_df), "msg_partition", "msg_offset", "received_at"
    ) == [(3, 9, at(1))]
    (output_record,) = to_kafka_records(
        route_frames(from_kafka_records(kafka_df))
    ).collect()
    assert (output_record.key, output_record.value) == ("AAA", make_trade_message())
    assert dict(output_record.headers) == {"msg_partition": b"3", "msg_offset": b"9"}
