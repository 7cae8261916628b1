"""Tests for the receiver's memory usage and the input split size it uses to read a backlog."""

import pytest

from candlewick.sources.partitioning import small_splits
from candlewick.streaming.receiver import start_receiver_stream
from tests.rows import append_to_table, make_trade_message, records, values

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class RecordingTopic:
    def publish_batch(self, frames, batch_id):
        self.keys = values(frames, "route_key")


@pytest.mark.parametrize("topic", [None, RecordingTopic()])
def test_frames_are_counted_without_caching_payloads(
    spark, warehouse, monkeypatch, topic
):
    dataframe_cls = type(spark.range(0))
    cached_columns = []
    original_persist = dataframe_cls.persist
    monkeypatch.setattr(
        dataframe_cls,
        "persist",
        lambda df: cached_columns.extend(df.columns) or original_persist(df),
    )
    append_to_table(
        warehouse.trade_feed,
        records(make_trade_message(), "{}", None, make_trade_message(s="BBB")),
    )
    start_receiver_stream(warehouse, topic=topic).awaitTermination()
    assert (
        topic.keys if topic else values(warehouse.forwarded_frames.read(), "route_key")
    ) == ["AAA", "BBB"]
    assert values(warehouse.receiver_counters.read(), "received", "published") == [
        (4, 2)
    ]
    assert "msg_value" not in cached_columns


@pytest.mark.parametrize(
    "own, inside", [(None, 16 << 20), ("1GB", 16 << 20), ("4m", 4 << 20)]
)
def test_small_splits_restores_config_after_last_context_exits(spark, own, inside):
    session = spark.newSession()
    if own:
        session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    first_context = small_splits(session)
    first_context.__enter__()
    with pytest.raises(InterruptedError), small_splits(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(inside)
        raise InterruptedError
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) == own
