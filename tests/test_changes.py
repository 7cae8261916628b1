from candlewick.operators.lookup import Lookup
from candlewick.sources import changes
from tests.rows import candle, candles, values


def test_only_changed_groups_are_compared_row_by_row(spark, warehouse, monkeypatch):
    def hash_rows(*rows):
        return candles(spark, *rows).select(
            "symbol", changes.row_digest(warehouse.raw_candles).alias("content")
        )

    changed_counts = []
    monkeypatch.setattr(
        changes,
        "Lookup",
        lambda df, keys: changed_counts.append(df.count()) or Lookup(df, keys),
    )
    common_rows = [
        candle(0, "SAME"),
        candle(1, "SAME"),
        candle(0, None),
        candle(0, "TWICE"),
    ]
    old_df = hash_rows(
        *common_rows, candle(0, "GONE"), candle(1, None, open=None, high=5)
    )
    new_df = hash_rows(
        *common_rows,
        *[candle(0, "NEW")] * 2,
        candle(1, None, open=5, high=None),
        candle(0, "TWICE")
    )
    assert values(
        changes.count_changes(old_df, new_df, ["symbol"]),
        "symbol",
        "row_count",
        "new_rows",
        "gone_rows",
    ) == [
        ("GONE", 0, 0, 1),
        ("NEW", 2, 2, 0),
        ("SAME", 2, 0, 0),
        ("TWICE", 2, 0, 0),
        (None, 2, 1, 1),
    ]
    assert changed_counts == [2]
