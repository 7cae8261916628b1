from datetime import timedelta

import pytest

from candlewick.operators.history import build_change_log, symbol_history
from candlewick.plans.history import merge_history
from candlewick.sources.schemas import SYMBOL_SNAPSHOTS
from tests.rows import DAY, MIDNIGHT, frame, make_snapshot, overwrite_table, values

VERSION_COLUMNS = ("symbol", "valid_from", "valid_to", "step_size", "max_qty")

# AAA changes an untracked attribute, sets a tracked one, then disappears and reappears. Day 3 has no snapshot.
SNAPSHOTS = [
    make_snapshot(0, max_qty=1),
    make_snapshot(1, max_qty=2),
    make_snapshot(2, max_qty=3, step_size=5),
    make_snapshot(5, max_qty=3, step_size=5),
    *[make_snapshot(offset, "BBB") for offset in (1, 2, 4)],
]


def start_of_day(offset):
    return MIDNIGHT + timedelta(days=offset)


EXPECTED_VERSIONS = [
    ("AAA", start_of_day(0), start_of_day(2), None, 1),
    ("AAA", start_of_day(2), start_of_day(4), 5, 3),
    ("AAA", start_of_day(5), None, 5, 3),
    ("BBB", start_of_day(1), start_of_day(5), None, None),
]


def test_scd2_versions_track_changes_and_removals(spark):
    assert (
        values(
            symbol_history(frame(spark, SYMBOL_SNAPSHOTS, SNAPSHOTS)), *VERSION_COLUMNS
        )
        == EXPECTED_VERSIONS
    )


def test_incremental_merge_matches_full_rebuild(warehouse):
    for offset in (0, 1, 2, 4, 5, 5):
        overwrite_table(
            warehouse.symbol_snapshots,
            [
                row
                for row in SNAPSHOTS
                if row["snapshot_date"] <= start_of_day(offset).date()
            ],
        )
        merge_history(warehouse, start_of_day(offset))
    assert (
        values(warehouse.symbol_history.read(), *VERSION_COLUMNS) == EXPECTED_VERSIONS
    )
    with pytest.raises(ValueError, match="already has a change"):
        merge_history(warehouse, start_of_day(4))


def test_partially_written_merge_completes_on_retry(warehouse):
    old = make_snapshot(0, step_size=1)
    new = make_snapshot(1, step_size=2)
    overwrite_table(warehouse.symbol_snapshots, [old, new])
    open_versions = [
        row | {"valid_from": row["snapshot_date"], "opened_month": DAY.replace(day=1)}
        for row in (old, new)
    ]
    overwrite_table(warehouse.symbol_history, open_versions)
    merge_history(warehouse, start_of_day(1))
    assert values(warehouse.symbol_history.read(), "step_size", "valid_to") == [
        (1, start_of_day(1)),
        (2, None),
    ]


def test_change_log_formats_numbers_without_scientific_notation(spark):
    snapshots = [
        make_snapshot(0, tick_size="1e-8", step_size=0),
        make_snapshot(2, tick_size=-120, spot_trading_allowed=True),
    ]
    change_log_df = build_change_log(
        symbol_history(frame(spark, SYMBOL_SNAPSHOTS, snapshots))
    )
    assert values(
        change_log_df, "attribute_name", "old_value", "new_value", "days_held"
    ) == [
        ("spot_trading_allowed", None, "true", 2),
        ("step_size", "0.000000000000", None, 2),
        ("tick_size", "0.000000010000", "-120.000000000000", 2),
    ]
