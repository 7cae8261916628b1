"""Slowly changing dimension (SCD Type 2) history of symbol metadata.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), which is null while it is
open. It keeps the attributes of the snapshot that opened it, and closes when a tracked attribute changes
or the symbol disappears. A symbol has at most one row per date, so window partitions by symbol stay small.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.times import timestamp_literal, start_of_day

# A change in any of these starts a new version.
TRACKED_ATTRIBUTES = (
    "status",
    "tick_size",
    "step_size",
    "min_notional",
    "spot_trading_allowed",
    "margin_trading_allowed",
)

VERSION_KEY = ["symbol", "valid_from"]


def _version_columns(snapshots: DataFrame) -> list[str]:
    attributes = [
        name
        for name in snapshots.columns
        if name not in ("symbol", "snapshot_date", "loaded_at")
    ]
    return [*VERSION_KEY, "valid_to", "snapshot_date", *attributes]


def symbol_history(
    snapshots: DataFrame, tracked_columns: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Rebuild the full version history from daily snapshots, each effective from the start of its date."""
    # One row per snapshot date, so the broadcast size is bounded by the number of days.
    snapshot_dates = snapshots.agg(
        F.sort_array(F.collect_set("snapshot_date")).alias("dates")
    )
    next_dates = snapshot_dates.selectExpr(
        "dates", "posexplode(dates) AS (place, snapshot_date)"
    ).selectExpr("snapshot_date", "get(dates, place + 1) AS next_capture")
    daily = snapshots.join(F.broadcast(next_dates), "snapshot_date").withColumn(
        "checked", F.struct(*tracked_columns)
    )

    symbol_window = Window.partitionBy("symbol").orderBy("snapshot_date")
    is_consecutive = F.lag("next_capture").over(symbol_window) == F.col("snapshot_date")
    is_unchanged = F.lag("checked").over(symbol_window).eqNullSafe(F.col("checked"))
    flagged = daily.withColumn(
        "opens", ~F.coalesce(is_consecutive & is_unchanged, F.lit(False))
    )
    versioned = flagged.withColumn("version", F.count_if("opens").over(symbol_window))

    # A version closes at the first snapshot after its last day, whether the symbol changed or disappeared.
    version_window = Window.partitionBy("symbol", "version").orderBy(
        F.desc("snapshot_date")
    )
    validity_bounds = {
        "valid_from": start_of_day("snapshot_date"),
        "valid_to": start_of_day(F.first("next_capture").over(version_window)),
    }
    return (
        versioned.withColumns(validity_bounds)
        .filter("opens")
        .select(*_version_columns(snapshots))
    )


def compute_scd2_changes(
    history: DataFrame,
    snapshot: DataFrame,
    run_time: datetime,
    tracked_columns: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Return the versions that a single day's `snapshot` closes or opens at `run_time`.

    The two sets are computed independently, so a retry completes a partially written merge.
    """
    columns = _version_columns(snapshot)
    tracked_values = F.struct(*tracked_columns)
    current = history.filter("valid_to IS NULL").withColumn("checked", tracked_values)
    incoming = snapshot.withColumn("checked", tracked_values)
    closed = current.join(incoming, ["symbol", "checked"], "left_anti").withColumn(
        "valid_to", timestamp_literal(run_time)
    )
    opened = incoming.join(current, ["symbol", "checked"], "left_anti").withColumns(
        {
            "valid_from": timestamp_literal(run_time),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )
    # A version superseded at its own `valid_from` was never in effect, so the new version reuses its key.
    return (
        closed.join(opened, VERSION_KEY, "left_anti")
        .select(*columns)
        .unionByName(opened.select(*columns))
    )


def build_change_log(
    history: DataFrame, tracked_columns: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return one row per tracked attribute that changed between consecutive versions."""
    column_types = dict(history.dtypes)

    def to_string_expr(name: str) -> str:
        if column_types[name].startswith("decimal"):
            return f"trim(to_char({name}, 'MI{'9' * 25}0.{'0' * 12}'))"
        return f"CAST({name} AS string)"

    versions = history.selectExpr(
        *VERSION_KEY,
        "date_diff(CAST(valid_to AS date), CAST(valid_from AS date)) AS days",
        "map({}) AS attributes".format(
            ", ".join(f"'{name}', {to_string_expr(name)}" for name in tracked_columns)
        ),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("valid_from")
    version_pairs = versions.withColumns(
        {
            "before": F.lag("attributes").over(symbol_window),
            "days_held": F.lag("days").over(symbol_window),
        }
    )
    return (
        version_pairs.filter("before IS NOT NULL")
        .selectExpr("*", "explode(attributes) AS (attribute_name, new_value)")
        .selectExpr(
            "symbol",
            "valid_from AS changed_at",
            "attribute_name",
            "before[attribute_name] AS old_value",
            "new_value",
            "days_held",
        )
        .filter("NOT old_value <=> new_value")
    )
