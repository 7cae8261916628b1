"""Load Bronze data into the raw layer, casting measures to exact decimals and adding a load timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame

from candlewick.functions.times import timestamp_literal
from candlewick.sources.schemas import MEASURES, RAW_CANDLES, Schema


def cast_to_raw_schema(
    bronze: DataFrame, schema: Schema, loaded_at: datetime
) -> DataFrame:
    """Add `loaded_at` to already validated rows and cast them to `schema`, rounding half up."""
    timestamped = bronze.withColumn("loaded_at", timestamp_literal(loaded_at))
    return timestamped.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        ]
    )


def find_candle_revisions(bronze: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the candles that reloading `bronze` into `raw` would add, remove or change.

    Both inputs must cover the same dates.
    """
    join_keys = ["dt", "symbol", "minute"]
    measures = ", ".join(
        f"try_cast({name} AS {RAW_CANDLES[name]}) AS {name}" for name in MEASURES
    )
    old = raw.selectExpr(*join_keys, f"struct({measures}) AS old")
    new = bronze.selectExpr(*join_keys, f"struct({measures}) AS new")
    changed_count_expr = " + ".join(
        f"CAST(old.{name} != new.{name} AS int)" for name in MEASURES
    )
    return (
        old.join(new, join_keys, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *join_keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            f"{changed_count_expr} AS changed_measures",
            "old.trades AS old_trades",
            "new.trades AS new_trades",
            "old.volume AS old_volume",
            "new.volume AS new_volume",
        )
    )
