"""Skew-resistant window operations that avoid processing all rows of a key in one task.

A standard window sorts each key in a single partition, which fails for the busiest symbol. Here each key's
rows are split into blocks. Each block is aggregated to a one-row summary, only the summaries are windowed
by key, and each block is then seeded with a carryover row from the preceding blocks.

`block` must be an expression that is non-decreasing in `order`, such as a timestamp truncated to the hour.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_BLOCK_COLUMN = "_block"
_CARRYOVER_COLUMN = "_handed_over"

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 8
_MAX_RANGES = 50_000
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _apply_window_with_carryover(
    block_rows: DataFrame, carryover: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Compute window `columns` with the carryover rows included, then drop those rows."""
    flagged_carryover = carryover.withColumn(_CARRYOVER_COLUMN, F.lit(True))
    combined = block_rows.unionByName(
        flagged_carryover, allowMissingColumns=True
    ).withColumns(columns)
    return combined.filter(F.isnull(_CARRYOVER_COLUMN)).drop(
        _BLOCK_COLUMN, _CARRYOVER_COLUMN
    )


def with_previous(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add `previous_<column>` from the key's preceding row. `order` must be unique within a key."""
    block_rows = rows.withColumn(_BLOCK_COLUMN, block)
    last_rows = block_rows.groupBy(*keys, _BLOCK_COLUMN).agg(
        F.max(order).alias(order),
        *[F.max_by(name, order).alias(name) for name in columns if name != order],
    )
    next_block = F.lead(_BLOCK_COLUMN).over(
        Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    )
    carryover = last_rows.withColumn(_BLOCK_COLUMN, next_block).filter(
        F.isnotnull(_BLOCK_COLUMN)
    )
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(order)
    lag_columns = {
        f"previous_{name}": F.lag(name).over(block_window) for name in columns
    }
    return _apply_window_with_carryover(block_rows, carryover, lag_columns)


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
    backwards: bool = False,
) -> DataFrame:
    """Add a running aggregate of `value` per key as `name`, computed in reverse order if `backwards`.

    The current row is included. `agg_func` must be able to merge its own partial results: `F.min`, `F.max` or `F.sum`.
    """
    direction = F.desc_nulls_first if backwards else F.asc_nulls_first
    block_rows = rows.withColumns({_BLOCK_COLUMN: block, name: value})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(direction(_BLOCK_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = block_rows.groupBy(*keys, _BLOCK_COLUMN).agg(agg_func(name).alias(name))
    carryover = summaries.withColumn(name, agg_func(name).over(preceding_window))
    # A carryover row has a null `order` value, so it sorts first in its block.
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(direction(order))
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _apply_window_with_carryover(
        block_rows, carryover, {name: agg_func(name).over(running_window)}
    )


def find_consecutive_runs(
    rows: DataFrame,
    condition: Column,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Return the rows that match `condition`, labelled by consecutive run (gaps and islands).

    The label is `ended_at`: the `order` value of the next non-matching row, or null if the run is ongoing.
    """
    run_end = F.when(~condition, F.col(order))
    labelled = with_running_aggregate(
        rows,
        "ended_at",
        F.min,
        run_end,
        keys=keys,
        order=order,
        block=block,
        backwards=True,
    )
    return labelled.filter(condition)


def range_bucket_id(rows: DataFrame, order: Sequence[str]) -> Column:
    """Return a `block` expression that splits `rows` into roughly equal range buckets, even if `order` is skewed.

    The bounds are sampled eagerly and embedded as a literal, so the expression is deterministic. The bucket count
    scales with the session's shuffle partitions, and rows are assigned to buckets by binary search.
    """
    num_ranges = min(
        _RANGES_PER_PARTITION
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_RANGES,
    )
    sample_modulus = max(rows.count() // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample = rows.select(F.struct(*order).alias("key")).filter(
        F.xxhash64("key") % sample_modulus == 0
    )
    split_points = F.filter(
        F.sort_array(F.collect_set("key")),
        lambda _, index: index % _SAMPLES_PER_RANGE == 0,
    )
    (bounds_json,) = sample.agg(
        F.to_json(split_points, _MICROSECOND_TIMESTAMP_OPTIONS)
    ).first()
    bounds = F.from_json(
        F.lit(bounds_json),
        ArrayType(sample.schema["key"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )

    def advance_search(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, offset + step - 1) <= F.struct(*order), offset + step
        ).otherwise(offset)

    steps = [
        1 << bit for bit in range(len(json.loads(bounds_json)).bit_length(), -1, -1)
    ]
    return F.aggregate(F.lit(steps), F.lit(0), advance_search)
