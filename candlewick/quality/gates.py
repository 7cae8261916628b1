"""Quality gates for the raw tables. Parquet enforces no types or keys, so each date is validated before loading.

Each gate returns one row per date with its invalid row counts and `is_accepted`. A single invalid row
rejects the whole date, because a partial load would make every downstream aggregate slightly wrong.
`overflows` counts rows that are well formed but too large to store after rounding.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import AMOUNT_TYPE, is_plain_decimal
from candlewick.functions.times import add_minutes
from candlewick.sources.schemas import AMOUNTS, LIMITS, MEASURES

_DATE_MISMATCH = "CAST(minute AS date) != dt"
_TRADE_COUNT_OVERFLOW = f"trades NOT BETWEEN {-(2**31)} AND {2**31 - 1}"

# A decimal string up to this length, including the point and fractional part, has at most 26 integer digits.
_FAST_PATH_MAX_DIGITS = 28


def _any_invalid_decimal(columns: Sequence[str]) -> Column:
    """Flag rows where any of `columns` is not a plain decimal.

    Rows of short, unsigned decimals take a fast path with a single regex match. Other rows are checked per column.
    """
    is_short = F.expr(
        " AND ".join(
            f"octet_length({name}) <= {_FAST_PATH_MAX_DIGITS}" for name in columns
        )
    )
    pattern = " ".join([r"[0-9]+\.[0-9]+"] * len(columns))
    matches_fast_path = is_short & F.expr(" || ' ' || ".join(columns)).rlike(
        rf"\A{pattern}\z"
    )
    return F.when(matches_fast_path, False).otherwise(
        ~F.least(*[is_plain_decimal(name) for name in columns])
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _any_overflows(columns: Sequence[str]) -> Column:
    """Flag rows where any of `columns` overflows `AMOUNT_TYPE` when rounded.

    This requires all 26 integer digits and more than 12 decimal places, so shorter strings skip the cast.
    """
    conditions = [
        f"(octet_length({name}) >= 40 AND try_cast({name} AS {AMOUNT_TYPE}) IS NULL)"
        for name in columns
    ]
    return F.expr(" OR ".join(conditions))


def _count_faults(
    rows: DataFrame,
    group_by: Sequence[str],
    has_overflow: Column,
    **fault_counts: Column,
) -> DataFrame:
    count_exprs = [count.alias(name) for name, count in fault_counts.items()]
    return rows.groupBy(*group_by).agg(
        F.count("*").alias("row_count"),
        *count_exprs,
        F.count_if(has_overflow).alias("overflows"),
    )


def _with_is_accepted(counts: DataFrame, fault_columns: Iterable[str]) -> DataFrame:
    return counts.withColumn(
        "is_accepted", F.expr(" AND ".join(f"{name} = 0" for name in fault_columns))
    )


def _evaluate_gate(
    rows: DataFrame,
    group_by: Sequence[str],
    has_overflow: Column,
    **fault_counts: Column,
) -> DataFrame:
    return _with_is_accepted(
        _count_faults(rows, group_by, has_overflow, **fault_counts), fault_counts
    )


def candle_gate(
    bronze_candles: DataFrame, group_by: Sequence[str] = ("dt",)
) -> DataFrame:
    """Reject dates with nulls, unparseable numbers, duplicate minutes or minutes outside the partition date.

    Each symbol-hour's minutes are encoded as a bitmask, so duplicates are counted without shuffling every candle.
    The hour key retains any seconds, so timestamps that differ within a minute are not counted as duplicates.
    """
    flagged_candles = bronze_candles.select(
        "dt",
        "symbol",
        add_minutes("minute", -F.minute("minute")).alias("hour"),
        F.expr(
            "IF(symbol IS NULL OR minute IS NULL, 0L, shiftleft(1L, minute(minute))) AS minute_bit"
        ),
        F.expr(_DATE_MISMATCH).alias("is_misdated"),
        _any_null(MEASURES).alias("has_null"),
        (F.expr(_TRADE_COUNT_OVERFLOW) | _any_invalid_decimal(AMOUNTS)).alias(
            "has_bad_number"
        ),
        _any_overflows(AMOUNTS).alias("has_overflow"),
    )
    fault_counts = {
        "null_rows": F.count_if("has_null"),
        "bad_number_rows": F.count_if("has_bad_number"),
        "surplus_rows": F.expr("count(*) - bit_count(bit_or(minute_bit))"),
        "misdated_rows": F.count_if("is_misdated"),
    }
    hourly_counts = _count_faults(
        flagged_candles,
        list(dict.fromkeys([*group_by, "symbol", "hour"])),
        F.col("has_overflow"),
        **fault_counts,
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", *fault_counts, "overflows")
    ]
    return _with_is_accepted(
        hourly_counts.groupBy(*group_by).agg(*sum_exprs), fault_counts
    )


def bar_gate(bronze_bars: DataFrame) -> DataFrame:
    """Reject dates with null or duplicate keys, null trade counts, measures that fail to cast or misdated minutes."""
    invalid_number_sql = " OR ".join(
        [
            _TRADE_COUNT_OVERFLOW,
            *[f"try_cast({name} AS {AMOUNT_TYPE}) IS NULL" for name in AMOUNTS],
        ]
    )
    return _evaluate_gate(
        bronze_bars,
        ["dt"],
        F.lit(False),
        null_rows=F.count_if(_any_null(["symbol", "minute", "trades"])),
        bad_number_rows=F.count_if(F.expr(invalid_number_sql)),
        surplus_rows=F.expr("count(symbol, minute) - count(DISTINCT symbol, minute)"),
        misdated_rows=F.count_if(F.expr(_DATE_MISMATCH)),
    )


def snapshot_gate(snapshots: DataFrame) -> DataFrame:
    """Reject dates on which a trading limit is present but not a plain decimal."""
    invalid_count = F.count_if(_any_invalid_decimal(LIMITS))
    return _evaluate_gate(
        snapshots,
        ["snapshot_date"],
        _any_overflows(LIMITS),
        bad_number_rows=invalid_count,
    )
