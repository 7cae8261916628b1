"""Compare the skew-handling operators with the standard windows, joins and aggregations they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import lookup
from candlewick.operators.quantiles import exact_median
from candlewick.operators.sequences import (
    range_bucket_id,
    find_consecutive_runs,
    with_previous,
    with_running_aggregate,
)
from tests.rows import values


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with a hot key, a null key, null values and an ID gap spanning whole blocks."""
    return (
        spark.range(600)
        .filter("id NOT BETWEEN 200 AND 300")
        .selectExpr(
            "id",
            "CASE WHEN id % 11 = 0 THEN 'rare' WHEN id % 7 > 0 THEN 'hot' END AS key",
            "nullif(hash(id) % 9, 0) AS x",
        )
    )


def make_block_options():
    return {"keys": ["key"], "order": "id", "block": F.expr("id div 25")}


def test_with_previous_matches_lag_across_blocks(rows):
    expected_df = rows.withColumn(
        "previous_x", F.lag("x").over(Window.partitionBy("key").orderBy("id"))
    )
    assert values(
        with_previous(rows, ["x"], **make_block_options()), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregate_matches_window_across_blocks(rows, combine, backwards):
    sort_order = F.desc("id") if backwards else F.asc("id")
    expected_df = rows.withColumn(
        "y", combine("x").over(Window.partitionBy("key").orderBy(sort_order))
    )
    result_df = with_running_aggregate(
        rows, "y", combine, F.col("x"), backwards=backwards, **make_block_options()
    )
    assert values(result_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_consecutive_runs_span_blocks_until_condition_is_false(rows):
    runs_df = find_consecutive_runs(
        rows.filter("key = 'hot'"), F.expr("id NOT IN (2, 400)"), **make_block_options()
    )
    assert values(
        runs_df.groupBy("ended_at").agg(F.min("id").alias("start")), "start", "ended_at"
    ) == [
        (1, 2),
        (3, 400),
        (401, None),
    ]


def test_range_buckets_follow_sort_order_and_split_ties(rows):
    sort_columns = ["x", "id"]
    bucket_ids = [
        bucket_id
        for (bucket_id,) in rows.orderBy(*sort_columns)
        .select(range_bucket_id(rows, sort_columns))
        .collect()
    ]
    assert bucket_ids == sorted(bucket_ids)
    assert max(map(bucket_ids.count, bucket_ids)) < len(bucket_ids) / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("max_broadcast_rows", [2, 3])
def test_broadcast_and_salted_lookups_match_standard_join(
    spark, rows, monkeypatch, how, max_broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    limits_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 0), ('hot', 4), (NULL, 0) AS limits (key, lowest)"
    )
    lookup_table = lookup.Lookup(limits_df, ["key"])
    assert lookup_table.is_broadcast == (max_broadcast_rows == 3)
    expected_df = rows.join(
        limits_df, (rows.key == limits_df.key) & (rows.x > limits_df.lowest), how
    ).drop(limits_df.key)
    joined_df = lookup_table.join(rows, how, salt_by="id", where=F.expr("x > lowest"))
    assert values(joined_df, *joined_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_exact_median_matches_builtin_median(spark):
    group_sizes = {
        "even": 60_000,
        "odd": 30_001,
        "tied": 20_000,
        "pair": 2,
        "single": 1,
    }
    groups_df = spark.createDataFrame(list(group_sizes.items()), "key string, size int")
    df = (
        groups_df.selectExpr("key", "explode(sequence(1, size)) AS n")
        .repartition(7)
        .selectExpr("key", "IF(key = 'tied', n % 2, exp(hash(n) / 1e9)) AS x")
    )
    expected_df = df.groupBy("key").agg(
        F.median("x").alias("middle"), F.count("*").alias("observations")
    )
    assert values(
        exact_median(df, ["key"], "x", "middle"), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)
