"""Pairwise correlation of symbols' hourly returns over their overlapping hours.

An exact result requires evaluating every pair, but not materializing a row for each. Symbols are hashed into
blocks of bounded size, each pair of blocks is one matrix product in one task, and a task returns only
a few rows per symbol. Tasks process the history in time chunks, so a longer history does not require smaller blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.analytics import tiles
from candlewick.analytics.components import connected_components
from candlewick.analytics.rollups import RANKING_DECIMALS, hourly_returns
from candlewick.functions.times import since_epoch
from candlewick.sources.scratch import materialize

cloudpickle.register_pickle_by_value(tiles)

MIN_SHARED_HOURS = 12
LINK_THRESHOLD = 0.7

BLOCK_SYMBOLS = 1_000
CHUNK_HOURS = 1_024


def _map_correlation_tiles(
    candles: DataFrame,
    summarise: Callable[[tiles.Tile], pd.DataFrame],
    schema: str,
    block_symbols: int,
) -> DataFrame:
    """Apply `summarise` to every tile on or above the diagonal of the correlation matrix."""
    epoch_hour = since_epoch("HOUR", "hour_start")
    series = materialize(
        hourly_returns(candles)
        .groupBy("symbol", F.floor(epoch_hour / CHUNK_HOURS).alias("chunk"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(epoch_hour.alias("hour"), "change_pct"))
            ).alias("points")
        )
        .selectExpr(
            "symbol", "chunk", "points.hour AS hours", "points.change_pct AS returns"
        )
    )
    can_correlate = f"sum(size(hours)) >= {MIN_SHARED_HOURS} AND min(array_min(returns)) < max(array_max(returns))"
    eligibility = series.groupBy("symbol").agg(
        F.expr(can_correlate).alias("can_correlate")
    )
    eligible_symbols = materialize(eligibility.where("can_correlate").select("symbol"))
    num_blocks = max(1, math.ceil(eligible_symbols.count() / block_symbols))

    # Add a header row with a null chunk per symbol. Nulls sort first, so a task reads a tile's symbols before its data.
    series_with_headers = series.join(
        eligible_symbols, "symbol", "left_semi"
    ).unionByName(eligible_symbols, allowMissingColumns=True)
    replicated = series_with_headers.selectExpr(
        "*",
        f"pmod(xxhash64(symbol), {num_blocks}) AS own",
        f"explode(sequence(0, {num_blocks - 1})) AS other",
    ).selectExpr(
        *series.columns,
        f"least(own, other) * {num_blocks} + greatest(own, other) AS tile",
        "own <= other AS in_left",
        "own >= other AS in_right",
    )

    def summarise_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(summarise, tiles.correlate(batches, MIN_SHARED_HOURS))

    # Tiles are small but CPU-intensive, so base the partition count on tile count rather than data size.
    num_partitions = min(
        num_blocks * (num_blocks + 1) // 2,
        max(num_blocks, 4 * candles.sparkSession.sparkContext.defaultParallelism),
    )
    return (
        replicated.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "chunk")
        .mapInPandas(summarise_partition, schema)
    )


def correlated_peers(
    candles: DataFrame, count: int = 5, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Return each symbol's top `count` peers by correlation of hourly returns."""
    candidates = _map_correlation_tiles(
        candles,
        lambda tile: tiles.top_correlated_peers(tile, count, RANKING_DECIMALS),
        "symbol string, peer string, shared_hours bigint, correlation double, score double",
        block_symbols,
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("score"), "peer")
    )
    ranked = candidates.withColumn("peer_rank", rank).where(F.col("peer_rank") <= count)
    return ranked.select("symbol", "peer_rank", "peer", "shared_hours", "correlation")


def comovement_groups(
    candles: DataFrame,
    threshold: float = LINK_THRESHOLD,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components, linking pairs with a correlation of at least `threshold`."""
    schema = "symbol string, reaches string, links bigint"
    link_summaries = materialize(
        _map_correlation_tiles(
            candles,
            lambda tile: tiles.link_summary(tile, threshold),
            schema,
            block_symbols,
        )
    )
    groups = connected_components(link_summaries.select("symbol", "reaches")).toDF(
        "symbol", "group_symbol"
    )
    link_counts = link_summaries.groupBy("symbol").agg(F.sum("links").alias("links"))
    group_sizes = groups.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return (
        candles.select("symbol")
        .distinct()
        .join(link_counts, "symbol", "left")
        .join(groups.join(group_sizes, "group_symbol"), "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(group_symbol, symbol) AS group_symbol",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(links, 0) AS links",
        )
    )
