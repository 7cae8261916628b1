"""K-means clustering of symbols by their intraday trading profiles."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import run_in_parallel
from candlewick.sources.scratch import cached, materialize

CLUSTERS = 4

# k-means finds a local optimum, so it is started from several fixed seeds and the best run is kept.
SEEDS = (1, 2, 3, 4)

_HOURS = 24
_FIRST_ITERATIONS = 300
_PROFILES_PER_TASK = 20_000


def trading_profiles(candles: DataFrame) -> DataFrame:
    """Return each symbol's share of trades per UTC hour of the day, and its peak hour."""
    active_candles = candles.filter("trades > 0").withColumn("hour", F.hour("minute"))
    hourly_trades = active_candles.groupBy("symbol", "hour").agg(
        F.sum("trades").alias("trades")
    )
    symbol_trades = hourly_trades.groupBy("symbol").agg(
        F.expr("map_from_entries(collect_list(struct(hour, trades))) AS by_hour"),
        F.sum("trades").alias("total"),
    )
    profile = F.expr(
        f"transform(sequence(0, {_HOURS - 1}), hour -> coalesce(by_hour[hour], 0) / total)"
    )
    return symbol_trades.withColumn("profile", profile).selectExpr(
        "symbol",
        "array_position(profile, array_max(profile)) - 1 AS peak_hour",
        "profile",
    )


def _fit_until_converged(
    training_df: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means, doubling the iteration limit and refitting until it converges."""
    max_iterations = _FIRST_ITERATIONS
    while True:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="symbols",
            maxIter=max_iterations,
            tol=1e-9,
        ).fit(training_df)
        if model.summary.numIter < max_iterations:
            return model
        max_iterations *= 2


def _k_means_labels(
    distinct_profiles: DataFrame, count: int, num_clusters: int
) -> DataFrame:
    """Assign a cluster label to each profile. Deterministic partitioning and sorting keep sampling reproducible."""
    num_partitions = math.ceil(count / _PROFILES_PER_TASK)
    partitioned = distinct_profiles.repartition(
        num_partitions, "first_symbol"
    ).sortWithinPartitions("first_symbol")
    features = array_to_vector(F.col("profile"))
    with cached(partitioned.withColumn("features", features)) as training_df:
        models = run_in_parallel(
            distinct_profiles.sparkSession,
            *[
                partial(_fit_until_converged, training_df, num_clusters, seed)
                for seed in SEEDS
            ],
        )
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return (
        best_model.setPredictionCol("label")
        .transform(distinct_profiles.withColumn("features", features))
        .drop("features")
    )


def _add_centroid_distance(labelled: DataFrame) -> DataFrame:
    """Add each profile's Euclidean `distance` to its centroid, and a `cluster_id` ordered by minimum symbol."""
    centroid_sql = ", ".join(
        f"sum(profile[{hour}] * symbols) / sum(symbols)" for hour in range(_HOURS)
    )
    centroids = labelled.groupBy("label").agg(
        F.expr(f"array({centroid_sql}) AS mean"),
        F.min("first_symbol").alias("least_symbol"),
    )
    # One row per cluster is small enough for a single-partition window and a broadcast join.
    indexed_centroids = centroids.withColumn(
        "cluster_id", F.row_number().over(Window.orderBy("least_symbol")) - 1
    )
    distance = F.expr(
        "sqrt(aggregate(zip_with(profile, mean, (x, m) -> pow(x - m, 2)), 0D, (sum, d) -> sum + d))"
    )
    return labelled.join(F.broadcast(indexed_centroids), "label").withColumn(
        "distance", distance
    )


def _fill_empty_clusters(labelled: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty cluster by reassigning the profile farthest from its own centroid."""
    used_labels = {label for (label,) in labelled.select("label").distinct().collect()}
    for label in sorted(set(range(num_clusters)) - used_labels):
        farthest = (
            _add_centroid_distance(labelled)
            .orderBy(F.round("distance", 12).desc(), "first_symbol")
            .first()
        )
        updated_label = F.when(
            F.col("first_symbol") == farthest.first_symbol, label
        ).otherwise(F.col("label"))
        labelled = labelled.withColumn("label", updated_label)
    return labelled


def liquidity_clusters(candles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Assign traded symbols to `num_clusters` non-empty clusters, capped at the number of distinct profiles."""
    profiles = materialize(trading_profiles(candles))
    distinct_profiles = profiles.groupBy("profile").agg(
        F.count("*").alias("symbols"), F.min("symbol").alias("first_symbol")
    )
    count = distinct_profiles.count()
    num_clusters = min(num_clusters, count)
    if num_clusters > 1:
        labelled = _fill_empty_clusters(
            materialize(_k_means_labels(distinct_profiles, count, num_clusters)),
            num_clusters,
        )
    else:
        labelled = distinct_profiles.withColumn("label", F.lit(0))
    return profiles.join(_add_centroid_distance(labelled), "profile").select(
        "symbol", "peak_hour", "cluster_id", "distance"
    )
