"""Compare the analytics with brute-force reference implementations on small edge-case inputs."""

import numpy as np
import pandas as pd
import pytest

from candlewick.analytics import clustering, correlation, models, rolling, rollups
from candlewick.analytics.components import connected_components
from candlewick.queries import market, sql
from candlewick.queries.common import format_report
from tests.reports import assert_report_matches_sql, assert_same_rows, run_sql
from tests.rows import at, bars, candle, candles, frame, values


@pytest.fixture(scope="module")
def patchy_market(spark, tmp_path_factory):
    """Write candles for 40 symbols: three correlated groups, missing hours, duplicate and (near-)constant series."""
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(3, 60))
    returns = {
        f"S{n:02}": factors[n % 3] + rng.normal(scale=0.3 + n / 40, size=60)
        for n in range(34)
    }
    returns |= {
        "copy1": factors[0],
        "copy2": factors[0],
        "Ωcopy": factors[0],
        "inverse": -factors[0],
    }
    returns |= {
        "pegged": np.full(60, 0.1),
        "blip": np.where(np.arange(60) == 7, 3, 0.1),
    }
    rows = [
        candle(
            60 * hour + 50,
            symbol,
            open=100,
            close=f"{100 + pct_change:.6f}",
            trades=int(rng.random() > 0.3),
        )
        for symbol, series in returns.items()
        for hour, pct_change in enumerate(series[: 20 if symbol.endswith("7") else 60])
    ]
    data_dir = tmp_path_factory.mktemp("market")
    candles(spark, *rows).write.parquet(str(data_dir / "raw_candles.parquet"))
    return data_dir


@pytest.mark.parametrize("block_symbols", [7, 1000])
@pytest.mark.parametrize(
    "analysis", [correlation.correlated_peers, correlation.comovement_groups]
)
def test_tiled_correlation_matches_all_pairs_sql(
    spark, patchy_market, analysis, block_symbols
):
    result_df = analysis(
        spark.read.parquet(str(patchy_market / "raw_candles.parquet")),
        block_symbols=block_symbols,
    )
    assert_same_rows(
        format_report(result_df).toArrow(),
        run_sql(patchy_market, sql.read_statement(analysis.__name__)),
    )


def test_hour_chunking_and_outlier_date_do_not_affect_tiling_or_results(
    spark, patchy_market, monkeypatch, capsys
):
    monkeypatch.setattr(correlation, "CHUNK_HOURS", 7)
    outlier = candle(0, "S01", minute="1970-01-01 00:00:00", dt="1970-01-01")
    candles_df = spark.read.parquet(str(patchy_market / "raw_candles.parquet")).union(
        candles(spark, outlier)
    )
    returns_df = candles_df.where("trades > 0").selectExpr(
        "symbol", "minute", "double(close - open) / double(open) AS move"
    )
    returns = returns_df.toPandas().pivot(
        index="minute", columns="symbol", values="move"
    )
    matrix = returns.corr(
        lambda x, y: np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan,
        min_periods=12,
    )
    pairs = {
        pair: value for pair, value in matrix.stack().items() if pair[0] != pair[1]
    }

    peers_df = correlation.correlated_peers(candles_df, count=40, block_symbols=20)
    peers_df.explain(extended=True)
    assert "explode(sequence(0, 1," in capsys.readouterr().out
    assert {
        (row.symbol, row.peer): row.correlation for row in peers_df.collect()
    } == pytest.approx(pairs)

    adjacency = (matrix >= 0.7).to_numpy() | np.eye(len(matrix), dtype=bool)
    reachable = np.linalg.matrix_power(adjacency, len(matrix))
    expected = list(
        zip(
            matrix.index,
            matrix.index[reachable.argmax(axis=1)],
            reachable.sum(axis=1),
            adjacency.sum(axis=1) - 1,
        )
    )
    assert (
        values(
            correlation.comovement_groups(candles_df),
            "symbol",
            "group_symbol",
            "group_size",
            "links",
        )
        == expected
    )


def test_k_means_iterates_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_FIRST_ITERATIONS", 1)
    monkeypatch.setattr(clustering, "SEEDS", (1,))
    rows = [
        candle(60 * hour, f"S{n:03}", trades=n if hour else 200 - n)
        for n in range(1, 200)
        for hour in (0, 1)
    ]
    labels = np.array(
        [
            label
            for _, label in values(
                clustering.liquidity_clusters(candles(spark, *rows)),
                "symbol",
                "cluster_id",
            )
        ]
    )
    shares = np.arange(1, 200)
    distances = np.abs(
        shares[:, None] - [shares[labels == label].mean() for label in range(4)]
    )
    assert (distances[np.arange(199), labels] <= distances.min(axis=1) + 1e-9).all()


def test_connected_components_handles_long_chains(spark):
    nodes = np.random.default_rng(1).permutation(120)
    chains = [nodes[:100], nodes[100:]]
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])] + [
        {"a": 500, "b": 500}
    ]
    result_df = connected_components(frame(spark, {"a": "int", "b": "int"}, edges * 2))
    assert values(result_df, "node", "component") == sorted(
        (node, chain.min()) for chain in chains for node in chain
    )


def test_ema_matches_pandas_across_days_and_gaps(spark):
    rng = np.random.default_rng(5)
    minutes = [*range(3000), 5000, 9000, 9001, 20_000]
    closes = pd.Series(np.round(rng.lognormal(size=len(minutes)), 6))
    closes[1400] = 1e15
    history = [
        candle(minute, close=close)
        for minute, close in zip(minutes, closes, strict=True)
    ]
    flat = [candle(minute, "FLAT", close="0.1") for minute in minutes[::100]]
    averages = rolling.close_moving_averages(
        candles(spark, *history, *flat), spans=(2, 12, 5000)
    ).toPandas()
    by_symbol = dict(iter(averages.sort_values("minute").groupby("symbol")))
    for span in (2, 12, 5000):
        expected = closes.ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(by_symbol["AAA"][f"ema_{span}"], expected, rtol=1e-9)
        assert set(by_symbol["FLAT"][f"ema_{span}"]) == {0.1}


@pytest.mark.parametrize(
    "report",
    ["rolling_measures", "quiet_minutes", "candle_rollups", "missing_candle_runs"],
)
def test_window_reports_handle_gaps_and_edge_case_values(spark, tmp_path, report):
    rng = np.random.default_rng(9)
    minutes = rng.choice(3000, size=500, replace=False).tolist()
    volumes = ["0", "0", "0.1", "0.2", "-0.3"]
    rows = [
        candle(
            n,
            open=n % 7,
            high=n % 101,
            low=-(n % 53),
            volume=volumes[n % 5],
            trades=n % 9 // 6,
            dt=at().date(),
        )
        for n in minutes
    ]
    candles(spark, *rows, candle(0, "LONE")).write.parquet(
        str(tmp_path / "raw_candles.parquet")
    )
    assert_report_matches_sql(spark, tmp_path, report)


def test_universe_selection_requires_history_volume_and_price_range(spark):
    lows = {"EDGE": "0.995", "PEGGED": "0.995000000001", "TIED": "0.5"}
    rows = [
        candle(minute, symbol, high=1, low=low)
        for symbol, low in lows.items()
        for minute in (0, 1440)
    ]
    universe_df = rollups.select_universe(
        candles(spark, *rows, candle(1440, "NEW"), candle(0, "DORMANT"))
    )
    assert values(universe_df, "volume_rank", "symbol", "quote_volume_24h") == [
        (1, "EDGE", 42),
        (2, "TIED", 42),
    ]


def test_clusters_are_converged_and_reproducible(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    clusters = (
        market.liquidity_clusters(spark, data_dir)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    hourly_trades = (
        run_sql(
            data_root / "sf0.1",
            "SELECT symbol, hour(minute) AS hour, sum(trades)::DOUBLE AS n FROM raw_candles WHERE trades > 0 GROUP BY ALL",
        )
        .to_pandas()
        .pivot(index="symbol", columns="hour", values="n")
        .fillna(0)
    )
    profiles = hourly_trades.div(hourly_trades.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(clusters.cluster_id.unique()) == [0, 1, 2, 3]
    assert list(clusters.peak_hour) == list(profiles.idxmax(axis=1))
    np.testing.assert_allclose(clusters.distance, distances.min(axis=1), atol=1e-9)
    shuffled_df = spark.read.parquet(f"{data_dir}/raw_candles.parquet").repartition(5)
    assert values(
        clustering.liquidity_clusters(shuffled_df), "symbol", "cluster_id"
    ) == list(clusters.cluster_id.items())


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark, distinct):
    rows = [
        candle(60 * n, f"S{n}{scale}", trades=scale)
        for n in range(distinct)
        for scale in (1, 7)
    ]
    clusters_df = clustering.liquidity_clusters(
        candles(spark, *rows, candle(0, "IDLE", trades=0))
    )
    expected = [(f"S{n}{scale}", n, 0) for n in range(distinct) for scale in (1, 7)]
    assert values(clusters_df, "symbol", "cluster_id", "distance") == expected


def test_empty_k_means_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(
        clustering,
        "_k_means_labels",
        lambda points, *_: points.selectExpr("*", "0 AS label"),
    )
    clusters_df = clustering.liquidity_clusters(
        candles(spark, *[candle(60 * n, f"S{n}") for n in range(6)])
    )
    assert set(values(clusters_df, "cluster_id")) == {0, 1, 2, 3}


def test_forecast_matches_least_squares_fit_on_earlier_dates(spark, data_root):
    examples = run_sql(
        data_root / "sf0.01",
        """WITH hours AS (
               SELECT symbol, date_trunc('hour', minute) AS hour, ln(1 + sum(trades)) AS y FROM raw_candles GROUP BY ALL
           )
           SELECT a.y, 1 AS one, b.y AS y1, c.y AS y24, a.hour::DATE = (SELECT max(hour)::DATE FROM hours) AS held
           FROM hours a
           JOIN hours b ON b.symbol = a.symbol AND b.hour = a.hour - INTERVAL 1 HOUR
           JOIN hours c ON c.symbol = a.symbol AND c.hour = a.hour - INTERVAL 24 HOUR
           ORDER BY a.symbol, a.hour""",
    ).to_pandas()
    features = examples[["one", "y1", "y24"]]
    is_held_out = examples.held
    weights, *_ = np.linalg.lstsq(features[~is_held_out], examples.y[~is_held_out])
    forecast = (
        market.trade_rate_forecast(spark, str(data_root / "sf0.01"))
        .orderBy("symbol", "hour_start")
        .toPandas()
    )
    np.testing.assert_allclose(forecast.actual, examples.y[is_held_out], rtol=1e-12)
    np.testing.assert_allclose(
        forecast.predicted, features[is_held_out] @ weights, rtol=1e-9
    )


def test_forecast_skips_gaps_and_clamps_negative_counts_to_zero(spark):
    counts = {
        hour: hour * hour % 19 - 3 for hour in range(70) if hour not in (5, 30, 50)
    }
    y = {hour: np.log1p(max(count, 0)) for hour, count in counts.items()}
    features = {
        hour: [1, y[hour - 1], y[hour - 24]]
        for hour in y
        if hour - 1 in y and hour - 24 in y
    }
    held_out_hours = [
        hour
        for hour in features
        if at(minutes=60 * hour).date() == at(minutes=60 * 69).date()
    ]
    training_hours = [hour for hour in features if hour not in held_out_hours]
    weights, *_ = np.linalg.lstsq(
        [features[hour] for hour in training_hours],
        [y[hour] for hour in training_hours],
    )

    result_df = models.trade_rate_forecast(
        candles(spark, *[candle(60 * hour, trades=n) for hour, n in counts.items()])
    )
    assert values(result_df, "hour_start", "predicted") == [
        (
            at(minutes=60 * hour).replace(minute=0),
            pytest.approx(features[hour] @ weights),
        )
        for hour in held_out_hours
    ]


@pytest.mark.parametrize(
    "rates", [{"AAA": 7}, {"AAA": 7, "BBB": 50}], ids=["constant", "collinear"]
)
def test_forecast_is_null_without_unique_fit(spark, rates):
    rows = [
        candle(60 * hour, symbol, trades=rate)
        for symbol, rate in rates.items()
        for hour in range(60)
    ]
    assert set(
        values(models.trade_rate_forecast(candles(spark, *rows)), "predicted")
    ) == {None}


def test_fault_model_auc_is_comparable_to_trade_count_baseline(spark, data_root):
    def compute_auc(scores, is_faulty):
        return (scores.rank()[is_faulty].mean() - (is_faulty.sum() + 1) / 2) / (
            ~is_faulty
        ).sum()

    data_dir = str(data_root / "sf0.1")
    raw_df = spark.read.parquet(f"{data_dir}/raw_candles.parquet").select(
        "symbol", "minute", "trades"
    )
    scored = (
        market.stream_fault_model(spark, data_dir)
        .join(raw_df, ["symbol", "minute"])
        .toPandas()
    )
    assert scored.fault_probability.between(0, 1).all()
    baseline_auc = compute_auc(scored.trades, scored.is_faulty)
    assert (
        compute_auc(scored.fault_probability, scored.is_faulty) >= baseline_auc - 0.03
    )


def test_held_out_labels_do_not_leak_into_fault_model(spark):
    minutes = [*range(40), *range(1440, 1450)]
    exchange_df = candles(spark, *[candle(n, trades=n % 40) for n in minutes])

    def predict_fault_risk(streamed_minutes, held_out_error):
        errors = {
            n: held_out_error if n >= 1440 else int(n > 25 or n == 3)
            for n in streamed_minutes
        }
        streamed_df = bars(
            spark, *[candle(n, trades=n % 40 + error) for n, error in errors.items()]
        )
        return values(
            models.stream_fault_risk(exchange_df, streamed_df),
            "minute",
            "fault_probability",
        )

    assert predict_fault_risk(minutes, 0) == predict_fault_risk(minutes, 1)
    assert {risk for _, risk in predict_fault_risk(minutes[40:], 1)} == {None}
