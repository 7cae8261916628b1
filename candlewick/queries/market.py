"""Market analytics reports on the loaded candles."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.analytics import (
    clustering,
    correlation,
    liquidity,
    models,
    rolling,
    rollups,
)
from candlewick.operators import star
from candlewick.queries.common import format_report
from candlewick.queries.marts import build_decimal_fact, build_decimal_versions
from candlewick.sources.dataset import read_table


def _read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_candles")


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll candles up to five-minute, hourly and daily intervals."""
    return format_report(rollups.candle_rollups(_read_candles(spark, data_dir)))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten symbols with the largest price moves in each hour."""
    return format_report(rollups.top_movers(_read_candles(spark, data_dir)))


def universe_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top twenty pairs by 24-hour volume, excluding pegged pairs and those with too little history."""
    return format_report(rollups.select_universe(_read_candles(spark, data_dir)))


def rolling_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-hour price, buying pressure, range and volatility for every candle."""
    return format_report(rolling.rolling_measures(_read_candles(spark, data_dir)))


def close_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-candle exponential moving averages of each symbol's close."""
    return format_report(rolling.close_moving_averages(_read_candles(spark, data_dir)))


def session_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's liquidity across trading sessions, overlap hours and weekends."""
    dim_date = star.dim_date(_read_candles(spark, data_dir))
    return format_report(
        liquidity.session_liquidity(
            build_decimal_fact(spark, data_dir), star.dim_time(spark), dim_date
        )
    )


def activity_by_symbol_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trading activity for each version of a symbol's trading rules."""
    versions = build_decimal_versions(spark, data_dir)
    return format_report(
        liquidity.activity_by_version(
            star.fact_rows(_read_candles(spark, data_dir), versions), versions
        )
    )


def quiet_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of each pair's periods without trades."""
    return format_report(liquidity.quiet_minutes(_read_candles(spark, data_dir)))


def minute_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each symbol's traded value per minute, as a basis for relative thresholds."""
    return format_report(
        liquidity.minute_volume_quantiles(_read_candles(spark, data_dir))
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five most correlated peers by hourly returns."""
    return format_report(correlation.correlated_peers(_read_candles(spark, data_dir)))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated symbols to show how diversified the tracked universe is."""
    return format_report(correlation.comovement_groups(_read_candles(spark, data_dir)))


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign symbols to four clusters by intraday trading profile."""
    return format_report(clustering.liquidity_clusters(_read_candles(spark, data_dir)))


def trade_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the hourly trade rate for the latest date, to distinguish low activity from a feed outage."""
    return format_report(models.trade_rate_forecast(_read_candles(spark, data_dir)))


def stream_fault_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a stream fault from market conditions for each minute of the latest date."""
    return format_report(
        models.stream_fault_risk(
            _read_candles(spark, data_dir), read_table(spark, data_dir, "raw_bars")
        )
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes on the latest date, which may indicate bad data."""
    return format_report(models.volume_anomalies(_read_candles(spark, data_dir)))
