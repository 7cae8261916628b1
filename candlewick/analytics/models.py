"""Models that train on earlier dates and score the latest date, which is held out from training."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import subtract_amounts, safe_divide
from candlewick.functions.times import floor_minutes, add_minutes, utc_date
from candlewick.operators.lookup import Lookup
from candlewick.operators.quantiles import exact_median
from candlewick.operators.reconciliation import compare_layers
from candlewick.sources.scratch import materialize

# Scales the median absolute deviation (MAD) to estimate a normal distribution's standard deviation.
MAD_TO_SIGMA = 1.4826
ANOMALY_SCORE = 2.5
MIN_TRAINING_MINUTES = 30

# Two predictors are treated as collinear when 1 - r^2 does not exceed this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12
_RIDGE_PENALTY = 0.001


def volume_anomalies(candles: DataFrame, min_score: float = ANOMALY_SCORE) -> DataFrame:
    """Return minutes on the latest date whose log quote volume has a robust z-score above `min_score`.

    Each symbol's baseline is its median and median absolute deviation, which are robust to earlier spikes.
    """
    latest_date = candles.agg(F.max("dt")).scalar()
    active_candles = candles.filter("quote_volume > 0").withColumn(
        "x", F.log("quote_volume")
    )
    history = materialize(
        active_candles.filter(F.col("dt") < latest_date).select("symbol", "dt", "x")
    )

    medians = exact_median(history, ["symbol"], "x", "center").filter(
        F.col("observations") >= MIN_TRAINING_MINUTES
    )
    medians = materialize(medians.drop("observations"))
    with_median = Lookup(medians, ["symbol"]).join(history, salt_by="dt")
    deviations = with_median.withColumn("deviation", F.expr("abs(x - center)"))
    baselines = Lookup(
        materialize(
            exact_median(deviations, ["symbol", "center"], "deviation", "spread")
        ),
        ["symbol"],
    )

    score = safe_divide(F.expr("x - center"), F.col("spread") * MAD_TO_SIGMA)
    scored = baselines.join(
        active_candles.filter(F.col("dt") == latest_date), salt_by="minute"
    ).withColumn("score", score)
    anomalies = scored.filter(F.col("score") > min_score)
    return anomalies.select(
        "symbol", "minute", "quote_volume", "center", "spread", "score"
    )


def _build_hourly_lag_features(candles: DataFrame) -> DataFrame:
    """Return each symbol's hourly log trade count (`actual`) with 1-hour and 1-day lags, dropping incomplete rows."""
    hourly_trades = candles.groupBy(
        "symbol", floor_minutes("minute", 60).alias("hour")
    ).agg(F.expr("log1p(greatest(sum(trades), 0)) AS y"))
    lag_minutes = {"actual": 0, "hour_before": 60, "day_before": 1440}
    lagged = hourly_trades.withColumn(
        "lag", F.explode(F.lit(list(lag_minutes.values())))
    )
    examples = lagged.groupBy(
        "symbol", add_minutes("hour", F.col("lag")).alias("hour_start")
    ).agg(
        *[
            F.expr(f"max(y) FILTER (WHERE lag = {lag}) AS {name}")
            for name, lag in lag_minutes.items()
        ]
    )
    return examples.dropna()


def trade_rate_forecast(candles: DataFrame) -> DataFrame:
    """Forecast hourly log trade counts for the latest date from their 1-hour and 1-day lags.

    One least-squares fit is pooled over all symbols. With two predictors it has a closed-form solution
    from covariances computed in a single aggregation. The forecast is null if the fit is not unique.
    """
    latest_date = candles.agg(utc_date(F.max("minute"))).scalar()
    examples = materialize(
        _build_hourly_lag_features(candles).withColumn(
            "is_held_out", utc_date("hour_start") == latest_date
        )
    )
    moments = examples.filter("NOT is_held_out").selectExpr(
        "avg(actual) AS mean_y",
        "avg(hour_before) AS mean_h",
        "avg(day_before) AS mean_d",
        "var_pop(hour_before) AS hh",
        "var_pop(day_before) AS dd",
        "covar_pop(hour_before, day_before) AS hd",
        "covar_pop(hour_before, actual) AS hy",
        "covar_pop(day_before, actual) AS dy",
        "min(hour_before) < max(hour_before) AND min(day_before) < max(day_before) AS both_vary",
    )
    coefficients = moments.filter(
        f"both_vary AND hh * dd - hd * hd > {_COLLINEARITY_TOLERANCE} * hh * dd"
    ).selectExpr(
        "*",
        "(hy * dd - dy * hd) / (hh * dd - hd * hd) AS per_h",
        "(dy * hh - hy * hd) / (hh * dd - hd * hd) AS per_d",
    )
    fit = coefficients.selectExpr(
        "struct(mean_y - per_h * mean_h - per_d * mean_d AS constant, per_h, per_d)"
    ).scalar()
    return (
        examples.filter("is_held_out")
        .withColumn("fit", fit)
        .selectExpr(
            "symbol",
            "hour_start",
            "actual",
            "fit.constant + fit.per_h * hour_before + fit.per_d * day_before AS predicted",
        )
    )


def _market_features() -> Column:
    """Build the feature array from the exchange's batch candle only, without any stream columns."""
    return F.array(
        F.expr("log1p(greatest(batch_trades, 0))"),
        F.expr("CAST(batch_trades <= 0 AS double)"),
        F.expr("log1p(greatest(batch_quote_volume, 0))"),
        F.expr("CAST(batch_high != batch_low AS double)"),
        F.log1p(
            F.abs(
                F.zeroifnull(
                    safe_divide(
                        subtract_amounts("batch_high", "batch_low"), "batch_high"
                    )
                )
            )
            * 10_000
        ),
    )


def stream_fault_risk(candles: DataFrame, stream_bars: DataFrame) -> DataFrame:
    """Predict the probability of a stream/batch mismatch for each minute of the latest reconciled date.

    A logistic regression is trained on earlier dates. The probability is null if there are none.
    """
    examples = materialize(
        compare_layers(candles, stream_bars).select(
            "symbol",
            "minute",
            "dt",
            F.expr("verdict != 'exact' AS is_faulty"),
            _market_features().alias("conditions"),
        )
    )
    is_held_out = F.col("dt") == examples.agg(F.max("dt")).scalar()
    training_df = examples.filter(~is_held_out).select(
        array_to_vector(F.col("conditions")).alias("features"),
        F.col("is_faulty").cast("double").alias("label"),
    )
    (fault_rate,) = training_df.agg(F.avg("label")).first()
    if fault_rate in (None, 0, 1):
        probability = F.lit(fault_rate).cast("double")
    else:
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-9).fit(training_df)
        terms = [
            F.col("conditions")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        ]
        # Round away floating-point noise from the nondeterministic order of gradient aggregation.
        probability = F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), 6)
    return examples.filter(is_held_out).select(
        "symbol", "minute", "is_faulty", probability.alias("fault_probability")
    )
