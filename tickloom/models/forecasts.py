"""Out-of-sample forecasts for a test day, trained on earlier data.

To avoid leakage, features never look ahead and training excludes labels from the test day.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    timestamp_lit,
    add_micros,
    slot_index,
    slot_start,
)
from tickloom.functions.values import sum_where
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import Series, row_number, running_sum
from tickloom.operators.trades import minute_series, trade_series
from tickloom.runtime import materialize

_LOOKBACK_MINUTES = (2, 8, 32)
# Pseudo-count: the number of observations a symbol or pattern needs to outweigh the global prior.
_PRIOR_WEIGHT = 5
# One basis point; keeps log arguments and bounds away from zero.
_MIN_MOVE = 1e-4
_TICKS_IN_PATTERN = 3


def last_ingestion_day(log: DataFrame) -> Column:
    """Return the start of the UTC day of the log's latest write."""
    return slot_start(
        timestamp_lit(log.agg(F.max(F.unix_micros("ingestion_ts"))).first()[0] or 0),
        DAY,
    )


def _is_on_day(time_col: str, day: Column) -> Column:
    return (F.col(time_col) >= day) & (F.col(time_col) < add_micros(day, DAY))


def _fit_ridge(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression.

    Falls back to the first feature if there is no training data.
    """
    feature_cols = [f"feature_{i}" for i in range(len(features))]
    train_df = examples.select(*features, label).toDF(*feature_cols, "label")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return features[0] if min_label is None else F.lit(min_label)
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(vectors)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def forecast_activity(trades: DataFrame, test_day: Column) -> DataFrame:
    """Forecast each symbol's next-minute trade count for every traded minute of the test day.

    The log count is regressed on the symbol's recent counts and on its cumulative share of trades
    multiplied by the current market-wide trade count.
    """
    minute = F.col("minute")
    count = F.col("trade_count")
    is_closing = F.pmod(F.unix_micros("trade_ts"), F.lit(MINUTE)) >= 45 * SECOND
    minute_counts = materialize(
        trades.groupBy("symbol", slot_index("trade_ts", MINUTE).alias("minute")).agg(
            F.count("*").alias("trade_count"),
            F.count_if(is_closing).alias("closing_count"),
        )
    )
    market_counts = minute_counts.groupBy(minute).agg(F.sum(count).alias("pace"))
    market = Series.of(market_counts, [], ["minute"]).scan(
        market_so_far=running_sum("pace")
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def sum_counts(start: int, end: int) -> Column:
            return F.zeroifnull(F.sum(count).over(window.rangeBetween(start, end)))

        rates = {f"rate_{n}": sum_counts(-n, -1) / n for n in _LOOKBACK_MINUTES}
        return {"next_count": sum_counts(1, 1), **rates}

    history = (
        Series.of(minute_counts, ["symbol"], ["minute"])
        .scan(so_far=running_sum(count))
        .rolling(max(_LOOKBACK_MINUTES), 1, build_window_columns)
    )
    examples = materialize(join_lookup(history.rows, market.rows, ["minute"]))
    baseline = F.log1p(
        (F.col("so_far") - count) / F.col("market_so_far") * F.col("pace")
    )
    rates = [F.log1p(f"rate_{n}") for n in _LOOKBACK_MINUTES]
    features = [
        F.log1p(count),
        F.log1p("closing_count"),
        baseline,
        baseline * F.log1p(count),
        *rates,
    ]
    train_df = examples.where(minute + 1 < slot_index(test_day, MINUTE))
    forecast = F.expm1(
        F.greatest(_fit_ridge(train_df, features, F.log1p("next_count")), F.lit(0.0))
    )
    return examples.select(
        "symbol",
        F.timestamp_micros(minute * MINUTE).alias("minute_start"),
        count,
        "next_count",
        forecast.alias("predicted_count"),
    ).where(_is_on_day("minute_start", test_day))


def forecast_volatility(
    returns: DataFrame, test_day: Column, coverage: float = 0.95
) -> DataFrame:
    """Forecast an upper bound on each absolute return of the test day at the given ``coverage``.

    The log absolute return is regressed on the symbol's rolling and long-run mean absolute returns.
    The bound is that estimate times a factor calibrated to reach ``coverage`` on the training days.
    """
    abs_return = F.col("abs_return")
    is_train = F.col("minute_start") < test_day
    series = minute_series(returns.withColumn("abs_return", F.abs("log_return")))

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"mean_{n}": F.avg(abs_return).over(window.rowsBetween(-n, -1))
            for n in _LOOKBACK_MINUTES
        }

    prior_mean = (
        series.rows.where(is_train).agg(F.avg(abs_return)).first()[0] or _MIN_MOVE
    )
    examples = materialize(
        series.scan(so_far=running_sum(abs_return), return_no=row_number())
        .rolling(max(_LOOKBACK_MINUTES), 0, build_window_columns)
        .rows
    )
    long_run_mean = (F.col("so_far") - abs_return + _PRIOR_WEIGHT * prior_mean) / (
        F.col("return_no") - 1 + _PRIOR_WEIGHT
    )
    means = [
        long_run_mean,
        *(F.coalesce(f"mean_{n}", long_run_mean) for n in _LOOKBACK_MINUTES),
    ]
    train_df = examples.where(is_train)
    features = [F.log(mean + _MIN_MOVE) for mean in means]
    scale = F.exp(_fit_ridge(train_df, features, F.log(abs_return + _MIN_MOVE)))
    factor = (
        train_df.agg(F.percentile_approx(abs_return / scale, coverage)).first()[0]
        or 1.0
    )
    return examples.where(_is_on_day("minute_start", test_day)).select(
        "symbol", "minute_start", abs_return, (factor * scale).alias("predicted_bound")
    )


def predict_tick_direction(trades: DataFrame, test_day: Column) -> DataFrame:
    """Predict the uptick probability for each test-day trade that is followed by a price change.

    Because of bid-ask bounce, how a price compares with the last few is predictive of the next
    move. The model is the smoothed uptick frequency after each such pattern.
    """
    price = F.col("price")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        signs = [
            F.zeroifnull(F.signum(price - F.lag(price, offset + 1).over(window)))
            * 3**offset
            for offset in range(_TICKS_IN_PATTERN)
        ]
        return {
            "pattern": sum(signs).cast("int"),
            "next_price": F.lead(price).over(window),
            "next_ts": F.lead("trade_ts").over(window),
        }

    # Build both splits in one pass: training rows collapse into counts, test rows keep their key.
    test_key = F.when(_is_on_day("trade_ts", test_day), F.struct("write_id", "symbol"))
    examples = materialize(
        trade_series(trades)
        .rolling(_TICKS_IN_PATTERN, 1, build_window_columns)
        .rows.where(F.col("next_price") != price)
        .where(test_key.isNotNull() | (F.col("next_ts") < test_day))
        .groupBy(
            test_key.alias("asked"),
            "pattern",
            (F.col("next_price") > price).alias("went_up"),
        )
        .count()
    )
    smoothed_upticks = sum_where(F.col("went_up"), "count") + _PRIOR_WEIGHT
    # Small enough to broadcast: at most one row for each of the 27 patterns.
    model = (
        examples.where(F.col("asked").isNull())
        .groupBy("pattern")
        .agg((smoothed_upticks / (F.sum("count") + 2 * _PRIOR_WEIGHT)).alias("chance"))
    )
    return (
        examples.where(F.col("asked").isNotNull())
        .join(F.broadcast(model), "pattern", "left")
        .select(
            "asked.*",
            "went_up",
            F.coalesce("chance", F.lit(0.5)).alias("up_probability"),
        )
    )
