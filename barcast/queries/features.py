"""Queries for technical indicators and feature tables on daily bars."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import indicators
from barcast.operators.drift import compute_yearly_feature_quantiles
from barcast.operators.features import add_target, prediction_features
from barcast.operators.frames import project
from barcast.queries.market import MarketData
from barcast.schemas import BAR_KEY


def indicator_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain, loss and the relative strength index (RSI) over 7 and 14 bars."""
    return _compute_daily_indicator(spark, data_dir, indicators.rsi())


def indicator_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages, MACD line, signal line and histogram."""
    return _compute_daily_indicator(spark, data_dir, indicators.macd())


def indicator_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short-term moving averages and the price's distance from them."""
    return _compute_daily_indicator(spark, data_dir, indicators.moving_averages())


def indicator_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-bar and 3-bar returns and the rate of change."""
    return _compute_daily_indicator(spark, data_dir, indicators.returns())


def indicator_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-bar and 10-bar rolling volatility and their ratio."""
    return _compute_daily_indicator(spark, data_dir, indicators.volatility())


def indicator_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume relative to its 20-bar and 5-bar moving averages."""
    return _compute_daily_indicator(spark, data_dir, indicators.volume_ratios())


def indicator_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands and the price's position between them."""
    return _compute_daily_indicator(spark, data_dir, indicators.bollinger())


def indicator_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic oscillator %K over 5 bars."""
    return _compute_daily_indicator(spark, data_dir, indicators.stochastic())


def indicator_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opening gap."""
    return _compute_daily_indicator(spark, data_dir, indicators.opening_gap())


def forward_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's target at the 1-bar and 5-bar horizons."""
    prices = project(MarketData(spark, data_dir).bars(), *BAR_KEY, "adj_close")
    return add_target(add_target(prices), horizon=5, name="target_5").drop(
        "target_5_date"
    )


def features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table of bars, indicators and the next-price target, keeping only complete rows."""
    return MarketData(spark, data_dir).history()


def features_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prediction table of all bars and their indicators, with missing values filled."""
    return prediction_features(MarketData(spark, data_dir).bars())


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly quantiles of each indicator across all tickers."""
    return compute_yearly_feature_quantiles(MarketData(spark, data_dir).history())


def _compute_daily_indicator(
    spark: SparkSession, data_dir: str, indicator: indicators.Indicator
) -> DataFrame:
    enriched_bars = indicators.add_indicators(
        MarketData(spark, data_dir).bars(), [indicator]
    )
    return project(enriched_bars, *BAR_KEY, *indicator.columns)
