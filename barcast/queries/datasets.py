"""Queries that load ticker settings and build training samples from the feature history."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import drift, sequences, splits
from barcast.operators.features import build_labelled_features
from barcast.operators.frames import aggregate, project
from barcast.operators.training import training_sets
from barcast.queries.market import RESEARCH_RELEVANCE_FILTER, MarketData


def settings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the settings files into a typed table with defaults and a validity flag."""
    return MarketData(spark, data_dir).settings()


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ticker with a list entry, settings or bars is ready for training, and the reason if not."""
    market = MarketData(spark, data_dir)
    row_counts = aggregate(
        build_labelled_features(market.bars()),
        ["ticker"],
        n_rows="count_if(is_complete)",
    )
    return splits.check_training_readiness(
        market.tickers(), market.settings(), row_counts, how="full"
    )


def filter_impact(
    spark: SparkSession,
    data_dir: str,
    relevance: splits.RelevanceFilter = RESEARCH_RELEVANCE_FILTER,
) -> DataFrame:
    """Report how much history is dropped by the minimum price filter and then the minimum date filter."""
    return splits.compute_filter_impact(
        MarketData(spark, data_dir).history(), relevance
    )


def training_window(
    spark: SparkSession,
    data_dir: str,
    relevance: splits.RelevanceFilter = RESEARCH_RELEVANCE_FILTER,
) -> DataFrame:
    """Return each ticker's recent history rows that pass the relevance filter."""
    window_rows = splits.select_training_window(
        *_load_history_and_settings(spark, data_dir), relevance
    )
    return project(window_rows, "ticker", "bar_date", "row_no", "adj_close", "target")


def prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's full training history with row numbers, excluding columns dropped by its settings."""
    return splits.prepare_history(*_load_history_and_settings(spark, data_dir))


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first and last training rows, excluding columns dropped by its settings."""
    return splits.history_preview(*_load_history_and_settings(spark, data_dir))


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit min-max scalers on each ticker's configured features and target, and return the bounds."""
    return sequences.explode_scaler_bounds(
        sequences.fit_scalers(*_load_history_and_settings(spark, data_dir))
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and label of each history row, scaled per ticker."""
    return sequences.explode_scaled_rows(
        sequences.scale_history(*_load_history_and_settings(spark, data_dir))
    )


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all sliding-window input sequences with their labels."""
    return sequences.build_sliding_sequences(
        sequences.scale_history(*_load_history_and_settings(spark, data_dir))
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples chronologically to the training, validation and test splits."""
    samples = splits.assign_temporal_splits(
        *_load_history_and_settings(spark, data_dir)
    )
    return project(samples, "ticker", "sample_no", "bar_date", "split_name", "target")


def range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether held-out prices fall outside the training range."""
    return drift.range_drift(temporal_split(spark, data_dir))


def scaler_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each feature's fitted scaler range that leaked from held-out rows."""
    return drift.scaler_leakage(
        training_sets(*_load_history_and_settings(spark, data_dir))
    )


def _load_history_and_settings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    market = MarketData(spark, data_dir)
    return market.history(), market.settings()
