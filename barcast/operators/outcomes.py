"""Evaluate served forecasts against actual prices."""

from pyspark.sql import DataFrame

from barcast.functions.numeric import QUANTILE_ACCURACY, is_finite
from barcast.operators.evaluation import PERCENT_ERROR, compute_error_metrics
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.keyed import enrich_by_key, get_latest_per_key
from barcast.operators.series import Series
from barcast.schemas import FORECAST_KEY, METRICS, VERSION_KEY, WRITE_ORDER


def get_current_forecasts(writes: DataFrame) -> DataFrame:
    """Return the latest cache write for each ticker, version and prediction date."""
    return get_latest_per_key(writes, FORECAST_KEY, WRITE_ORDER)


def match_forecast_outcomes(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Match each forecast with its ticker's first bar on or after the prediction date, with no limit on the gap."""
    matched_df = add_next_session(
        project(forecasts, *FORECAST_KEY, "predicted_price"), bars
    )
    return with_columns(matched_df, price_error="actual_price - predicted_price")


def add_next_session(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the `actual_date` and `actual_price` of the ticker's first bar on or after each `prediction_date`.

    This forward as-of join sorts the union of bars and distinct prediction dates, so a ticker has at most two rows
    per calendar day regardless of its forecast count. This avoids the row explosion of a range join.
    """
    sessions_df = project(
        bars,
        "ticker",
        prediction_date="bar_date",
        actual_date="bar_date",
        actual_price="adj_close",
    )
    descending_series = Series(
        ("ticker",), ("prediction_date DESC", "actual_date NULLS LAST")
    )

    def find_next_session(dates_df: DataFrame) -> DataFrame:
        union_df = with_columns(dates_df, is_forecast_day="true").unionByName(
            sessions_df, allowMissingColumns=True
        )
        backfill_exprs = {
            name: descending_series.running(f"last({name}, true)")
            for name in ("actual_date", "actual_price")
        }
        return with_columns(union_df, **backfill_exprs).filter("is_forecast_day")

    matched_df = enrich_by_key(
        forecasts, ["ticker", "prediction_date"], find_next_session, "model_version"
    )
    return project(matched_df, *forecasts.columns, "actual_date", "actual_price")


def compute_forecast_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute error metrics for each model version over the forecasts it served."""
    metrics_df = compute_error_metrics(
        _to_scoring_pairs(outcomes),
        VERSION_KEY,
        daily=True,
        n_forecasts="count(*)",
        last_prediction_date="max(prediction_date)",
    )
    return project(
        metrics_df,
        *VERSION_KEY,
        "n_forecasts",
        "n_samples AS n_scored",
        "last_prediction_date",
        *METRICS,
    )


def compute_monthly_error_quantiles(outcomes: DataFrame) -> DataFrame:
    """Compute the exact MAPE and approximate p50, p90 and p99 percentage errors of scored forecasts per month."""
    scored_df = _to_scoring_pairs(outcomes).filter("y IS NOT NULL")
    monthly_df = aggregate(
        project(
            scored_df,
            month_start="trunc(prediction_date, 'month')",
            error=PERCENT_ERROR,
        ),
        ["month_start"],
        n_values="count(*)",
        mape="avg(error)",
        quantiles=f"percentile_approx(error, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return with_columns(
        monthly_df, p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
    ).drop("quantiles")


def _to_scoring_pairs(outcomes: DataFrame) -> DataFrame:
    """Add `y` (actual) and `y_hat` (predicted). `y` is null for a forecast that cannot be scored."""
    return with_columns(
        outcomes,
        y=f"IF({is_finite('predicted_price')}, actual_price, NULL)",
        y_hat="predicted_price",
    )
