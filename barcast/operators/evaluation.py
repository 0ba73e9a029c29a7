"""Error metrics and diagnostics comparing actual prices (`y`) with forecasts (`y_hat`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barcast.functions.numeric import NOISE_TOLERANCE, is_finite, unscale_price
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.keyed import enrich_by_key, get_latest_per_key
from barcast.operators.series import DAILY
from barcast.operators.splits import assign_temporal_splits
from barcast.schemas import METRICS, SPLIT_KEY, VERSION_KEY

HOLDOUT_PREFIXES = {"validation": "val", "test": "test"}

# Absolute percentage error. The denominator falls back to 1 when the actual price is 0.
PERCENT_ERROR = "100 * abs((y - y_hat) / IF(y = 0, 1, y))"

# Naive baselines, each mapped to the column of the last input row that it uses as its forecast.
BASELINES = {"last_price": "adj_close", "ma5": "ma5"}


def compute_error_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    *,
    daily: bool = False,
    **extra_aggs: str,
) -> DataFrame:
    """Compute `n_samples`, the six metrics and any `extra_aggs` per key. Rows with a null `y` are not scored.

    Directional accuracy is the fraction of samples whose forecast and actual price fall on the same side of the mean
    actual price, `y_mean`. If `predictions` lacks that column, it is added with a window function for `daily` groups
    (at most one row per day) and with a salted join otherwise.
    """
    if "y_mean" in predictions.columns:
        with_mean = predictions
    elif daily:
        with_mean = with_columns(
            predictions, y_mean=f"avg(y) OVER (PARTITION BY {', '.join(keys)})"
        )
    else:
        with_mean = enrich_by_key(predictions, keys, y_mean="avg(y)")
    mse = "avg((y - y_hat) * (y - y_hat))"
    y_direction, y_hat_direction = (
        f"IF(abs({y} - y_mean) < {NOISE_TOLERANCE}, 0, signum({y} - y_mean))"
        for y in ("y", "y_hat")
    )
    return aggregate(
        with_mean,
        keys,
        n_samples="count(y)",
        **extra_aggs,
        mae="avg(abs(y - y_hat))",
        mse=mse,
        rmse=f"sqrt({mse})",
        mape=f"avg({PERCENT_ERROR})",
        r2=f"""CASE WHEN count(y) < 2 THEN NULL
                    WHEN max(y) - min(y) < {NOISE_TOLERANCE} THEN IF(max(abs(y - y_hat)) < {NOISE_TOLERANCE}, 1D, 0D)
                    ELSE 1 - try_divide({mse}, var_pop(y)) END""",
        directional_accuracy=f"avg(double({y_direction} = {y_hat_direction}))",
    )


def nest_splits(split_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine each key's validation and test rows into a single `metrics` struct."""
    split_exprs = [
        f"first(struct({', '.join(METRICS)})) FILTER (WHERE split_name = '{s}') AS {s}"
        for s in HOLDOUT_PREFIXES
    ]
    holdout = split_metrics.filter(f"split_name IN {tuple(HOLDOUT_PREFIXES)}")
    return aggregate(holdout, keys, metrics=f"struct({', '.join(split_exprs)})")


def flatten_metrics() -> dict[str, str]:
    """Return SQL expressions that flatten `metrics` into `val_*` and `test_*` columns, replacing NaN with null."""
    return {
        f"{prefix}_{metric}": f"nanvl(metrics.{split}.{metric}, NULL)"
        for split, prefix in HOLDOUT_PREFIXES.items()
        for metric in METRICS
    }


def compute_generalization_gap(split_metrics: DataFrame) -> DataFrame:
    """Compare validation and test metrics per version, measuring degradation with `rmse_ratio` and `r2_drop`."""
    return project(
        nest_splits(split_metrics, VERSION_KEY),
        *VERSION_KEY,
        **flatten_metrics(),
        rmse_ratio="try_divide(test_rmse, val_rmse)",
        r2_drop="val_r2 - test_r2",
    )


def unscale_outputs(outputs: DataFrame, scalers: DataFrame) -> DataFrame:
    """Return distinct, finite holdout samples with `y`, `y_hat` and the split mean `y_mean` converted back to prices.

    Versions without target bounds are excluded.
    """
    valid_scalers = scalers.filter(
        f"{is_finite('target_min')} AND {is_finite('target_max')}"
    )
    bounds = project(
        get_latest_per_key(valid_scalers, VERSION_KEY, ["model_path"]),
        *VERSION_KEY,
        "target_min",
        "target_max",
    )
    samples = outputs.filter(
        f"{is_finite('y_scaled')} AND {is_finite('y_hat_scaled')}"
    ).distinct()
    with_bounds = enrich_by_key(
        samples,
        SPLIT_KEY,
        lambda splits: splits.join(bounds, list(VERSION_KEY)),
        y_mean_scaled="avg(y_scaled)",
    )
    return project(
        with_bounds,
        *outputs.columns,
        **{name: unscale_price(f"{name}_scaled") for name in ("y", "y_hat", "y_mean")},
    )


def compute_prediction_ranges(samples: DataFrame) -> DataFrame:
    """Compute the min and max label and prediction per split, flagging splits with labels outside the scaler range."""
    range_aggs = {
        f"{name}_{bound}": f"double({bound}({name}))"
        for name in ("y_scaled", "y_hat_scaled", "y", "y_hat")
        for bound in ("min", "max")
    }
    return aggregate(
        samples,
        SPLIT_KEY,
        **range_aggs,
        label_out_of_range="bool_or(y_scaled < 0 OR y_scaled > 1)",
    )


def actual_vs_predicted(samples: DataFrame) -> DataFrame:
    """Return actual and predicted prices for plotting, with shared axis limits per split."""
    predictions = project(samples, *SPLIT_KEY, "sample_no", "y", "y_hat")
    return enrich_by_key(
        predictions,
        SPLIT_KEY,
        axis_min="min(least(y, y_hat))",
        axis_max="max(greatest(y, y_hat))",
    )


def compute_baseline_metrics(history: DataFrame, settings: DataFrame) -> DataFrame:
    """Evaluate the naive baselines on each ticker's holdout samples as a benchmark for trained models."""
    forecasts = with_columns(
        history, **{f"_{name}": DAILY.lag(column) for name, column in BASELINES.items()}
    )
    holdout = assign_temporal_splits(forecasts, settings).filter(
        "split_name != 'train'"
    )
    stack_args = ", ".join(f"'{name}', _{name}" for name in BASELINES)
    predictions = project(
        holdout,
        "ticker",
        "split_name",
        f"stack({len(BASELINES)}, {stack_args}) AS (baseline, y_hat)",
        y="target",
    )
    return compute_error_metrics(
        predictions, ["ticker", "split_name", "baseline"], daily=True
    )
