"""Drift diagnostics for min-max scaling: prices and features outside the fitted range, and outliers."""

from pyspark.sql import DataFrame

from barcast.functions.literals import array, literal, struct
from barcast.functions.numeric import NOISE_TOLERANCE, QUANTILE_ACCURACY
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.series import DAILY
from barcast.schemas import INDICATORS, VERSION_KEY


def range_drift(samples: DataFrame) -> DataFrame:
    """Compare the labels in each holdout split with the ticker's training label range."""
    train_label = "IF(split_name = 'train', target, NULL)"
    with_bounds = with_columns(
        samples,
        **{
            f"train_{bound}": DAILY.whole(f"{bound}({train_label})")
            for bound in ("min", "max")
        },
    )
    split_stats = aggregate(
        with_bounds.filter("split_name != 'train' AND train_min IS NOT NULL"),
        ["ticker", "split_name"],
        n_samples="count(*)",
        n_outside="count_if(target < train_min OR target > train_max)",
        train_min="min(train_min)",
        train_max="max(train_max)",
        y_min="min(target)",
        y_max="max(target)",
    )
    return with_columns(
        split_stats,
        gap_min="y_min - train_min",
        gap_max="y_max - train_max",
        out_of_range="n_outside > 0",
    )


def scaler_leakage(training_sets: DataFrame) -> DataFrame:
    """Compute the fraction of each feature's fitted range that comes only from holdout rows.

    Scalers are fitted before the split, so they leak the validation and test extremes. `train_low` and `train_high`
    are the scaled bounds of the rows used by training samples; without leakage they would be 0 and 1.
    """
    values = "transform(x, vector -> vector[i])"
    train_values = f"slice({values}, 1, int(n_train) + sequence_length - 1)"
    feature_struct = struct(
        {
            "feature_no": "i",
            "feature_name": "name",
            "seen": train_values,
            "top": f"array_max({values})",
        }
    )
    return with_columns(
        project(
            training_sets,
            "ticker",
            f"inline(transform(feature_cols, (name, i) -> {feature_struct}))",
        ),
        train_low="array_min(seen)",
        train_high="array_max(seen)",
        leaked_share="top - (train_high - train_low)",
    ).drop("seen", "top")


def serving_range_drift(sequences: DataFrame) -> DataFrame:
    """Measure how far each scaled feature falls outside [0, 1] in each model's latest input sequence."""
    feature_struct = struct(
        {
            "feature_no": "i",
            "feature_name": "name",
            "scaled": "transform(x, vector -> vector[i])",
        }
    )
    features = project(
        sequences.filter("status = 'ok'"),
        *VERSION_KEY,
        f"inline(transform(feature_cols, (name, i) -> {feature_struct}))",
    )
    return with_columns(
        features,
        scaled_min="array_min(scaled)",
        scaled_max="array_max(scaled)",
        n_below=f"bigint(size(filter(scaled, value -> value < -{NOISE_TOLERANCE})))",
        n_above=f"bigint(size(filter(scaled, value -> value > 1 + {NOISE_TOLERANCE})))",
        out_of_range="n_below + n_above > 0",
    ).drop("scaled")


def compute_yearly_feature_quantiles(history: DataFrame) -> DataFrame:
    """Compute each indicator's exact min and max and approximate p01, p50 and p99 per year across all tickers.

    Indicators are aggregated in wide format before unpivoting, so the shuffle carries sketches instead of raw rows.
    """
    summaries = array(
        struct(
            {
                "indicator_name": literal(name),
                "n_values": f"count({name})",
                "min_value": f"min({name})",
                "quantiles": f"percentile_approx({name}, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY})",
                "max_value": f"max({name})",
            }
        )
        for name in INDICATORS
    )
    yearly_stats = aggregate(
        with_columns(history, bar_year="year(bar_date)"),
        ["bar_year"],
        summaries=summaries,
    )
    return project(
        project(yearly_stats, "bar_year", "inline(summaries)"),
        "bar_year",
        "indicator_name",
        "n_values",
        "min_value",
        p01="quantiles[0]",
        p50="quantiles[1]",
        p99="quantiles[2]",
        max_value="max_value",
    )
