"""Model inputs: feature vectors, min-max scaling and sliding-window sequences.

Feature lists and sequence lengths vary by ticker, which a window frame cannot express. Each daily series is therefore
packed into a single row of arrays and sliced there. The calendar bounds the row size: about 60 kB per year of bars.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barcast.functions.literals import array, literal, struct
from barcast.functions.numeric import NOISE_TOLERANCE, scale, span
from barcast.operators.frames import aggregate, with_columns, with_columns_once, project
from barcast.schemas import FEATURES

# Zero-based index of each `feature_cols` entry in a packed vector.
_FEATURE_INDICES = f"transform(feature_cols, name -> int(array_position({literal(list(FEATURES))}, name)) - 1)"


def pack_series(
    features: DataFrame, keys: Sequence[str] = ("ticker",), **aggregates: str
) -> DataFrame:
    """Collect each series into one row: `n_rows` and date-ordered `dates`, full feature `vectors` and any `targets`.

    If the input holds only the tail of a series, `series_rows` supplies the full series length.
    """
    fields = {"dates": "bar_date", "vectors": array(_vector_elements(features))}
    if "target" in features.columns:
        fields["targets"] = "target"
    n_rows = "max(series_rows)" if "series_rows" in features.columns else "count(*)"
    packed = aggregate(
        features,
        keys,
        _rows=f"sort_array(collect_list({struct(fields)}))",
        n_rows=n_rows,
        **aggregates,
    )
    arrays = {name: f"_rows.{name}" for name in fields}
    # Spark's size estimate counts every array as one element, so without the hint it might broadcast these rows.
    return project(packed, *keys, *aggregates, "n_rows", **arrays).hint("merge")


def fit_scalers(
    history: DataFrame, settings: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Pack the history of each ticker with valid settings, join those settings and compute min-max scaler bounds.

    The bounds are `feature_min` and `feature_max`, in `feature_cols` order, plus `target_min` and `target_max`.
    """
    bounds = {
        "_lows": array(f"min({value})" for value in _vector_elements(history)),
        "_highs": array(f"max({value})" for value in _vector_elements(history)),
        "target_min": "min(target)",
        "_target_high": "max(target)",
    }
    packed = pack_series(history, keys, **bounds).join(
        settings.filter("is_valid").drop("is_valid"), list(keys)
    )
    fitted = with_columns_once(
        packed,
        feature_min=f"transform({_FEATURE_INDICES}, slot -> _lows[slot])",
        feature_max=f"transform({_FEATURE_INDICES}, slot -> {_upper_bound('_lows[slot]', '_highs[slot]')})",
        target_max=_upper_bound("target_min", "_target_high"),
    )
    return fitted.drop("_lows", "_highs", "_target_high")


def scale_vectors(packed: DataFrame) -> DataFrame:
    """Replace `vectors` with `x`: the `feature_cols` in order, min-max scaled by the row's bounds without clipping."""
    spans = f"zip_with(feature_min, feature_max, (low, high) -> {span('low', 'high')})"
    prepared = with_columns_once(packed, _slots=_FEATURE_INDICES, _spans=spans)
    x = "transform(vectors, vector -> transform(_slots, (slot, i) -> (vector[slot] - feature_min[i]) / _spans[i]))"
    return with_columns(prepared, x=x).drop("vectors", "_slots", "_spans")


def scale_history(
    history: DataFrame, settings: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Run `fit_scalers` and apply the scalers, producing scaled inputs `x` and scaled labels `y`."""
    labels = (
        f"transform(targets, label -> {scale('label', 'target_min', 'target_max')})"
    )
    return with_columns(scale_vectors(fit_scalers(history, settings, keys)), y=labels)


def explode_scaler_bounds(scalers: DataFrame) -> DataFrame:
    """Return the scaler bounds in long format, with one row per ticker and scaled column."""

    def bounds_struct(
        role: str, index: str, name: str, data_min: str, data_max: str
    ) -> str:
        field_names = (
            "scaler_role",
            "feature_no",
            "feature_name",
            "data_min",
            "data_max",
        )
        return struct(
            dict(zip(field_names, (literal(role), index, name, data_min, data_max)))
        )

    feature = bounds_struct("feature", "i", "name", "feature_min[i]", "feature_max[i]")
    target = bounds_struct("target", "0", "target_col", "target_min", "target_max")
    entries = f"array_append(transform(feature_cols, (name, i) -> {feature}), {target})"
    return project(scalers, "ticker", f"inline({entries})")


def explode_scaled_rows(scaled: DataFrame) -> DataFrame:
    """Explode the output of `scale_history` into one row per bar."""
    return project(
        scaled,
        "ticker",
        "inline(arrays_zip(dates, x, y)) AS (bar_date, features, target_scaled)",
    )


def build_sliding_sequences(scaled: DataFrame) -> DataFrame:
    """Explode `scale_history` output into samples of `sequence_length` consecutive vectors and the next row's label.

    Each row's label is the following bar's price, so the model predicts the price two bars after its last input.
    The output is `sequence_length` times the input size and is never shuffled; training slices the windows as views.
    """
    eligible = scaled.filter("n_rows > sequence_length")
    downcast = with_columns_once(
        eligible,
        vectors="CAST(x AS array<array<float>>)",
        labels="CAST(y AS array<float>)",
    )
    return project(
        with_columns(
            downcast, i="explode(sequence(0, size(dates) - sequence_length - 1))"
        ),
        "ticker",
        sample_no="bigint(i)",
        bar_date="dates[i + sequence_length]",
        first_date="dates[i]",
        x="slice(vectors, i + 1, sequence_length)",
        y="labels[i + sequence_length]",
    )


def _vector_elements(features: DataFrame) -> list[str]:
    """Return the SQL expressions for a packed vector's elements, using null for missing feature columns."""
    return [
        f"double({column if column in features.columns else 'NULL'})"
        for column in FEATURES.values()
    ]


def _upper_bound(low: str, high: str) -> str:
    """Set the upper bound to the lower one for a near-constant column, to avoid amplifying floating-point noise."""
    return f"IF({high} - {low} < {NOISE_TOLERANCE}, {low}, {high})"
