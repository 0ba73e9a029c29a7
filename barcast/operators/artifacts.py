"""Validate and summarize model artifacts (networks and scalers), and reconcile them with the registry."""

from pyspark.sql import DataFrame

from barcast.functions.literals import literal
from barcast.functions.numeric import all_finite, is_finite
from barcast.operators.frames import with_columns, with_columns_once, project
from barcast.operators.keyed import get_latest_per_key
from barcast.operators.registry import get_latest_versions
from barcast.schemas import FEATURES, VERSION_KEY

_LSTM_PARTS = ("w_ih", "w_hh", "b_ih", "b_hh")
_HEAD_PARTS = ("w", "b")


def _length(array_expr: str) -> str:
    return f"bigint(size({array_expr}))"


def _all_layers_valid(layers: str, params: tuple[str, ...], *rules: str) -> str:
    conditions = " AND ".join(
        [*rules, *(all_finite(f"layer.{param}") for param in params)]
    )
    return f"size({layers}) > 0 AND forall(transform({layers}, (layer, i) -> {conditions}), holds -> holds)"


def is_usable() -> str:
    """Return a SQL predicate for artifacts with complete, finite values, compatible layer shapes and one output."""
    gate_size = _length("layer.b_ih")
    lstm_input_size = f"IF(i = 0, size(feature_cols), {_length('get(lstm_layers, i - 1).b_ih')} DIV 4)"
    last_hidden_size = f"{_length('try_element_at(lstm_layers, -1).b_ih')} DIV 4"
    head_input_size = (
        f"IF(i = 0, {last_hidden_size}, {_length('get(head_layers, i - 1).b')})"
    )
    rules = [
        "sequence_length > 0",
        f"size(feature_cols) > 0 AND size(array_except(feature_cols, {literal(list(FEATURES))})) = 0",
        *(
            f"size({bound}) = size(feature_cols) AND {all_finite(bound)}"
            for bound in ("feature_min", "feature_max")
        ),
        *(is_finite(bound) for bound in ("target_min", "target_max")),
        _all_layers_valid(
            "lstm_layers",
            _LSTM_PARTS,
            f"{gate_size} > 0 AND {gate_size} % 4 = 0 AND size(layer.b_hh) = {gate_size}",
            f"size(layer.w_ih) = {gate_size} * {lstm_input_size} AND size(layer.w_hh) = {gate_size} * {gate_size} DIV 4",
        ),
        _all_layers_valid(
            "head_layers",
            _HEAD_PARTS,
            "size(layer.b) > 0",
            f"size(layer.w) = size(layer.b) * {head_input_size}",
        ),
        "size(try_element_at(head_layers, -1).b) = 1",
    ]
    return f"coalesce({' AND '.join(rules)}, false)"


def defect_reason() -> str:
    """Return a SQL expression for why an artifact cannot be served: 'no_scaler', 'unusable', or null if valid."""
    missing_bounds = " OR ".join(
        f"{name} IS NULL"
        for name in ("feature_min", "feature_max", "target_min", "target_max")
    )
    return f"CASE WHEN {missing_bounds} THEN 'no_scaler' WHEN NOT {is_usable()} THEN 'unusable' END"


def usable_models(artifacts: DataFrame) -> DataFrame:
    """Return servable artifacts. If `model_path` is present, keep only the greatest path per ticker and version."""
    usable = (
        with_columns_once(artifacts, is_usable=is_usable())
        .filter("is_usable")
        .drop("is_usable")
    )
    return (
        get_latest_per_key(usable, VERSION_KEY, ["model_path"]).drop("model_path")
        if "model_path" in usable.columns
        else usable
    )


def describe_models(models: DataFrame) -> DataFrame:
    """Summarize each model's architecture, with the count and absolute sum of its weights as a checksum."""
    layer_params = {"lstm_layers": _LSTM_PARTS, "head_layers": _HEAD_PARTS}
    weight_arrays = f"concat({', '.join(f'{layers}.{param}' for layers, params in layer_params.items() for param in params)})"
    return project(
        models,
        *VERSION_KEY,
        "sequence_length",
        n_features="size(feature_cols)",
        lstm_sizes="transform(lstm_layers, layer -> int(size(layer.b_ih) DIV 4))",
        head_sizes="transform(head_layers, layer -> size(layer.b))",
        n_weights=f"aggregate({weight_arrays}, 0L, (total, part) -> total + size(part))",
        weight_abs_sum=f"aggregate(flatten({weight_arrays}), 0D, (total, weight) -> total + abs(weight))",
        target_min="target_min",
        target_max="target_max",
    )


def audit_artifacts(records: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Reconcile registry records with artifacts, returning one `finding` per version present in either."""
    validated = with_columns(
        with_columns_once(artifacts, defect=defect_reason()), is_sound="defect IS NULL"
    )
    stored = project(
        get_latest_per_key(validated, VERSION_KEY, ["is_sound", "model_path"]),
        *VERSION_KEY,
        "defect",
        is_stored="true",
    )
    registered = project(
        records, *VERSION_KEY, "status", has_metrics="metrics IS NOT NULL"
    )
    latest_versions = project(get_latest_versions(records), *VERSION_KEY, serves="true")
    return project(
        registered.join(latest_versions, list(VERSION_KEY), "left").join(
            stored, list(VERSION_KEY), "full"
        ),
        *VERSION_KEY,
        finding="""CASE WHEN status IS NULL THEN 'unregistered'
                        WHEN status != 'completed' THEN 'not_completed'
                        WHEN is_stored IS NULL THEN 'no_artifact'
                        WHEN defect IS NOT NULL THEN defect
                        WHEN NOT has_metrics THEN 'no_metrics'
                        ELSE 'ok' END""",
        is_latest="serves IS NOT NULL",
    )
