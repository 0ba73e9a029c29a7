"""Batch functions for `mapInArrow`. Each input row holds one series, one network, or both."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import fields
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from barcast.network.fitting import FitSettings, Run, advance
from barcast.network.layers import Weights, predict, windows

_FORECAST_SCHEMA = pa.schema({"status": pa.string(), "predicted_price": pa.float64()})


def fit_batches(
    batches: Iterable[pa.RecordBatch],
    passthrough_cols: list[str],
    result_schema: pa.Schema,
    base_seed: int,
    budget_seconds: float,
) -> Iterator[pa.RecordBatch]:
    """Resume training each row from its `progress`. Failures are recorded in `error` and do not affect other rows.

    Up to `_company` consecutive rows with the same `_shape` are trained together.
    """
    for batch in batches:
        group_keys = zip(batch["_shape"].to_pylist(), batch["_company"].to_pylist())
        for (_, chunk_size), group in groupby(enumerate(group_keys), itemgetter(1)):
            for indices in batched((i for i, _ in group), chunk_size):
                results = pa.RecordBatch.from_pylist(
                    _fit_rows(batch, indices, base_seed, budget_seconds), result_schema
                )
                yield _concat_columns(
                    batch.slice(indices[0], len(indices)).select(passthrough_cols),
                    results,
                )


def count_prior_occurrences(values: pa.Array) -> pa.Array:
    """Return the number of earlier occurrences of the value at each position."""
    counters = defaultdict(count)
    return pa.array([next(counters[value]) for value in values.to_pylist()], pa.int64())


def score_batches(
    batches: Iterable[pa.RecordBatch], passthrough_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Add `outputs` by applying each row's network to every sliding window of its `x`."""
    for batch in batches:
        rows = zip(
            *(
                batch[name]
                for name in ("x", "sequence_length", "lstm_layers", "head_layers")
            )
        )
        outputs = [
            predict(_load_weights(*layers), windows(_to_matrix(x), length.as_py()))
            for x, length, *layers in rows
        ]
        yield batch.select(passthrough_cols).append_column(
            "outputs", pa.array(outputs, pa.list_(pa.float64()))
        )


def forecast_batches(
    batches: Iterable[pa.RecordBatch], passthrough_cols: list[str], features: list[str]
) -> Iterator:
    """Add `status` and `predicted_price` to each snapshot row. `features` gives the column order of `vectors`.

    Rows must be sorted by version. A version's `model` row, if any, must come first and is excluded from the output.
    """
    loaded_version, forecaster = None, None
    for batch in batches:
        results = []
        versions = zip(batch["ticker"].to_pylist(), batch["model_version"].to_pylist())
        for version, group in groupby(enumerate(versions), itemgetter(1)):
            indices = [i for i, _ in group]
            if batch["model"][indices[0]].is_valid:
                loaded_version = version
                forecaster = _Forecaster(batch["model"][indices.pop(0)], features)
            snapshots = [batch["vectors"][i] for i in indices]
            results += (
                forecaster.run(snapshots)
                if version == loaded_version
                else [{"status": "no_model"}] * len(indices)
            )
        inputs = batch.select(passthrough_cols).filter(batch["model"].is_null())
        yield _concat_columns(
            inputs, pa.RecordBatch.from_pylist(results, _FORECAST_SCHEMA)
        )


class _Forecaster:
    """Predicts prices from unscaled feature rows with a stored model. Scaling uses a range of 1 if min equals max."""

    def __init__(self, model: pa.StructScalar, features: list[str]):
        self.weights = _load_weights(model["lstm_layers"], model["head_layers"])
        self.length = model["sequence_length"].as_py()
        self.slots = [features.index(name) for name in model["feature_cols"].as_py()]
        low, high = (
            np.r_[model[f"feature_{bound}"].as_py(), model[f"target_{bound}"].as_py()]
            for bound in ("min", "max")
        )
        self.low = low
        self.span = np.where(high == low, 1, high - low)

    def run(self, snapshots: list[pa.ListScalar]) -> list[dict]:
        results = [
            {"status": "insufficient_history" if rows.is_valid else "no_snapshot"}
            for rows in snapshots
        ]
        eligible_indices = (
            i
            for i, rows in enumerate(snapshots)
            if rows.is_valid and len(rows) >= self.length
        )
        sequences = {
            i: _to_matrix(snapshots[i])[-self.length :, self.slots]
            for i in eligible_indices
        }
        if valid_indices := [
            i for i, sequence in sequences.items() if not np.isnan(sequence).any()
        ]:
            samples = np.stack(
                [
                    (sequences[i] - self.low[:-1]) / self.span[:-1]
                    for i in valid_indices
                ],
                axis=2,
            )
            for i, price in zip(
                valid_indices,
                predict(self.weights, samples) * self.span[-1] + self.low[-1],
            ):
                results[i] = {"status": "ok", "predicted_price": price}
        return results


def _fit_rows(
    batch: pa.RecordBatch, indices: Sequence[int], base_seed: int, budget_seconds: float
) -> list[dict]:
    """Train the given rows and return a result for each. On error, bisect recursively to isolate the failing row."""
    try:
        with np.errstate(all="ignore"):
            runs = [_resume_run(batch, i, base_seed) for i in indices]
            advance(runs, budget_seconds)
            resume_inputs = (
                {} if run.is_over else {"x": list(_to_matrix(batch["x"][i]))}
                for i, run in zip(indices, runs)
            )
            return [run.result() | inputs for run, inputs in zip(runs, resume_inputs)]
    except (ArithmeticError, MemoryError, ValueError) as error:
        if len(indices) == 1:
            return [{"error": f"{type(error).__name__}: {error}"}]
    mid = len(indices) // 2
    return _fit_rows(batch, indices[:mid], base_seed, budget_seconds) + _fit_rows(
        batch, indices[mid:], base_seed, budget_seconds
    )


def _resume_run(batch: pa.RecordBatch, row_idx: int, base_seed: int) -> Run:
    # Seed the RNG from only the base seed and ticker so that task retries are deterministic.
    digest = hashlib.sha256(
        f"{base_seed}:{batch['ticker'][row_idx].as_py()}".encode()
    ).digest()
    settings = FitSettings(
        **{
            field.name: batch[field.name][row_idx].as_py()
            for field in fields(FitSettings)
        }
    )
    run = Run(
        *_read_finite_inputs(batch, row_idx),
        settings,
        np.random.default_rng(int.from_bytes(digest, "big")),
    )
    if progress := batch["progress"][row_idx].as_py():
        run.restore(progress)
    return run


def _read_finite_inputs(
    batch: pa.RecordBatch, row_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    x = _to_matrix(batch["x"][row_idx])
    y = batch["y"][row_idx].values.to_numpy(zero_copy_only=False)
    names = [*batch["feature_cols"][row_idx].as_py(), "target"]
    invalid_cols = [
        name for name, values in zip(names, [*x.T, y]) if not np.isfinite(values).all()
    ]
    if invalid_cols:
        raise ValueError(f"missing or non-finite values in {', '.join(invalid_cols)}")
    return x, y


def _load_weights(lstm_layers: pa.ListScalar, head_layers: pa.ListScalar) -> Weights:
    return Weights.from_stored(
        _layers_to_numpy(lstm_layers), _layers_to_numpy(head_layers)
    )


def _to_matrix(rows: pa.ListScalar) -> np.ndarray:
    return rows.values.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _layers_to_numpy(layers: pa.ListScalar) -> list[dict]:
    return [
        {name: param.values.to_numpy() for name, param in layer.items()}
        for layer in layers
    ]


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        left.columns + right.columns, left.schema.names + right.schema.names
    )
