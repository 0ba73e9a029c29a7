"""Step-by-step Python versions of what the library computes in bulk."""

import math
import statistics
from collections.abc import Sequence

from barcast.schemas import FEATURES


def exponential_average(values: Sequence[float], weight: float) -> list[float]:
    averages = [values[0]]
    for value in values[1:]:
        averages.append((1 - weight) * averages[-1] + weight * value)
    return averages


def rsi(prices: Sequence[float], period: int) -> list[float]:
    changes = [0.0, *(after - before for before, after in zip(prices, prices[1:]))]
    gains = exponential_average([max(change, 0) for change in changes], 1 / period)
    losses = exponential_average([max(-change, 0) for change in changes], 1 / period)
    return [
        100 - 100 / (1 + gain / loss) if loss else 50.0
        for gain, loss in zip(gains, losses)
    ]


def macd_histogram(
    prices: Sequence[float], fast: int = 12, slow: int = 26, signal: int = 9
) -> list[float]:
    fast_line, slow_line = (
        exponential_average(prices, 2 / (span + 1)) for span in (fast, slow)
    )
    line = [a - b for a, b in zip(fast_line, slow_line)]
    return [a - b for a, b in zip(line, exponential_average(line, 2 / (signal + 1)))]


def network_output(model: dict, sequence: Sequence[Sequence[float]]) -> float:
    """A stored network applied to one scaled sequence."""

    def affine(
        matrix: list[float], bias: list[float], vector: Sequence[float]
    ) -> list[float]:
        width = len(vector)
        return [
            math.sumprod(matrix[n * width : (n + 1) * width], vector) + b
            for n, b in enumerate(bias)
        ]

    def sigmoid(z: float) -> float:
        return 1 / (1 + math.exp(min(-z, 700)))

    for layer in model["lstm_layers"]:
        units = len(layer["b_ih"]) // 4
        h, c, outputs = [0.0] * units, [0.0] * units, []
        for x in sequence:
            parts = affine(layer["w_ih"], layer["b_ih"], x), affine(
                layer["w_hh"], layer["b_hh"], h
            )
            z = [a + b for a, b in zip(*parts)]
            i, f, g, o = (z[n * units : (n + 1) * units] for n in range(4))
            c = [
                sigmoid(f[n]) * c[n] + sigmoid(i[n]) * math.tanh(g[n])
                for n in range(units)
            ]
            h = [sigmoid(o[n]) * math.tanh(c[n]) for n in range(units)]
            outputs.append(h)
        sequence = outputs
    values = sequence[-1]
    for n, layer in enumerate(model["head_layers"]):
        values = affine(
            layer["w"], layer["b"], [max(value, 0) for value in values] if n else values
        )
    return values[0]


def price(model: dict, rows: Sequence[dict]) -> float | None:
    """A stored model's price for the last of some feature rows; None if they are too few or incomplete."""
    raw = [
        [row[FEATURES[name]] for name in model["feature_cols"]]
        for row in rows[-model["sequence_length"] :]
    ]
    if len(raw) < model["sequence_length"] or any(None in vector for vector in raw):
        return None
    bounds = list(zip(model["feature_min"], model["feature_max"]))
    scaled = [
        [
            (value - low) / (high - low or 1)
            for value, (low, high) in zip(vector, bounds)
        ]
        for vector in raw
    ]
    return (
        network_output(model, scaled) * (model["target_max"] - model["target_min"] or 1)
        + model["target_min"]
    )


def history_errors(
    model: dict, history: Sequence[dict], numbers: Sequence[int]
) -> dict[str, float]:
    """The metrics of a stored model on the samples that the given history rows label."""
    actual = [history[n]["target"] for n in numbers]
    forecast = [price(model, history[:n]) for n in numbers]
    errors = [y - y_hat for y, y_hat in zip(actual, forecast)]
    mean = statistics.fmean(actual)
    mse = statistics.fmean(error**2 for error in errors)
    return {
        "mae": statistics.fmean(map(abs, errors)),
        "mse": mse,
        "rmse": math.sqrt(mse),
        "mape": 100
        * statistics.fmean(abs(error / (y or 1)) for error, y in zip(errors, actual)),
        "r2": 1 - mse / (statistics.pvariance(actual) or mse),
        "directional_accuracy": statistics.fmean(
            (y > mean) == (y_hat > mean) for y, y_hat in zip(actual, forecast)
        ),
    }
