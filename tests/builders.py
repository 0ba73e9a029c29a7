"""Builders for small synthetic test inputs."""

import itertools
import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.schemas import TABLE_SCHEMAS, to_ddl

FIRST_DAY = date(2024, 1, 1)
_ids = itertools.count(1)


def day(n: int) -> date:
    return FIRST_DAY + timedelta(n)


def at_hour(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or an input table name; missing fields are null."""
    spark_schema = StructType.fromDDL(
        to_ddl(TABLE_SCHEMAS[schema]) if schema in TABLE_SCHEMAS else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_sorted(df: DataFrame, *sort_cols: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def keyed(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_sorted(df)
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} repeats"
    return rows_by_key


def make_delivery(ticker: str, n: int, price: float | None, **overrides) -> dict:
    """Build the price bar for day `n`, fetched that evening."""
    close = None if price is None else 2 * price
    price_offsets = {"open_price": 0.5, "high_price": 1, "low_price": -1 - n % 3}
    return {
        "delivery_id": next(_ids),
        "ticker": ticker,
        "bar_date": day(n),
        **{
            name: None if close is None else close + offset
            for name, offset in price_offsets.items()
        },
        "close_price": close,
        "adj_close": price,
        "volume": 1000 + 37 * (n % 11),
        "dividends": 0.0,
        "stock_splits": 0.0,
        "fetched_at": at_hour(24 * n + 22),
    } | overrides


def series(ticker: str, prices: Iterable[float | None], **overrides) -> list[dict]:
    return [
        make_delivery(ticker, n, price, **overrides) for n, price in enumerate(prices)
    ]


def sine_wave(length: int, level: float = 30.0) -> list[float]:
    return [level + 3 * math.sin(n / 4) for n in range(length)]


def random_walk(length: int, seed: int = 1) -> list[float]:
    return (
        (50 * np.exp(np.random.default_rng(seed).normal(0, 0.01, length).cumsum()))
        .round(2)
        .tolist()
    )


def ticker_lists(spark: SparkSession, *ticker_lists: str | None) -> DataFrame:
    return make_df(spark, "ticker_lists", enumerate(ticker_lists))


BASE_SETTINGS = {
    "TARGET_COL": "target",
    "FEATURE_COLS": ["Adj Close", "return_1d", "Volume"],
    "SEQUENCE_LENGTH": 4,
    "BATCH_SIZE": 8,
    "INIT_HIDDEN_SIZE": 6,
    "SECOND_HIDDEN_SIZE": 4,
    "NUM_LAYERS": 1,
    "DROPOUT_VALUE": 0.05,
    "LEARNING_RATE": 0.02,
    "WEIGHT_DECAY": 1e-6,
    "EPOCHS": 6,
    "RLR_FACTOR": 0.5,
    "RLR_PATIENCE": 2,
}


def make_settings_file(ticker: str, **overrides) -> dict:
    return {
        "file_name": f"hyperparameters/{ticker}.json",
        "json_text": json.dumps(BASE_SETTINGS | overrides, indent=2),
    }


def make_request(
    request_id: int,
    body: dict | str | None,
    endpoint: str = "predict",
    hours: float = 12,
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "request_id": request_id,
        "endpoint": endpoint,
        "received_at": at_hour(hours),
        "json_text": text,
    }


def make_version_write(
    ticker: str,
    version: str,
    hours: float,
    status: str = "completed",
    mae: float | None = 1.0,
) -> dict:
    split_metrics = {
        "mae": mae,
        "mse": 2.0,
        "rmse": 3.0,
        "mape": 4.0,
        "r2": math.nan,
        "directional_accuracy": 0.5,
    }
    return {
        "write_id": next(_ids),
        "ticker": ticker,
        "model_version": version,
        "status": status,
        "written_at": at_hour(hours),
        "metrics": (
            None
            if mae is None
            else {"validation": split_metrics, "test": split_metrics}
        ),
        "hyperparams": json.dumps(BASE_SETTINGS),
    }


def make_prediction_write(
    ticker: str, version: str, n: int, price: float, hours: float = 0
) -> dict:
    """Build a cached prediction record for day `n`."""
    key = {"ticker": ticker, "model_version": version, "prediction_date": day(n)}
    return key | {
        "write_id": next(_ids),
        "data_date": day(n - 1),
        "predicted_price": price,
        "written_at": at_hour(hours),
    }


def make_artifact(
    ticker: str,
    version: str,
    features: Sequence[str] = ("Adj Close", "rsi_7"),
    **overrides,
) -> dict:
    """Build a valid model artifact with random weights: LSTM layers of 3 and 2 units, then head layers of 4 and 1."""
    rng = np.random.default_rng(list(f"{ticker}{version}".encode()))

    def random_weights(count: int) -> list[float]:
        return rng.uniform(-1, 1, count).astype(np.float32).tolist()

    def make_lstm_layer(input_size: int, hidden_size: int) -> dict:
        sizes = {"w_ih": input_size, "w_hh": hidden_size, "b_ih": 1, "b_hh": 1}
        return {
            name: random_weights(4 * hidden_size * size) for name, size in sizes.items()
        }

    return {
        "model_path": f"models/{ticker}_{version}.ckpt",
        "ticker": ticker,
        "model_version": version,
        "sequence_length": 3,
        "feature_cols": list(features),
        "feature_min": [0.0] * len(features),
        "feature_max": [100.0] * len(features),
        "target_min": 20.0,
        "target_max": 40.0,
        "lstm_layers": [make_lstm_layer(len(features), 3), make_lstm_layer(3, 2)],
        "head_layers": [
            {"w": random_weights(8), "b": random_weights(4)},
            {"w": random_weights(4), "b": random_weights(1)},
        ],
    } | overrides
