"""Parse per-ticker training settings from JSON files into typed, validated columns."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.literals import literal, struct
from barcast.functions.strict_json import parse_object, cast_variant
from barcast.operators.frames import with_columns, with_columns_once, project
from barcast.schemas import FEATURES, INDICATORS, Schema
from barcast.session import checkpoint

SETTINGS_FOLDER = "hyperparameters"

# Each column maps to the JSON key of the same name in upper case.
SETTINGS_SCHEMA: Schema = {
    "target_col": "string",
    "feature_cols": "array<string>",
    "drop_columns": "array<string>",
    "train_ratio": "double",
    "val_ratio": "double",
    "df_size": "int",
    "sequence_length": "int",
    "batch_size": "int",
    "init_hidden_size": "int",
    "second_hidden_size": "int",
    "num_layers": "int",
    "use_fc_layers": "boolean",
    "fc_hidden_1": "int",
    "fc_hidden_2": "int",
    "fc_dropout": "double",
    "dropout_value": "double",
    "learning_rate": "double",
    "weight_decay": "double",
    "epochs": "int",
    "gradient_clip_val": "double",
    "es_min_delta": "double",
    "es_patience": "int",
    "rlr_factor": "double",
    "rlr_patience": "int",
}

# Defaults for optional settings omitted from a file.
DEFAULT_SETTINGS = {
    "drop_columns": [],
    "train_ratio": 0.75,
    "val_ratio": 0.15,
    "use_fc_layers": False,
    "fc_hidden_1": 64,
    "fc_hidden_2": 32,
    "fc_dropout": 0.1,
    "gradient_clip_val": 1.5,
    "es_min_delta": 0.0001,
    "es_patience": 15,
}

# Architecture and training hyperparameters for a production-size network (462,501 weights).
FULL_SIZE_SETTINGS = {
    "target_col": "target",
    "feature_cols": ["Open", "High", "Low", "Adj Close", "Volume", *INDICATORS],
    "df_size": 750,
    "sequence_length": 70,
    "batch_size": 16,
    "init_hidden_size": 200,
    "second_hidden_size": 100,
    "num_layers": 2,
    "dropout_value": 0.2,
    "learning_rate": 0.001,
    "weight_decay": 0.000005,
    "epochs": 200,
    "rlr_factor": 0.2,
    "rlr_patience": 7,
}

# Settings reported alongside a model version's metrics.
REPORTED_SETTINGS = (
    "sequence_length",
    "batch_size",
    "learning_rate",
    "dropout_value",
    "weight_decay",
    "gradient_clip_val",
    "init_hidden_size",
    "second_hidden_size",
)

# Valid settings must pass every rule. A rule on a missing value evaluates to null, which counts as a failure.
_VALIDATION_RULES = (
    *(
        f"{name} > 0"
        for name, dtype in SETTINGS_SCHEMA.items()
        if dtype == "int" and name != "df_size"
    ),
    *(f"{name} >= 0" for name, dtype in SETTINGS_SCHEMA.items() if dtype == "double"),
    "coalesce(df_size, 1) > 0",
    "dropout_value < 1 AND fc_dropout < 1 AND rlr_factor < 1",
    "train_ratio > 0 AND val_ratio > 0 AND train_ratio + val_ratio < 1",
    "target_col = 'target'",
    "size(feature_cols) > 0",
    f"size(array_intersect(feature_cols, {literal(list(FEATURES))})) = size(feature_cols)",
    "NOT arrays_overlap(drop_columns, array_append(feature_cols, 'target'))",
)


def parse_settings(
    df: DataFrame, json_col: str, names: Iterable[str], defaults: dict | None = None
) -> DataFrame:
    """Parse the named settings from a JSON column and append them. Values of the wrong type are treated as missing."""
    keys = {name: name.upper() for name in names}
    columns = {
        name: cast_variant(f"_object.{key}", SETTINGS_SCHEMA[name])
        for name, key in keys.items()
    }
    columns |= {
        name: f"coalesce({columns[name]}, {literal(value)})"
        for name, value in (defaults or {}).items()
    }
    parsed = with_columns_once(
        df.drop(*keys), _object=parse_object(json_col, keys.values())
    )
    return with_columns_once(parsed, **columns).drop("_object")


def load_settings(files: DataFrame) -> DataFrame:
    """One typed row per file `hyperparameters/TICKER.json`. A broken file gives a row that is not valid."""
    ticker = rf"regexp_extract(file_name, r'^{SETTINGS_FOLDER}/([^/]+)\.json\z', 1)"
    ticker_files = project(files, "json_text", ticker=ticker).filter("ticker != ''")
    parsed = parse_settings(
        ticker_files, "json_text", SETTINGS_SCHEMA, DEFAULT_SETTINGS
    )
    validated = with_columns_once(
        parsed, is_valid=f"coalesce({' AND '.join(_VALIDATION_RULES)}, false)"
    )
    return project(validated, "ticker", "is_valid", *SETTINGS_SCHEMA)


def create_ticker_settings(
    spark: SparkSession, ticker: str, settings: Mapping[str, object]
) -> DataFrame:
    """Build a ticker's `load_settings` row from a mapping. Raise ValueError if the settings are invalid."""
    text = json.dumps({name.upper(): value for name, value in settings.items()})
    file_df = project(
        spark.range(1, numPartitions=1),
        file_name=f"'{SETTINGS_FOLDER}/_.json'",
        json_text=literal(text),
    )
    settings_df = checkpoint(
        with_columns(load_settings(file_df), ticker=literal(ticker))
    )
    if not settings_df.first().is_valid:
        raise ValueError(f"these settings are incomplete or out of range: {text}")
    return settings_df


def settings_json_expr() -> str:
    """Return an expression that serializes a row's settings to JSON that round-trips through `load_settings`."""
    return f"to_json({struct({name.upper(): name for name in SETTINGS_SCHEMA})})"


def serialize_settings(settings: DataFrame) -> DataFrame:
    """Convert settings to `file_name` and `json_text` rows; the inverse of `load_settings`."""
    return project(
        settings,
        file_name=f"concat('{SETTINGS_FOLDER}/', ticker, '.json')",
        json_text=settings_json_expr(),
    )
