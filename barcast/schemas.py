"""Column names, keys and schemas of the input tables."""

Schema = dict[str, str]

# Maps the provider's bar fields to column names.
BAR_FIELD_TO_COLUMN = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}
BAR_VALUES_SCHEMA: Schema = {
    column: "bigint" if column == "volume" else "double"
    for column in BAR_FIELD_TO_COLUMN.values()
}
REQUIRED_FIELDS = ("Close", "Volume", "Adj Close")
RANGE_COLUMNS = ("open_price", "high_price", "low_price")
OPTIONAL_COLUMNS = (*RANGE_COLUMNS, "dividends", "stock_splits")
# Bitmask column: bit n is set if the bar's source lacked optional column n. Bars always have the full schema once
# read or stored, so this distinguishes a missing source column from a null value.
UNSUPPLIED_COLUMN = "unsupplied"
# A delivery's source file and the required columns missing from that file.
FILE_ORIGIN_SCHEMA: Schema = {"file_path": "string", "missing_columns": "string"}

# Indicator columns of the feature tables, in order.
INDICATORS = (
    "rsi_7",
    "rsi_14",
    "macd_histogram",
    "ma3",
    "ma5",
    "ma9",
    "distance_ma3",
    "distance_ma9",
    "return_1d",
    "return_3d",
    "roc_3",
    "volatility_5d",
    "volatility_ratio",
    "relative_volume",
    "volume_ratio_5",
    "bb_position",
    "stoch_k",
    "gap",
)

# Maps the feature names allowed in settings and stored models to column names.
FEATURES = BAR_FIELD_TO_COLUMN | {name: name for name in INDICATORS}

METRICS = ("mae", "mse", "rmse", "mape", "r2", "directional_accuracy")

BAR_KEY = ("ticker", "bar_date")
SNAPSHOT_KEY = ("as_of", "ticker")
# A snapshot changes when bars are revised. Each snapshot version takes effect at its `available_at` timestamp.
SNAPSHOT_VERSION_KEY = (*SNAPSHOT_KEY, "available_at")
VERSION_KEY = ("ticker", "model_version")
SPLIT_KEY = ("ticker", "model_version", "split_name")
FORECAST_KEY = ("ticker", "model_version", "prediction_date")

# Ordering columns for deduplicating deliveries, downloaded lines and writes: keep the row that sorts last per key.
DELIVERY_ORDER = ("fetched_at", "delivery_id")
LINE_ORDER = ("fetched_at", "download_id", "line_no")
WRITE_ORDER = ("written_at", "write_id")


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def to_struct_type(schema: Schema) -> str:
    """Format the schema as a struct type string."""
    return f"struct<{to_ddl(schema)}>"


SPLIT_METRICS_TYPE = to_struct_type(dict.fromkeys(METRICS, "double"))
INDICATOR_VALUES_SCHEMA: Schema = dict.fromkeys(INDICATORS, "double")
BAR_SCHEMA: Schema = {"ticker": "string", "bar_date": "date", **BAR_VALUES_SCHEMA}
VERSION_SCHEMA: Schema = {"ticker": "string", "model_version": "string"}

SCALER_SCHEMA: Schema = {
    "feature_cols": "array<string>",
    "feature_min": "array<double>",
    "feature_max": "array<double>",
    "target_min": "double",
    "target_max": "double",
}
NETWORK_SCHEMA: Schema = {
    "sequence_length": "int",
    "lstm_layers": "array<struct<w_ih: array<float>, w_hh: array<float>, b_ih: array<float>, b_hh: array<float>>>",
    "head_layers": "array<struct<w: array<float>, b: array<float>>>",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "daily_bars": {"delivery_id": "bigint", **BAR_SCHEMA, "fetched_at": "timestamp"},
    "trades": {
        "trade_id": "bigint",
        "ticker": "string",
        "traded_at": "timestamp",
        "price": "double",
        "quantity": "bigint",
        "received_at": "timestamp",
    },
    "bar_downloads": {
        "download_id": "bigint",
        "symbols": "string",
        "csv_text": "string",
        "fetched_at": "timestamp",
    },
    "ticker_lists": {"list_id": "bigint", "tickers": "string"},
    "ticker_settings": {"file_name": "string", "json_text": "string"},
    "snapshot_calls": {
        "call_id": "bigint",
        "called_at": "timestamp",
        "date_param": "string",
    },
    "service_requests": {
        "request_id": "bigint",
        "endpoint": "string",
        "received_at": "timestamp",
        "json_text": "string",
    },
    "version_writes": {
        "write_id": "bigint",
        **VERSION_SCHEMA,
        "status": "string",
        "written_at": "timestamp",
        "metrics": to_struct_type(
            {"validation": SPLIT_METRICS_TYPE, "test": SPLIT_METRICS_TYPE}
        ),
        "hyperparams": "string",
        "model_path": "string",
        "scaler_path": "string",
        "metrics_path": "string",
    },
    "model_artifacts": {
        "model_path": "string",
        **VERSION_SCHEMA,
        **SCALER_SCHEMA,
        **NETWORK_SCHEMA,
    },
    "prediction_writes": {
        "write_id": "bigint",
        **VERSION_SCHEMA,
        "prediction_date": "date",
        "data_date": "date",
        "predicted_price": "double",
        "written_at": "timestamp",
    },
    "holdout_outputs": {
        **VERSION_SCHEMA,
        "split_name": "string",
        "sample_no": "bigint",
        "y_scaled": "float",
        "y_hat_scaled": "float",
    },
    "epoch_logs": {
        **VERSION_SCHEMA,
        "epoch_no": "bigint",
        "train_loss": "double",
        "val_loss": "double",
        "learning_rate": "double",
    },
}

DELIVERY_SCHEMA: Schema = TABLE_SCHEMAS["daily_bars"] | {UNSUPPLIED_COLUMN: "int"}
