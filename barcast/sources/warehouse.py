"""The tables that the jobs maintain, all under one root folder."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.defaults import BUCKETS
from barcast.functions.literals import literal
from barcast.operators.artifacts import usable_models
from barcast.operators.board import BOARD_STATE_SCHEMA
from barcast.operators.evaluation import flatten_metrics
from barcast.operators.frames import with_columns, project
from barcast.operators.keyed import KeySet
from barcast.operators.settings import REPORTED_SETTINGS, SETTINGS_SCHEMA
from barcast.operators.trades import BAR_STATE_SCHEMA
from barcast.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    DELIVERY_SCHEMA,
    DELIVERY_ORDER,
    FILE_ORIGIN_SCHEMA,
    FORECAST_KEY,
    INDICATOR_VALUES_SCHEMA,
    LINE_ORDER,
    NETWORK_SCHEMA,
    SCALER_SCHEMA,
    SNAPSHOT_KEY,
    SPLIT_KEY,
    SPLIT_METRICS_TYPE,
    TABLE_SCHEMAS,
    VERSION_SCHEMA,
    VERSION_KEY,
    WRITE_ORDER,
    Schema,
    to_struct_type,
)
from barcast.sources.tables import GroupTable, UpsertTable


def _columns_of_type(data_type: str, *names: str) -> Schema:
    return dict.fromkeys(names, data_type)


_EXECUTION_TIMESTAMP_SCHEMA = {"execution_timestamp": "timestamp"}
_PUBLICATION_SCHEMA = VERSION_SCHEMA | {"publication": "string"}
_FORECAST_KEY_SCHEMA = VERSION_SCHEMA | {"prediction_date": "date"}
_REPORTED_SETTINGS_SCHEMA = {name: SETTINGS_SCHEMA[name] for name in REPORTED_SETTINGS}

HISTORY_SCHEMA = (
    BAR_SCHEMA
    | INDICATOR_VALUES_SCHEMA
    | {"target": "double"}
    | _EXECUTION_TIMESTAMP_SCHEMA
)
SNAPSHOT_SCHEMA = (
    {"as_of": "date"}
    | BAR_SCHEMA
    | INDICATOR_VALUES_SCHEMA
    | _EXECUTION_TIMESTAMP_SCHEMA
)
SNAPSHOT_TIME_SCHEMA = {"as_of": "date", "ticker": "string"} | _columns_of_type(
    "timestamp", "called_at", "available_at"
)
INGEST_OUTCOME_SCHEMA = {
    "as_of": "date",
    "ticker": "string",
    "outcome": "string",
    "n_rows": "bigint",
    "last_bar_date": "date",
    "snapshot_path": "string",
}
PROVIDER_OUTCOME_SCHEMA = (
    INGEST_OUTCOME_SCHEMA
    | {"download_id": "bigint"}
    | _columns_of_type("string", "reason", "missing_fields")
)
# `lookback_days` is set once a backfill has processed the call's date with that lookback window.
CALL_SCHEMA = TABLE_SCHEMAS["snapshot_calls"] | {
    "as_of": "date",
    "status": "string",
    "lookback_days": "int",
}
DOWNLOADED_BAR_SCHEMA = BAR_SCHEMA | {
    "download_id": "bigint",
    "fetched_at": "timestamp",
    "line_no": "int",
}
REJECTED_DOWNLOAD_SCHEMA = TABLE_SCHEMAS["bar_downloads"] | {
    "status": "string",
    "missing_fields": "string",
    "n_bad_lines": "bigint",
}
REJECTED_BAR_FILE_SCHEMA = FILE_ORIGIN_SCHEMA | {"n_rows": "bigint"}
INTRADAY_BAR_SCHEMA = (
    {"ticker": "string", "bar_start": "timestamp"}
    | _columns_of_type("double", "open_price", "high_price", "low_price", "close_price")
    | _columns_of_type("bigint", "volume", "n_trades")
)
# `second` is the bar's start time in Unix epoch seconds.
RUNNING_BAR_SCHEMA = INTRADAY_BAR_SCHEMA | BAR_STATE_SCHEMA | {"second": "bigint"}
PROCESSED_TRADE_SCHEMA = _columns_of_type("bigint", "second", "trade_id")
FEATURE_BOARD_SCHEMA = (
    {"ticker": "string", "bar_date": "date", "n_bars": "bigint", "adj_close": "double"}
    | INDICATOR_VALUES_SCHEMA
    | {"state": to_struct_type(BOARD_STATE_SCHEMA)}
)

# `run_key` is the idempotency key of a version's training request, so a repeated request does not retrain.
REGISTRY_RECORD_SCHEMA = TABLE_SCHEMAS["version_writes"] | _columns_of_type(
    "string", "record_id", "run_key", "error"
)
REGISTRY_STATE_SCHEMA = (
    {"ticker": "string"}
    | _columns_of_type("bigint", "n_versions", "n_completed")
    | _columns_of_type("string", "latest_version", "next_version")
)
METRICS_DOCUMENT_SCHEMA = VERSION_SCHEMA | {
    "validation": SPLIT_METRICS_TYPE,
    "test": SPLIT_METRICS_TYPE,
    "config": to_struct_type(_REPORTED_SETTINGS_SCHEMA),
    "json_text": "string",
}
READINESS_SCHEMA = {"ticker": "string", "n_history": "bigint"} | _columns_of_type(
    "string", "reason", "missing_features"
)
FIT_OUTCOME_SCHEMA = VERSION_SCHEMA | {"error": "string"}
FIT_PROGRESS_SCHEMA = {
    "ticker": "string",
    "fit_id": "bigint",
    "epochs_run": "int",
    "progress": "binary",
}
REJECTED_MODEL_SCHEMA = TABLE_SCHEMAS["model_artifacts"] | {"defect": "string"}
HOLDOUT_PRICE_SCHEMA = (
    VERSION_SCHEMA
    | {"split_name": "string", "sample_no": "bigint", "bar_date": "date"}
    | _columns_of_type("double", "y", "y_hat")
)
HOLDOUT_RANGE_SCHEMA = (
    VERSION_SCHEMA
    | {"split_name": "string"}
    | {
        f"{name}_{bound}": "double"
        for name in ("y_scaled", "y_hat_scaled", "y", "y_hat")
        for bound in ("min", "max")
    }
    | {"label_out_of_range": "boolean"}
)

CACHE_RECORD_SCHEMA = TABLE_SCHEMAS["prediction_writes"] | {"record_id": "string"}
FORECAST_RESULT_SCHEMA = (
    {"request_id": "bigint"}
    | _FORECAST_KEY_SCHEMA
    | {"status": "string", "from_cache": "boolean"}
    | _columns_of_type("double", "predicted_price", "quoted_price")
    | {"priced_at": "timestamp"}
)
RESPONSE_SCHEMA = (
    {"request_id": "bigint", "endpoint": "string"}
    | FORECAST_RESULT_SCHEMA
    | _columns_of_type("double", *flatten_metrics())
    | _REPORTED_SETTINGS_SCHEMA
)
FORECAST_OUTCOME_SCHEMA = _FORECAST_KEY_SCHEMA | {
    "predicted_price": "double",
    "actual_date": "date",
    "actual_price": "double",
    "price_error": "double",
}


@dataclass(frozen=True)
class ModelStore:
    """Networks and scalers by ticker and version, in two tables so that scalers load without the weights.

    `inherited` holds externally stored artifacts. Valid ones are served unless the same version is published here.
    """

    networks: UpsertTable
    scalers: UpsertTable
    inherited: DataFrame | None = None

    def publish(self, models: DataFrame) -> None:
        """Write the networks alongside earlier ones, then the scalers, whose publication ID selects the current network.

        This updates a version atomically: a failure between the two writes leaves the previous publication serving.
        """
        publication_df = with_columns(models, publication=literal(uuid.uuid4().hex))
        self.networks.upsert(publication_df)
        self.scalers.upsert(publication_df)

    def read(self) -> DataFrame:
        inherited_df = None if self.inherited is None else usable_models(self.inherited)
        return self._joined(self.scalers.read(), self.networks.read(), inherited_df)

    def find(self, lookup_keys: KeySet) -> DataFrame:
        """Look up models by ticker or version without shuffling the weights of other models."""
        inherited_df = (
            None
            if self.inherited is None
            else lookup_keys.select_from(self.inherited, usable_models)
        )
        if inherited_df is not None and not self.scalers.batches():
            return inherited_df
        return self._joined(
            self.scalers.find(lookup_keys),
            self.networks.find(lookup_keys),
            inherited_df,
        )

    def listing(self, lookup_keys: KeySet) -> DataFrame:
        """Return `sequence_length` for a superset of the models that `find` returns, without reading any weights."""
        published_df = project(
            self.networks.find_writes(lookup_keys), *VERSION_KEY, "sequence_length"
        )
        return (
            published_df
            if self.inherited is None
            else published_df.union(
                lookup_keys.select_from(project(self.inherited, *published_df.columns))
            )
        )

    def scalers_of(self, ticker: str, version: str) -> DataFrame:
        """Return a published version's features and scaler bounds without reading any weights."""
        condition = (col("ticker") == ticker) & (col("model_version") == version)
        return self.scalers.read().filter(condition).drop("publication")

    @staticmethod
    def _joined(
        scalers_df: DataFrame, networks_df: DataFrame, inherited_df: DataFrame | None
    ) -> DataFrame:
        published_df = scalers_df.join(networks_df, list(_PUBLICATION_SCHEMA)).drop(
            "publication"
        )
        return (
            published_df
            if inherited_df is None
            else published_df.unionByName(
                inherited_df.join(scalers_df, list(VERSION_KEY), "left_anti")
            )
        )


class Warehouse:
    """Catalog of all stored tables. Each table is created on first write and supports one writer at a time.

    `registry`, `cache` and `models` are existing external state, which the warehouse extends without copying or
    modifying it. Tables that are looked up by ticker are hashed into `buckets` buckets; increase this for a large
    warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        registry: DataFrame | None = None,
        cache: DataFrame | None = None,
        models: DataFrame | None = None,
        buckets: int = BUCKETS,
    ):
        self.spark, self.root = spark, root
        by_ticker = {"bucket_by": "ticker", "buckets": buckets}
        by_month = {"dated_by": "bar_date", **by_ticker}
        cache_keys = ["prediction_date", *VERSION_KEY]

        def make_upsert_table(name: str, *args, **options) -> UpsertTable:
            return UpsertTable(spark, f"{root}/{name}", *args, **options)

        def make_group_table(name: str, *args, **options) -> GroupTable:
            return GroupTable(spark, f"{root}/{name}", *args, **options)

        # A withdrawn bar stays in `deliveries` as a tombstone, so replaying an older delivery cannot restore it.
        self.deliveries = make_upsert_table(
            "deliveries", DELIVERY_SCHEMA, BAR_KEY, DELIVERY_ORDER, **by_month
        )
        self.delivery_log = make_upsert_table(
            "delivery_log",
            DELIVERY_SCHEMA,
            [*BAR_KEY, "delivery_id"],
            ["fetched_at"],
            **by_month,
        )
        self.rejected_bar_files = make_upsert_table(
            "rejected_bar_files", REJECTED_BAR_FILE_SCHEMA, ["file_path"]
        )
        self.downloaded_bars = make_upsert_table(
            "downloaded_bars", DOWNLOADED_BAR_SCHEMA, BAR_KEY, LINE_ORDER
        )
        self.rejected_downloads = make_upsert_table(
            "rejected_downloads", REJECTED_DOWNLOAD_SCHEMA, ["download_id"]
        )
        self.intraday_bars = make_upsert_table(
            "intraday_bars", RUNNING_BAR_SCHEMA, ["second", "ticker", "bar_start"]
        )
        self.counted_trades = make_upsert_table(
            "counted_trades", PROCESSED_TRADE_SCHEMA, list(PROCESSED_TRADE_SCHEMA)
        )

        self.history = make_group_table("history", HISTORY_SCHEMA, ["ticker"])
        self.snapshots = make_group_table(
            "snapshots", SNAPSHOT_SCHEMA, SNAPSHOT_KEY, partition_by=["as_of"]
        )
        self.snapshot_times = make_upsert_table(
            "snapshot_times", SNAPSHOT_TIME_SCHEMA, SNAPSHOT_KEY
        )
        self.ingest_outcomes = make_upsert_table(
            "ingest_outcomes", INGEST_OUTCOME_SCHEMA, SNAPSHOT_KEY
        )
        self.provider_outcomes = make_upsert_table(
            "provider_outcomes", PROVIDER_OUTCOME_SCHEMA, SNAPSHOT_KEY
        )
        self.calls = make_upsert_table("calls", CALL_SCHEMA, ["call_id"], ["called_at"])
        self.feature_board = make_group_table(
            "feature_board", FEATURE_BOARD_SCHEMA, ["ticker"]
        )

        self.models = ModelStore(
            networks=make_upsert_table(
                "networks",
                _PUBLICATION_SCHEMA | NETWORK_SCHEMA,
                list(_PUBLICATION_SCHEMA),
                **by_ticker,
            ),
            scalers=make_upsert_table(
                "scalers", _PUBLICATION_SCHEMA | SCALER_SCHEMA, VERSION_KEY
            ),
            inherited=models,
        )
        self.rejected_models = make_upsert_table(
            "rejected_models", REJECTED_MODEL_SCHEMA, ["model_path"]
        )
        self.documents = make_upsert_table(
            "documents", METRICS_DOCUMENT_SCHEMA, VERSION_KEY
        )
        self.registry = make_upsert_table(
            "registry",
            REGISTRY_RECORD_SCHEMA,
            VERSION_KEY,
            WRITE_ORDER,
            inherited=registry,
            **by_ticker,
        )
        self.registry_state = make_upsert_table(
            "registry_state", REGISTRY_STATE_SCHEMA, ["ticker"]
        )
        self.readiness = make_upsert_table("readiness", READINESS_SCHEMA, ["ticker"])
        self.fit_outcomes = make_upsert_table(
            "fit_outcomes", FIT_OUTCOME_SCHEMA, VERSION_KEY
        )
        self.fit_progress = make_upsert_table(
            "fit_progress",
            FIT_PROGRESS_SCHEMA,
            ["ticker", "fit_id"],
            ["epochs_run"],
            **by_ticker,
        )
        self.epoch_logs = make_group_table(
            "epoch_logs", TABLE_SCHEMAS["epoch_logs"], VERSION_KEY
        )
        self.holdout_prices = make_group_table(
            "holdout_prices", HOLDOUT_PRICE_SCHEMA, VERSION_KEY
        )
        self.holdout_ranges = make_upsert_table(
            "holdout_ranges", HOLDOUT_RANGE_SCHEMA, SPLIT_KEY
        )
        self.tuned_settings = make_upsert_table(
            "tuned_settings", TABLE_SCHEMAS["ticker_settings"], ["file_name"]
        )

        self.cache = make_upsert_table(
            "cache",
            CACHE_RECORD_SCHEMA,
            cache_keys,
            WRITE_ORDER,
            inherited=cache,
            **by_ticker,
        )
        self.answers = make_upsert_table(
            "answers", FORECAST_RESULT_SCHEMA, ["request_id"]
        )
        self.responses = make_upsert_table("responses", RESPONSE_SCHEMA, ["request_id"])
        self.outcomes = make_upsert_table(
            "outcomes",
            FORECAST_OUTCOME_SCHEMA,
            FORECAST_KEY,
            dated_by="prediction_date",
            **by_ticker,
        )

    def snapshot_of(self, as_of: date) -> DataFrame:
        """Return the snapshots stored for exactly this date, reading only its partitions."""
        return self.snapshots.read().filter(f"as_of = {literal(as_of)}")

    def stream_state(self, name: str) -> str:
        """Return a stream's checkpoint location, kept alongside its output tables so that a restart finds both."""
        return f"{self.root}/streams/{name}"

    def compact(self) -> None:
        """Compact every table that has more than one batch."""
        tables = [self.models.networks, self.models.scalers, *vars(self).values()]
        for table in tables:
            if isinstance(table, UpsertTable | GroupTable):
                table.compact()
