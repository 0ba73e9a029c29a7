"""Jobs that load raw data and existing state into the warehouse."""

from pyspark.sql import DataFrame

from barcast.functions.names import record_id
from barcast.operators.artifacts import defect_reason, usable_models
from barcast.operators.bars import REQUIRED_COLUMNS, current_bars, mark_missing_columns
from barcast.operators.downloads import inspect_downloads, parse_single_ticker_bars
from barcast.operators.frames import with_columns, with_columns_once, require_columns
from barcast.schemas import FORECAST_KEY, VERSION_KEY
from barcast.sources.warehouse import Warehouse


def load_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries and return the current bars. An older delivery never overwrites a newer one."""
    store_deliveries(warehouse, deliveries)
    return current_bars(warehouse.deliveries.read())


def store_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert deliveries, recording which optional columns were missing from the source."""
    require_columns(deliveries, REQUIRED_COLUMNS)
    warehouse.deliveries.upsert_if_any(mark_missing_columns(deliveries))


def load_downloads(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Upsert valid single-ticker responses into a typed bar table, and quarantine invalid responses with the reason."""
    inspected = inspect_downloads(downloads)
    warehouse.rejected_downloads.upsert(inspected.filter("status != 'ok'"))
    warehouse.downloaded_bars.upsert(parse_single_ticker_bars(inspected))
    return warehouse.downloaded_bars.read()


def load_artifacts(warehouse: Warehouse, artifacts: DataFrame) -> DataFrame:
    """Publish valid networks and scalers, quarantine invalid ones with the reason, and return the stored models."""
    warehouse.rejected_models.upsert(
        with_columns_once(artifacts, defect=defect_reason()).filter(
            "defect IS NOT NULL"
        )
    )
    warehouse.models.publish(usable_models(artifacts))
    return warehouse.models.read()


def load_version_writes(warehouse: Warehouse, writes: DataFrame) -> None:
    """Upsert writes into the model registry. A replayed or older write never overwrites a newer one."""
    warehouse.registry.upsert_if_any(
        with_columns(writes, record_id=record_id(*VERSION_KEY))
    )


def load_prediction_writes(warehouse: Warehouse, writes: DataFrame) -> None:
    """Upsert writes into the forecast cache. A replayed or older write never overwrites a newer one."""
    warehouse.cache.upsert_if_any(
        with_columns(writes, record_id=record_id(*FORECAST_KEY))
    )
