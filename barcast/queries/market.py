"""Base views over the input tables and default parameters shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame

from barcast.operators.artifacts import usable_models
from barcast.operators.bars import current_bars
from barcast.operators.features import training_features
from barcast.operators.outcomes import get_current_forecasts
from barcast.operators.registry import current_records
from barcast.operators.settings import load_settings
from barcast.operators.snapshots import (
    SnapshotCalendar,
    resolve_calls,
    build_snapshot_features,
)
from barcast.operators.splits import RelevanceFilter
from barcast.operators.universe import get_listed_tickers
from barcast.session import new_scratch_folder
from barcast.sources.inputs import InputTables
from barcast.sources.warehouse import Warehouse

# Default date for single-day reports, and the thresholds used to filter history for research.
REPORT_DAY = date(2025, 11, 14)
RESEARCH_RELEVANCE_FILTER = RelevanceFilter(min_price=25.0, min_date=date(2020, 1, 1))


class MarketData(InputTables):
    """Current-state views over the raw tables in an input folder."""

    def bars(self) -> DataFrame:
        return current_bars(self.read("daily_bars"))

    def tickers(self) -> DataFrame:
        return get_listed_tickers(self.read("ticker_lists"))

    def calls(self) -> DataFrame:
        return resolve_calls(self.read("snapshot_calls"))

    def calendar(self) -> SnapshotCalendar:
        return SnapshotCalendar.from_calls(self.calls())

    def history(self, tickers: DataFrame | None = None) -> DataFrame:
        """Compute training features for all dates. Pass `tickers` (one row per ticker) to skip all other tickers."""
        bars = self.bars()
        return training_features(
            bars if tickers is None else bars.join(tickers.select("ticker"), "ticker")
        )

    def snapshot(self, day: date) -> DataFrame:
        return build_snapshot_features(
            self.bars(), SnapshotCalendar([day]), self.tickers()
        )

    def settings(self) -> DataFrame:
        return load_settings(self.read("ticker_settings"))

    def records(self) -> DataFrame:
        return current_records(self.read("version_writes"))

    def forecasts(self) -> DataFrame:
        return get_current_forecasts(self.read("prediction_writes"))

    def models(self) -> DataFrame:
        return usable_models(self.read("model_artifacts"))

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, new_scratch_folder(self.spark, "warehouse"))

    def running_warehouse(
        self, *, cache: bool = True, models: bool = True
    ) -> Warehouse:
        """Create a warehouse seeded with the input folder's registry and, unless disabled, its cache and models."""
        return Warehouse(
            self.spark,
            new_scratch_folder(self.spark, "warehouse"),
            registry=self.read("version_writes"),
            cache=self.read("prediction_writes") if cache else None,
            models=self.read("model_artifacts") if models else None,
        )
