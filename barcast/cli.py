"""Run a job from the command line: `python -m barcast JOB --data FOLDER --warehouse FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from barcast.defaults import (
    BASE_SEED,
    BUCKETS,
    HISTORY_END,
    HISTORY_START,
    LOOKBACK_DAYS,
)
from barcast.functions.literals import literal
from barcast.operators.bars import summarize_bar_provenance
from barcast.operators.frames import project
from barcast.operators.settings import FULL_SIZE_SETTINGS
from barcast.operators.splits import RelevanceFilter
from barcast.plans import forecasting, history, ingest, research, snapshots, training
from barcast.session import build_session
from barcast.sources.bar_files import read_deliveries_with_provenance
from barcast.sources.inputs import InputTables, read_settings_files
from barcast.sources.warehouse import Warehouse
from barcast.streaming.feeds import read_feed
from barcast.streaming.market import follow_bar_files
from barcast.streaming.service import LiveService


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Maps each job parameter to the type converter and help text of its CLI option.
_OPTIONS = {
    "day": (str, "the data date as YYYY-MM-DD; today in the market's zone if left out"),
    "start": (date.fromisoformat, "the first day of the history"),
    "end": (date.fromisoformat, "the day after the last day of the history"),
    "since": (
        _parse_timestamp,
        "when the history was last built, in UTC unless an offset is given",
    ),
    "lookback_days": (int, "the calendar days that a snapshot covers"),
    "ticker": (str, "the ticker to fit"),
    "seed": (int, "the base seed for training"),
    "min_price": (float, "leave out history rows below this price"),
    "min_date": (date.fromisoformat, "leave out history rows before this day"),
    "every": (
        str,
        "keep running and look for new files at this interval, such as '1 minute'",
    ),
    "skip_unsound": (
        bool,
        "set bar files without a required column aside instead of failing",
    ),
}


@dataclass(frozen=True)
class Jobs:
    """CLI jobs. Each public method is a subcommand, and its parameters become that subcommand's options."""

    inputs: InputTables
    warehouse: Warehouse
    tickers: str | None = None
    settings_folder: str | None = None

    def import_state(self) -> None:
        """Load existing artifacts, registry writes and cache writes."""
        ingest.load_artifacts(self.warehouse, self.inputs.read("model_artifacts"))
        ingest.load_version_writes(self.warehouse, self.inputs.read("version_writes"))
        ingest.load_prediction_writes(
            self.warehouse, self.inputs.read("prediction_writes")
        )

    def load_bars(self) -> DataFrame:
        """Merge bar deliveries into the stored bars."""
        return ingest.load_deliveries(self.warehouse, self._deliveries())

    def load_downloads(self) -> DataFrame:
        """Merge provider responses into a typed bar table."""
        return ingest.load_downloads(self.warehouse, self.inputs.read("bar_downloads"))

    def build_history(
        self, start: date = HISTORY_START, end: date = HISTORY_END
    ) -> DataFrame:
        """Rebuild the feature history of the configured tickers."""
        return history.build_history(
            self.warehouse, self._deliveries(), self._lists(), start, end
        )

    def refresh_history(
        self, since: datetime, start: date = HISTORY_START, end: date = HISTORY_END
    ) -> DataFrame:
        """Rewrite the history of the tickers with late or revised bars."""
        return history.refresh_history(
            self.warehouse, self._deliveries(), self._lists(), since, start, end
        )

    def build_snapshot(
        self, day: str | None = None, lookback_days: int = LOOKBACK_DAYS
    ) -> DataFrame:
        """Store one day's snapshots and report each ticker's outcome."""
        return snapshots.build_snapshot(
            self.warehouse, self._deliveries(), self._lists(), day, lookback_days
        ).outcomes

    def snapshot_downloads(
        self, day: str | None = None, lookback_days: int = LOOKBACK_DAYS
    ) -> DataFrame:
        """Store one day's snapshots from provider responses and report each ticker's outcome or error."""
        downloads = self.inputs.read("bar_downloads")
        return snapshots.snapshot_from_downloads(
            self.warehouse, downloads, self._lists(), day, lookback_days
        ).outcomes

    def backfill_snapshots(self, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
        """Replay the calls of the daily job and report each call's status."""
        calls = self.inputs.read("snapshot_calls")
        snapshots.backfill_snapshots(
            self.warehouse, self._deliveries(), self._lists(), calls, lookback_days
        )
        return self.warehouse.calls.read()

    def trace_bars(self) -> DataFrame:
        """Report the source files of each ticker's current bars and any columns missing from those files."""
        return summarize_bar_provenance(
            read_deliveries_with_provenance(
                self.inputs.spark, self.inputs.path("daily_bars")
            )
        )

    def follow_bars(
        self, day: str | None = None, skip_unsound: bool = False
    ) -> DataFrame:
        """Rebuild the history from the folder of bar files and update a day's snapshots from new files."""
        bars_dir = self.inputs.path("daily_bars")
        return follow_bar_files(
            self.warehouse, bars_dir, self._lists(), day, skip_unsound=skip_unsound
        )

    def train(self, seed: int = BASE_SEED) -> DataFrame:
        """Process training requests using the stored history."""
        return training.train_and_register(
            self.warehouse, self._requests(), self._settings(), seed
        )

    def retrain_drifted(
        self, day: str | None = None, seed: int = BASE_SEED
    ) -> DataFrame:
        """Retrain the tickers whose price in the day's stored snapshot is outside their model's range."""
        as_of = snapshots.resolve_day(day)
        return training.retrain_drifted(
            self.warehouse, self._deliveries(), self._settings(), as_of, seed
        )

    def forecast(self) -> DataFrame:
        """Serve forecast requests from the cache and the stored snapshots."""
        return forecasting.forecast_with_cache(self.warehouse, self._requests())

    def metrics(self) -> DataFrame:
        """Serve metrics requests."""
        return forecasting.metrics_lookup(self.warehouse, self._requests())

    def daily_run(
        self, day: str | None = None, lookback_days: int = LOOKBACK_DAYS
    ) -> DataFrame:
        """Store the day's snapshots and forecast every configured ticker."""
        return forecasting.daily_forecast_run(
            self.warehouse, self._deliveries(), self._lists(), day, lookback_days
        )

    def cold_start(
        self,
        day: str | None = None,
        start: date = HISTORY_START,
        end: date = HISTORY_END,
        seed: int = BASE_SEED,
    ) -> DataFrame:
        """Bootstrap a market: build its history, initial models, snapshots and forecasts."""
        tables = self._deliveries(), self._lists(), self._settings()
        return forecasting.cold_start(self.warehouse, *tables, day, start, end, seed)

    def research(
        self,
        day: str | None = None,
        min_price: float | None = None,
        min_date: date | None = None,
        seed: int = BASE_SEED,
    ) -> DataFrame:
        """Train, evaluate and save unregistered models on a filtered subset of the stored history."""
        history_df = self.warehouse.history.read()
        snapshot_df = self.warehouse.snapshot_of(snapshots.resolve_day(day))
        relevance_filter = RelevanceFilter(min_price, min_date)
        return research.research_run(
            self.warehouse,
            history_df,
            snapshot_df,
            self._settings(),
            relevance_filter,
            seed,
        )

    def fit_full_size(self, ticker: str, seed: int = BASE_SEED) -> DataFrame:
        """Fit and save a production-size network on one ticker's stored history, resuming any interrupted run."""
        fitted = research.fit_ticker(
            self.warehouse,
            ticker,
            self.warehouse.history.read(),
            FULL_SIZE_SETTINGS,
            seed,
        )
        return fitted.drop("lstm_layers", "head_layers")

    def tune(self, seed: int = BASE_SEED) -> DataFrame:
        """Tune each ticker's hyperparameters on the stored history and save the best settings."""
        return research.tune_settings(
            self.warehouse, self.warehouse.history.read(), self._settings(), seed
        )

    def serve(self, every: str | None = None) -> DataFrame:
        """Run the streaming service on incoming files of bars, daily calls and requests."""
        tables = ("daily_bars", "snapshot_calls", "service_requests")
        feeds = [
            read_feed(self.inputs.spark, self.inputs.path(table), table)
            for table in tables
        ]
        LiveService(self.warehouse, self._lists(), self._settings()).start(
            *feeds, every
        ).awaitTermination()
        return self.warehouse.responses.read()

    def compact(self) -> None:
        """Compact each table that has multiple batches into a single batch."""
        self.warehouse.compact()

    def _deliveries(self) -> DataFrame:
        return self.inputs.read("daily_bars")

    def _requests(self) -> DataFrame:
        return self.inputs.read("service_requests")

    def _lists(self) -> DataFrame:
        if self.tickers is None:
            return self.inputs.read("ticker_lists")
        return project(
            self.inputs.spark.range(1), list_id="id", tickers=literal(self.tickers)
        )

    def _settings(self) -> DataFrame:
        if self.settings_folder is None:
            return self.inputs.read("ticker_settings")
        return read_settings_files(self.inputs.spark, self.settings_folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in vars(Jobs).items():
        if name.startswith("_") or not inspect.isfunction(job):
            continue
        command = commands.add_parser(
            name.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data",
            required=name != "compact",
            help="the folder with the input tables",
        )
        command.add_argument(
            "--warehouse", required=True, help="the folder with the stored tables"
        )
        command.add_argument(
            "--buckets",
            type=int,
            default=BUCKETS,
            help="how many folders a write by ticker fills",
        )
        command.add_argument(
            "--tickers",
            help="comma-separated tickers, in place of the ticker_lists table",
        )
        command.add_argument(
            "--settings",
            help="a folder of TICKER.json files, in place of the ticker_settings table",
        )
        command.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are printed",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_type, help_text = _OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            flag = f"--{parameter.name.replace('_', '-')}"
            arg_kwargs = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            command.add_argument(
                flag,
                **arg_kwargs,
                default=parameter.default,
                required=required,
                help=help_text,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("barcast").setLevel(logging.INFO)
    spark = build_session()
    job = options.pop("job")
    output = options.pop("output")
    inputs = InputTables(spark, options.pop("data"))
    warehouse = Warehouse(
        spark, options.pop("warehouse"), buckets=options.pop("buckets")
    )
    result = job(
        Jobs(inputs, warehouse, options.pop("tickers"), options.pop("settings")),
        **options,
    )
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show()
