"""Model registry queries for registered versions, serving versions and their metadata."""

from pyspark.sql import DataFrame

from barcast.functions.literals import struct
from barcast.functions.names import next_version_label, parse_version_number
from barcast.functions.numeric import is_finite
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.keyed import get_latest_per_key
from barcast.operators.series import Series
from barcast.operators.settings import REPORTED_SETTINGS, parse_settings
from barcast.schemas import METRICS, VERSION_KEY, WRITE_ORDER

_COMPLETED = "status = 'completed'"
_WRITE_TIME = f"struct({', '.join(WRITE_ORDER)})"

# The top-level keys of an exported metrics document, by split.
_DOCUMENT_KEYS = {"validation": "validacao", "test": "teste"}


def current_records(writes: DataFrame) -> DataFrame:
    """Return the latest record for each ticker and version."""
    return get_latest_per_key(writes, VERSION_KEY, WRITE_ORDER)


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return each ticker's serving version: the latest completed record by write order, not by version number."""
    return project(
        get_latest_per_key(records.filter(_COMPLETED), ["ticker"], WRITE_ORDER),
        *VERSION_KEY,
        "written_at",
    )


def registry_state(records: DataFrame) -> DataFrame:
    """Summarize each ticker's version counts, serving version, next version label and last write time."""
    return aggregate(
        records,
        ["ticker"],
        n_versions="count(*)",
        n_completed=f"count_if({_COMPLETED})",
        latest_version=f"max_by(model_version, {_WRITE_TIME}) FILTER (WHERE {_COMPLETED})",
        next_version=next_version_label(
            f"max({parse_version_number('model_version')})"
        ),
        last_written_at="max(written_at)",
    )


def add_next_versions(
    tickers: DataFrame, records: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each ticker's next version label by incrementing its highest version number, regardless of status.

    For example, a failed 'v10' is followed by 'v11'. With `how='full'`, registry-only tickers are also included.
    """
    return project(
        tickers.join(registry_state(records), "ticker", how),
        *tickers.columns,
        next_version=f"coalesce(next_version, {next_version_label('NULL')})",
        n_versions="coalesce(n_versions, 0)",
        last_written_at="last_written_at",
    )


def resolve_versions(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Set `model_version` to `requested_version`, even if unregistered, falling back to the ticker's latest or null."""
    latest_df = project(get_latest_versions(records), "ticker", _latest="model_version")
    joined_df = requests.join(latest_df, "ticker", "left")
    return project(
        joined_df,
        *requests.columns,
        model_version="coalesce(requested_version, _latest)",
    )


def build_metrics_documents(records: DataFrame) -> DataFrame:
    """Return each completed version's metrics and main settings, as structs and as one JSON document."""
    parsed_df = parse_settings(
        records.filter(f"{_COMPLETED} AND metrics IS NOT NULL"),
        "hyperparams",
        REPORTED_SETTINGS,
    )
    metrics_by_split = {
        split: struct(
            {metric: f"nanvl(metrics.{split}.{metric}, NULL)" for metric in METRICS}
        )
        for split in _DOCUMENT_KEYS
    }
    document = {key: split for split, key in _DOCUMENT_KEYS.items()}
    document["config"] = struct({name.upper(): name for name in REPORTED_SETTINGS})
    return project(
        parsed_df,
        *VERSION_KEY,
        **metrics_by_split,
        config=f"struct({', '.join(REPORTED_SETTINGS)})",
        json_text=f"to_json({struct(document)}, map('ignoreNullFields', 'false'))",
    )


def compute_version_trend(records: DataFrame) -> DataFrame:
    """Number each ticker's completed versions chronologically, with the change in test MAE and a best-so-far flag.

    To avoid skew, runs are windowed within each day and then combined with daily summaries, so a frequently
    retrained ticker never has all its runs in one task.
    """
    runs_df = project(
        records.filter(f"{_COMPLETED} AND {is_finite('metrics.test.mae')}"),
        *VERSION_KEY,
        *WRITE_ORDER,
        test_mae="metrics.test.mae",
        run="struct(model_version, test_mae)",
        day="floor(unix_seconds(written_at) / 86400)",
    )
    intraday_series = Series(("ticker", "day"), WRITE_ORDER)
    daily_series = Series(("ticker",), ("day",))
    daily_summary_df = aggregate(
        runs_df,
        intraday_series.keys,
        n_runs="count(*)",
        best="min(test_mae)",
        last_run=f"max_by(run, {_WRITE_TIME})",
    )
    prior_days_df = project(
        daily_summary_df,
        *intraday_series.keys,
        runs_before=daily_series.earlier("sum(n_runs)"),
        best_before=daily_series.earlier("min(best)"),
        run_before=daily_series.lag("last_run"),
    )
    numbered_df = with_columns(
        runs_df.join(prior_days_df, list(intraday_series.keys)),
        run_no=f"int(coalesce(runs_before, 0) + {intraday_series.position()} + 1)",
        previous=f"coalesce({intraday_series.lag('run')}, run_before)",
        record=f"least({intraday_series.earlier('min(test_mae)')}, best_before)",
    )
    return project(
        numbered_df,
        *VERSION_KEY,
        "run_no",
        "test_mae",
        previous_version="previous.model_version",
        mae_change="test_mae - previous.test_mae",
        is_best_so_far="coalesce(test_mae < record, true)",
    )
