"""Streaming jobs for model registry writes and served forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barcast.functions.literals import literal
from barcast.operators.bars import filter_usable_bars
from barcast.operators.frames import aggregate, project
from barcast.operators.keyed import KeySet
from barcast.operators.outcomes import match_forecast_outcomes
from barcast.operators.registry import registry_state
from barcast.plans.ingest import (
    load_prediction_writes,
    load_version_writes,
    store_deliveries,
)
from barcast.schemas import FORECAST_KEY
from barcast.session import checkpoint
from barcast.sources.warehouse import Warehouse
from barcast.streaming.feeds import merge_feeds, part_of, start


def maintain_registry_state(
    warehouse: Warehouse, writes_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Store incoming registry writes and refresh the serving and next versions of the affected tickers."""

    def process_batch(batch_df: DataFrame) -> None:
        load_version_writes(warehouse, batch_df)
        affected_tickers = KeySet.of(project(batch_df, "ticker"))
        warehouse.registry_state.upsert(
            registry_state(warehouse.registry.find(affected_tickers))
        )

    return start(
        writes_df,
        process_batch,
        warehouse.stream_state("registry_state"),
        trigger_interval,
    )


def maintain_outcomes(
    warehouse: Warehouse,
    forecasts_df: DataFrame,
    deliveries_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Store incoming forecasts and deliveries, and upsert the outcomes that change.

    A stream-stream join would not work: either side may be revised or withdrawn at any time, and a bar that fills a
    gap can replace a later bar as a forecast's match. Each micro-batch recomputes only the outcomes it can affect,
    using the bars from their earliest prediction date onward.
    """

    def process_batch(batch_df: DataFrame) -> None:
        load_prediction_writes(warehouse, part_of(batch_df, "forecast"))
        store_deliveries(warehouse, part_of(batch_df, "delivery"))
        forecast_keys_df = project(part_of(batch_df, "forecast"), *FORECAST_KEY)
        affected_keys = KeySet.of(
            forecast_keys_df.union(
                _find_affected_outcome_keys(warehouse, part_of(batch_df, "delivery"))
            )
        )
        if affected_keys.size:
            periods = [(affected_keys.bounds("prediction_date")[0], None)]
            bars_df = filter_usable_bars(
                warehouse.deliveries.find(affected_keys.only("ticker"), periods)
            )
            outcomes_df = match_forecast_outcomes(
                warehouse.cache.find(affected_keys), bars_df
            )
            warehouse.outcomes.upsert_if_any(
                checkpoint(
                    outcomes_df.subtract(
                        warehouse.outcomes.find(affected_keys, periods)
                    )
                )
            )

    stream_df = merge_feeds(forecast=forecasts_df, delivery=deliveries_df)
    return start(
        stream_df, process_batch, warehouse.stream_state("outcomes"), trigger_interval
    )


def _find_affected_outcome_keys(
    warehouse: Warehouse, deliveries_df: DataFrame
) -> DataFrame:
    """Return the keys of outcomes where a delivery may fall between the prediction date and the currently matched bar."""
    date_ranges = KeySet.of(
        aggregate(
            deliveries_df,
            ["ticker"],
            first_date="min(bar_date)",
            last_date="max(bar_date)",
        )
    )

    def select_affected_keys(outcomes_df: DataFrame) -> DataFrame:
        overlap_filter = "prediction_date <= last_date AND (actual_date IS NULL OR actual_date >= first_date)"
        return project(
            outcomes_df.join(date_ranges.keys, "ticker").filter(overlap_filter),
            *FORECAST_KEY,
        )

    # A literal bound lets the scan skip files of outcomes matched long ago. The scan also returns superseded outcomes.
    pushdown_filter = f"actual_date IS NULL OR actual_date >= {literal(date_ranges.bounds('first_date')[0])}"
    candidate_keys = KeySet.among(
        select_affected_keys(
            warehouse.outcomes.find_writes(date_ranges.only("ticker")).filter(
                pushdown_filter
            )
        )
    )
    earliest_date, _ = candidate_keys.bounds("prediction_date")
    return (
        select_affected_keys(
            warehouse.outcomes.find(candidate_keys, [(earliest_date, None)])
        )
        if candidate_keys.size
        else candidate_keys.keys
    )
