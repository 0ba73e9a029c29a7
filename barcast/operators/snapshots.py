"""Daily snapshots: each ticker's bars in the lookback window before `as_of`, with indicators computed per window."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barcast.defaults import LOOKBACK_DAYS, MARKET_ZONE
from barcast.functions.dates import in_periods, to_market_date, parse_date_param
from barcast.functions.literals import literal
from barcast.functions.names import snapshot_name
from barcast.operators.features import prediction_features, build_sliced_features
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.indicators import add_indicators, macd, rsi
from barcast.operators.keyed import BROADCAST_KEY_LIMIT
from barcast.operators.series import Series
from barcast.operators.tasks import spread, estimate_snapshot_tasks
from barcast.schemas import BAR_KEY, SNAPSHOT_KEY


@dataclass(frozen=True)
class SnapshotCalendar:
    """Snapshot dates and the length of their lookback window in calendar days."""

    days: Sequence[date]
    lookback_days: int = LOOKBACK_DAYS

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise ValueError("the look-back must be at least one day")

    @classmethod
    def from_calls(
        cls, resolved_calls: DataFrame, lookback_days: int = LOOKBACK_DAYS
    ) -> "SnapshotCalendar":
        """Collect the distinct dates of completed calls. There are few, and as literals they prune the bar scan."""
        days = (
            resolved_calls.filter("status = 'completed'")
            .select("as_of")
            .distinct()
            .collect()
        )
        return cls(sorted(row.as_of for row in days), lookback_days)

    @property
    def series(self) -> Series:
        return Series(SNAPSHOT_KEY, ("bar_date",), max_rows=self.lookback_days)

    def periods(self) -> list[tuple[date, date]]:
        """Merge the lookback windows into disjoint [start, end) date ranges."""
        merged: list[tuple[date, date]] = []
        for day in sorted(self.days):
            start = date.fromordinal(max(day.toordinal() - self.lookback_days, 1))
            if merged and start <= merged[-1][1]:
                start = merged.pop()[0]
            merged.append((start, day))
        return merged

    def slots(self, tickers: DataFrame) -> DataFrame:
        """Return the (as_of, ticker) key of every expected snapshot."""
        return project(tickers, as_of=f"explode({self._day_array()})", ticker="ticker")

    def slices(self, bars: DataFrame) -> DataFrame:
        """Replicate each row for every snapshot date `as_of` whose lookback window contains its `bar_date`.

        Exploding each window into its dates turns the range join into an equi-join with a table of known size.
        """
        days = project(
            bars.sparkSession.range(1, numPartitions=1),
            as_of=f"explode({self._day_array()})",
        )
        date_lookup = with_columns(
            days, bar_date=f"explode(sequence(as_of - {self.lookback_days}, as_of - 1))"
        )
        bars_in_range = bars.filter(in_periods("bar_date", self.periods()))
        can_broadcast = len(self.days) * self.lookback_days <= BROADCAST_KEY_LIMIT
        return bars_in_range.join(
            broadcast(date_lookup) if can_broadcast else date_lookup.hint("merge"),
            "bar_date",
        )

    def touched_by(self, deliveries: DataFrame, tickers: DataFrame) -> DataFrame:
        """Return the (as_of, ticker) keys of the given tickers' snapshots whose lookback window contains a delivery."""
        affected_keys = project(
            self.slices(project(deliveries, *BAR_KEY)), *SNAPSHOT_KEY
        ).distinct()
        return project(affected_keys.join(tickers, "ticker"), *SNAPSHOT_KEY)

    def _day_array(self) -> str:
        return f"CAST({literal(sorted(set(self.days)))} AS array<date>)"


def resolve_calls(calls: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Add `as_of` and a status ('invalid_date', 'future_date' or 'completed') to each call of the daily job."""
    today = to_market_date("called_at", zone)
    return with_columns(
        calls,
        as_of=parse_date_param("date_param", today),
        status=f"""CASE WHEN as_of IS NULL THEN 'invalid_date'
                        WHEN as_of > {today} THEN 'future_date'
                        ELSE 'completed' END""",
    )


def get_first_call_per_day(resolved_calls: DataFrame) -> DataFrame:
    """Return the earliest `called_at` among the completed calls for each `as_of` date."""
    return aggregate(
        resolved_calls.filter("status = 'completed'"),
        ["as_of"],
        called_at="min(called_at)",
    )


def build_snapshot_features(
    bars: DataFrame, calendar: SnapshotCalendar, requested: DataFrame
) -> DataFrame:
    """Build snapshot rows with filled indicators; smoothing restarts at the first bar of each slice.

    `requested` holds distinct tickers or distinct (as_of, ticker) pairs. Bars are partitioned by ticker before being
    replicated across snapshot dates, so the copies are not shuffled and share their rolling window computations.
    """
    if len(calendar.days) <= 1:
        return prediction_features(
            calendar.slices(bars).join(requested, requested.columns), calendar.series
        )
    has_as_of = "as_of" in requested.columns
    n_tasks = estimate_snapshot_tasks(
        requested, calendar.lookback_days * (1 if has_as_of else len(calendar.days))
    )
    tickers = spread(requested, ["ticker"], n_tasks)
    if has_as_of:
        tickers = aggregate(tickers, ["ticker"], _days="collect_list(as_of)")
    tickers = tickers.hint("shuffle_hash")

    def build_slices(df: DataFrame) -> DataFrame:
        slices = calendar.slices(df)
        return (
            slices.join(tickers, "ticker").filter("array_contains(_days, as_of)")
            if has_as_of
            else slices
        )

    bars_in_range = spread(
        bars.filter(in_periods("bar_date", calendar.periods())), ["ticker"], n_tasks
    )
    return build_sliced_features(
        bars_in_range.join(tickers, "ticker"), build_slices, calendar.series
    )


def ingest_outcomes(expected_keys: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report each expected snapshot as 'ok', with its row count, latest date and logical name, or as 'no_data'."""
    snapshot_stats = aggregate(
        snapshots, SNAPSHOT_KEY, n_found="count(*)", last_bar_date="max(bar_date)"
    )
    return project(
        expected_keys.join(snapshot_stats, list(SNAPSHOT_KEY), "left"),
        *SNAPSHOT_KEY,
        outcome="IF(n_found IS NULL, 'no_data', 'ok')",
        n_rows="coalesce(n_found, 0)",
        last_bar_date="last_bar_date",
        snapshot_path=f"IF(n_found IS NULL, NULL, {snapshot_name('as_of', 'ticker')})",
    )


def aggregate_ingest_totals(outcomes: DataFrame) -> DataFrame:
    """Count the successful tickers, failed tickers and stored rows for each snapshot date."""
    return aggregate(
        outcomes,
        ["as_of"],
        n_successful="count_if(outcome = 'ok')",
        n_failed="count_if(outcome != 'ok')",
        n_rows="sum(n_rows)",
    )


def ingest_summary(
    resolved_calls: DataFrame, outcomes: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build each call's response: its status and, unless it was rejected, its lookback period and daily totals."""
    totals = {
        name: f"coalesce({name}, 0)" for name in ("n_successful", "n_failed", "n_rows")
    }
    summary_exprs = {"period_start": f"as_of - {lookback_days}", **totals}
    return project(
        resolved_calls.join(aggregate_ingest_totals(outcomes), "as_of", "left"),
        "call_id",
        "status",
        "as_of",
        **{
            name: f"IF(status = 'completed', {expr}, NULL)"
            for name, expr in summary_exprs.items()
        },
    )


def stale_snapshots(
    resolved_calls: DataFrame,
    deliveries: DataFrame,
    tickers: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find snapshots whose lookback window contains a late-arriving delivery, fetched after their date's last build."""
    calendar = SnapshotCalendar.from_calls(resolved_calls, lookback_days)
    builds = aggregate(
        resolved_calls.filter("status = 'completed'"),
        ["as_of"],
        built_at="max(called_at)",
    )
    if len(calendar.days) <= BROADCAST_KEY_LIMIT:
        builds = broadcast(builds)
    snapshot_deliveries = calendar.slices(
        project(deliveries, *BAR_KEY, "delivery_id", "fetched_at").distinct()
    )
    stale = aggregate(
        snapshot_deliveries.join(builds, "as_of").filter("fetched_at > built_at"),
        [*SNAPSHOT_KEY, "built_at"],
        n_deliveries="count(*)",
        n_days="count(DISTINCT bar_date)",
        first_bar_date="min(bar_date)",
        last_fetched_at="max(fetched_at)",
    )
    return project(stale.join(tickers, "ticker"), *stale.columns)


def snapshot_history_skew(bars: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Compute the mean absolute and last-bar differences of each snapshot's RSI and MACD from full-history values."""
    families = [rsi([14]), macd()]
    full_history = add_indicators(project(bars, *BAR_KEY, "adj_close"), families)
    baseline = project(
        full_history,
        *BAR_KEY,
        "adj_close",
        whole_rsi="rsi_14",
        whole_macd="macd_histogram",
    )
    sliced = add_indicators(calendar.slices(baseline), families, calendar.series)
    return aggregate(
        with_columns(
            sliced,
            rsi_skew="rsi_14 - whole_rsi",
            macd_skew="macd_histogram - whole_macd",
        ),
        SNAPSHOT_KEY,
        n_rows="count(*)",
        rsi_14_mean_abs="avg(abs(rsi_skew))",
        macd_mean_abs="avg(abs(macd_skew))",
        rsi_14_last="max_by(rsi_skew, bar_date)",
        macd_last="max_by(macd_skew, bar_date)",
    )
