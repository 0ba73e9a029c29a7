"""Per-ticker training data selection and chronological train, validation and test splits."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from barcast.functions.literals import array, literal
from barcast.operators.bars import in_period, series_extremes
from barcast.operators.frames import aggregate, with_columns, with_columns_once, project
from barcast.operators.series import DAILY
from barcast.schemas import FEATURES

# Sample counts derived from `n_rows` and the settings. The products are floating-point values that get floored, so
# 170 samples with ratios 0.7 and 0.2 split into 118, 34 and 18.
SPLIT_SIZE_EXPRS = {
    "n_samples": "greatest(n_rows - sequence_length, 0)",
    "n_train": "floor(n_samples * train_ratio)",
    "n_val": "floor(n_samples * (train_ratio + val_ratio)) - n_train",
    "n_test": "n_samples - n_train - n_val",
}
HAS_ALL_SPLITS = "least(n_train, n_val, n_test) > 0"


@dataclass(frozen=True)
class RelevanceFilter:
    """Lower bounds that exclude an outdated price regime from training. An unset bound keeps every row."""

    min_price: float | None = None
    min_date: date | None = None

    @property
    def price_condition(self) -> str:
        return (
            "true"
            if self.min_price is None
            else f"adj_close >= {literal(float(self.min_price))}"
        )

    @property
    def condition(self) -> str:
        return f"{self.price_condition} AND {in_period(self.min_date, None)}"


def compute_filter_impact(history: DataFrame, relevance: RelevanceFilter) -> DataFrame:
    """Count each ticker's rows removed by the price filter, then by the date filter, and report the remaining range."""
    range_exprs = series_extremes(relevance.condition)
    counts = aggregate(
        history,
        ["ticker"],
        n_rows="count(*)",
        n_priced=f"count_if({relevance.price_condition})",
        n_kept=f"count_if({relevance.condition})",
        **range_exprs,
    )
    return project(
        counts,
        "ticker",
        "n_rows",
        n_price_removed="n_rows - n_priced",
        n_date_removed="n_priced - n_kept",
        n_kept="n_kept",
        price_pct="100D * n_price_removed / n_rows",
        date_pct="try_divide(100D * n_date_removed, n_priced)",
        total_pct="100D * (n_rows - n_kept) / n_rows",
        **{name: name for name in range_exprs},
    )


def select_training_window(
    history: DataFrame, settings: DataFrame, relevance: RelevanceFilter
) -> DataFrame:
    """Return each ticker's latest `df_size` rows that pass the relevance filter, with a zero-based `row_no`."""
    numbered = _number_rows_and_join_settings(
        history.filter(relevance.condition), settings, "df_size"
    )
    renumbered = project(
        numbered, *history.columns, row_no="position - greatest(n_rows - df_size, 0)"
    )
    return renumbered.filter("row_no >= 0")


def prepare_history(history: DataFrame, settings: DataFrame) -> DataFrame:
    """Number the history rows of tickers with valid settings and remove each ticker's `drop_columns`.

    The remaining columns vary by ticker, so they are returned as `column_names` and `column_values` arrays. Names in
    `drop_columns` must match exactly; unknown names are ignored.
    """
    columns = FEATURES | {"target": "target"}
    names = literal(list(columns))
    values = array(f"double({column})" for column in columns.values())
    pruned = with_columns_once(
        settings, column_names=f"array_except({names}, drop_columns)"
    )
    indexed = with_columns_once(
        pruned,
        slots=f"transform(column_names, name -> int(array_position({names}, name)) - 1)",
    )
    numbered = with_columns_once(
        _number_rows_and_join_settings(history, indexed, "column_names", "slots"),
        cells=values,
    )
    base_cols = "ticker", "bar_date", "position AS row_no", "n_rows"
    return project(
        numbered,
        *base_cols,
        "column_names",
        column_values="transform(slots, slot -> cells[slot])",
    )


def history_preview(
    history: DataFrame, settings: DataFrame, head: int = 50, tail: int = 10
) -> DataFrame:
    """Return the first `head` and last `tail` rows of each ticker's prepared history, unpivoted to one row per cell."""
    preview = prepare_history(history, settings).filter(
        f"row_no < {head} OR row_no >= n_rows - {tail}"
    )
    unpivot_expr = (
        "inline(arrays_zip(column_names, column_values)) AS (column_name, value)"
    )
    return project(preview, "ticker", "bar_date", "row_no", unpivot_expr)


def assign_temporal_splits(history: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the history rows that supply sample labels, with `sample_no` and a chronological `split_name`."""
    numbered = _number_rows_and_join_settings(
        history, settings, "sequence_length", "train_ratio", "val_ratio"
    )
    samples = with_columns(
        numbered, sample_no="position - sequence_length", **SPLIT_SIZE_EXPRS
    ).filter("sample_no >= 0")
    split_name = """CASE WHEN sample_no < n_train THEN 'train'
                         WHEN sample_no < n_train + n_val THEN 'validation'
                         ELSE 'test' END"""
    return project(samples, *history.columns, "sample_no", split_name=split_name)


def check_training_readiness(
    tickers: DataFrame, settings: DataFrame, row_counts: DataFrame, how: str = "left"
) -> DataFrame:
    """Return each ticker's status: 'ready' or the reason it cannot be trained.

    `row_counts` has `n_rows` for every ticker whose history exists, even if it is empty. With `how='full'`, tickers
    that appear only in `settings` or `row_counts` are also included.
    """
    join_keys = [name for name in row_counts.columns if name in tickers.columns]
    joined = tickers.join(settings, "ticker", how).join(
        project(row_counts, *join_keys, n_found="n_rows"), join_keys, how
    )
    status = f"""CASE WHEN is_valid IS NULL THEN 'no_params'
                      WHEN NOT is_valid THEN 'bad_params'
                      WHEN n_found IS NULL THEN 'no_history'
                      WHEN n_found = 0 THEN 'empty_history'
                      WHEN NOT {HAS_ALL_SPLITS} THEN 'too_short'
                      ELSE 'ready' END"""
    return project(
        with_columns(joined, n_rows="coalesce(n_found, 0)", **SPLIT_SIZE_EXPRS),
        *tickers.columns,
        status=status,
        n_rows="n_rows",
        **{
            name: f"IF(is_valid, {name}, NULL)"
            for name in ("sequence_length", "n_train", "n_val", "n_test")
        },
    )


def get_untrainable_reasons(
    tickers: DataFrame, settings: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each ticker's history row count, `n_history`, and the `reason` it cannot be trained, if any.

    A history feature is null only if the source bars never supplied it. If the settings request such features, the
    reason is 'missing_features' and the `missing_features` column lists them.
    """
    null_features = array(
        f"IF(count({column}) < count(*), {literal(name)}, NULL)"
        for name, column in FEATURES.items()
    )
    history_stats = aggregate(
        history, ["ticker"], n_rows="count(*)", absent=f"array_compact({null_features})"
    )
    requested = history_stats.join(
        project(settings, "ticker", "feature_cols"), "ticker"
    )
    missing_features = project(
        requested,
        "ticker",
        missing="array_join(array_intersect(feature_cols, absent), ',')",
    )
    return project(
        check_training_readiness(tickers, settings, history_stats).join(
            missing_features, "ticker", "left"
        ),
        "ticker",
        n_history="n_rows",
        reason="IF(status IN ('ready', 'too_short') AND missing != '', 'missing_features', nullif(status, 'ready'))",
        missing_features="IF(reason = 'missing_features', missing, NULL)",
    )


def _number_rows_and_join_settings(
    history: DataFrame, settings: DataFrame, *setting_cols: str
) -> DataFrame:
    numbered = with_columns(
        history, position=DAILY.position(), n_rows=DAILY.whole("count(*)")
    )
    return numbered.join(
        project(settings.filter("is_valid"), "ticker", *setting_cols), "ticker"
    )
