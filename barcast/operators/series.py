"""Window specifications for time series, and chunking of unbounded series so that each chunk fits in one task."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.tasks import spread, estimate_file_tasks
from barcast.session import checkpoint

CHUNK_ROWS = 20_000


@dataclass(frozen=True)
class Series:
    """Builder of SQL window expressions for series partitioned by `keys` and sorted by `order`.

    `max_rows` is an optional upper bound on the length of every series, used only to choose a cheaper plan.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    max_rows: int | None = None

    def within(self, *keys: str) -> "Series":
        return Series((*self.keys, *keys), self.order)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by `keys` to bound task size. Series with `max_rows` were already partitioned when sliced."""
        return df if self.max_rows else spread(df, self.keys, estimate_file_tasks(df))

    def position(self) -> str:
        """Return an expression for the zero-based row number within the series."""
        return f"(row_number() {self._over()} - 1L)"

    def lag(self, value: str, offset: int = 1, default: str = "NULL") -> str:
        return f"lag({value}, {offset}, {default}) {self._over()}"

    def lead(self, value: str, offset: int = 1) -> str:
        return f"lead({value}, {offset}) {self._over()}"

    def trailing(self, agg_expr: str, window_size: int) -> str:
        """Return a rolling aggregate over the last `window_size` rows, including the current row."""
        return f"{agg_expr} {self._over(f'ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW')}"

    def running(self, agg_expr: str) -> str:
        return f"{agg_expr} {self._over('ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW')}"

    def earlier(self, agg_expr: str) -> str:
        return f"{agg_expr} {self._over('ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"

    def whole(self, agg_expr: str) -> str:
        # Use RANGE: with the equivalent ROWS frame, Spark would evaluate each `first` in a separate pass.
        return f"{agg_expr} {self._over('RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"

    def _over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)} {frame})"


# A daily series has at most one row per day regardless of trading volume, so it fits in a single task.
DAILY = Series(("ticker",), ("bar_date",))


def add_row_numbers(df: DataFrame, series: Series) -> DataFrame:
    """Add the series length `series_rows` and zero-based `row_no` without moving a whole series into one partition.

    Range partitioning balances the rows regardless of key or time skew. The result is checkpointed because range
    boundaries are sampled, so recomputation could assign rows to different partitions.
    """
    sort_cols = (*series.keys, *series.order)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed = checkpoint(
        with_columns(
            sorted_df,
            _range="spark_partition_id()",
            _id="monotonically_increasing_id()",
        )
    )
    segment_keys = [*series.keys, "_range"]
    sizes = aggregate(indexed, segment_keys, n_rows="count(*)", first_id="min(_id)")
    segments = Series(series.keys, ("_range",))
    offset_expr = f"coalesce({segments.earlier('sum(n_rows)')}, 0) - first_id"
    offsets = project(
        sizes,
        *segment_keys,
        _shift=offset_expr,
        series_rows=segments.whole("sum(n_rows)"),
    )
    return project(
        indexed.join(offsets, segment_keys),
        *df.columns,
        "series_rows",
        row_no="_id + _shift",
    )


def split_into_overlapping_chunks(
    df: DataFrame, series: Series, overlap: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Split each series into chunks of `chunk_rows` rows, each prefixed with copies of the preceding `overlap` rows.

    A window that looks back at most `overlap` rows gives the same result within `chunk` as over the whole series.
    The copies are flagged with `is_overlap` and should be dropped afterwards.
    """
    primary_chunk = f"row_no DIV {chunk_rows}"
    chunk_ids = f"explode(sequence({primary_chunk}, least(row_no + {overlap}, series_rows - 1) DIV {chunk_rows}))"
    exploded = with_columns(add_row_numbers(df, series), chunk=chunk_ids)
    return project(
        exploded, *df.columns, "row_no", "chunk", is_overlap=f"chunk > {primary_chunk}"
    )
