"""Merge-on-read tables on plain Parquet: writers append batches, and readers resolve the latest records.

Each batch has its own folder and is committed once Spark writes its `_SUCCESS` marker. Nothing is overwritten or
deleted, so a failed job leaves the table unchanged, an update writes only what changed, and a DataFrame remains a
snapshot of the table at read time. A compacted batch supersedes all batches from its `since` onward, whose folders
can then be expired. Writers compact batches of similar size automatically; `compact` runs a full compaction.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from barcast.functions.dates import ALL_TIME, Period, in_periods
from barcast.functions.literals import literal
from barcast.operators.frames import aggregate, conform_to_schema, with_columns, project
from barcast.operators.keyed import KeySet, get_latest_per_key
from barcast.schemas import Schema, to_ddl
from barcast.sources.batches import (
    Batch,
    count_batches_to_compact,
    get_last_batch_number,
    list_active_batches,
)
from barcast.sources.files import total_bytes

# Maximum number of values in a pushed-down IN filter. Larger lookups fall back to a min/max range filter.
MAX_LISTED_VALUES = 100
# Approximate minimum number of rows per partition in a date-partitioned batch.
MIN_FOLDER_ROWS = 16_000


@dataclass(frozen=True)
class _BatchedTable(ABC):
    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]

    def batches(self) -> list[Batch]:
        """List the committed batches that have not been superseded by compaction, oldest first."""
        return list_active_batches(self.spark, self.path)

    def compact(self) -> None:
        """Rewrite the table's own rows as one batch, which is then read without a shuffle."""
        if len(batches := self.batches()) > 1:
            self._merge(batches, self._unused()._replace(since=batches[0].since))

    @abstractmethod
    def _merge(self, batches: list[Batch], target_batch: Batch) -> None: ...

    def _next_batch(self) -> Batch:
        batches = self.batches()
        if n_to_compact := count_batches_to_compact(
            [
                total_bytes(self.spark, f"{self.path}/{batch.folder()}")
                for batch in batches
            ]
        ):
            self._merge(
                batches[-n_to_compact:],
                self._unused()._replace(since=batches[-n_to_compact].since),
            )
        return self._unused()

    def _unused(self) -> Batch:
        batch_number = get_last_batch_number(self.spark, self.path) + 1
        return Batch(batch_number, batch_number)

    def _scan(self, part: str, schema: Schema, batches: list[Batch]) -> DataFrame:
        read_schema = schema | {"batch": "bigint"}
        if not batches:
            return conform_to_schema(self.spark.range(0).limit(0), read_schema)
        reader = self.spark.read.schema(to_ddl(read_schema)).option(
            "basePath", self.path
        )
        return project(
            reader.parquet(*(f"{self.path}/{batch.folder(part)}" for batch in batches)),
            *read_schema,
        )

    def _write(
        self, part: str, df: DataFrame, batch: Batch, partition_by: Sequence[str] = ()
    ) -> None:
        # Prices and indicators rarely repeat, so dictionary encoding only adds overhead.
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name, data_type in self.schema.items()
            if data_type == "double"
        }
        writer = df.write.options(**encoding_options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{batch.folder(part)}",
            partitionBy=list(partition_by) or None,
            compression="zstd",
        )


@dataclass(frozen=True)
class UpsertTable(_BatchedTable):
    """A table with one row per key: the highest by `order`, with ties resolved by the latest write.

    `inherited` holds rows that predate this table, such as another system's write log. They are treated as the oldest
    batch and are always read in place.

    Files are sorted by key. `dated_by`, a date key column, partitions them by month, and `bucket_by`, another key
    column, hashes them into `buckets` buckets. A small date-partitioned batch combines months and uses fewer buckets.
    Partition paths record the date range and bucket count, so the bucket count can be raised as the table grows.
    """

    order: Sequence[str] = ()
    inherited: DataFrame | None = None
    _: KW_ONLY
    dated_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 1

    def read(self) -> DataFrame:
        return self._current(self.batches(), self.inherited)

    def find(
        self, lookup_keys: KeySet, periods: Sequence[Period] = ALL_TIME
    ) -> DataFrame:
        """Look up rows by a subset of the key columns, restricted to `periods` if the table is date-partitioned.

        Only partitions that overlap the periods are read. Small key sets also prune buckets and row groups.
        """
        batches = self.batches()
        candidates_df = self._candidates(batches, lookup_keys, periods)
        return lookup_keys.select_from(
            candidates_df,
            lambda matched_df: self._newest(matched_df, batches, self.inherited),
        )

    def find_writes(
        self, lookup_keys: KeySet, periods: Sequence[Period] = ALL_TIME
    ) -> DataFrame:
        """Like `find`, but avoid the shuffle and include superseded rows that are inherited or not yet compacted."""
        return lookup_keys.select_from(
            self._candidates(self.batches(), lookup_keys, periods).drop("batch")
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace rows, and return the batch as written. Without an `order`, keys must be unique.

        A date-partitioned table counts the rows first, so `df` should be cheap to evaluate twice.
        """
        deduplicated_df = (
            get_latest_per_key(df, self.keys, self.order) if self.order else df
        )
        batch = self._next_batch()
        self._write_sorted(
            conform_to_schema(deduplicated_df, self.schema),
            batch,
            self._folders_for(df),
        )
        return self._current([batch])

    def upsert_if_any(self, df: DataFrame) -> DataFrame:
        """Like `upsert`, but skip the write if `df` is empty. `df` should be cheap to evaluate twice."""
        return self._current([]) if df.isEmpty() else self.upsert(df)

    def _current(
        self, batches: list[Batch], inherited_df: DataFrame | None = None
    ) -> DataFrame:
        return self._newest(self._written(batches, inherited_df), batches, inherited_df)

    def _candidates(
        self, batches: list[Batch], lookup_keys: KeySet, periods: Sequence[Period]
    ) -> DataFrame:
        pushdown_columns = dict.fromkeys(
            [self.keys[0], self.bucket_by] if batches else []
        )
        values_by_column = {
            name: lookup_keys.values(name, MAX_LISTED_VALUES)
            for name in pushdown_columns
            if name in lookup_keys.keys.columns
        }
        partition_filters = []
        row_filters = [
            _build_pushdown_filter(lookup_keys, name, values)
            for name, values in values_by_column.items()
        ]
        if values := values_by_column.get(self.bucket_by):
            partition_filters.append(_build_bucket_filter(values))
        if self.dated_by:
            partition_filters.append(
                expr(
                    " OR ".join(_overlap_expr(*period) for period in periods) or "false"
                )
            )
            row_filters.append(expr(in_periods(self.dated_by, periods)))
        return _apply_filters(
            self._written(batches, self.inherited, partition_filters), row_filters
        )

    def _written(
        self,
        batches: list[Batch],
        inherited_df: DataFrame | None,
        partition_filters: Sequence[Column] = (),
    ) -> DataFrame:
        partition_schema = dict.fromkeys(
            ("first_day", "last_day") if self.dated_by else (), "date"
        )
        partition_schema |= dict.fromkeys(
            ("buckets", "bucket") if self.bucket_by else (), "int"
        )
        df = _apply_filters(
            self._scan("rows", self.schema | partition_schema, batches),
            partition_filters,
        ).drop(*partition_schema)
        return (
            df
            if inherited_df is None
            else df.unionByName(
                with_columns(conform_to_schema(inherited_df, self.schema), batch="0L")
            )
        )

    def _newest(
        self, df: DataFrame, batches: list[Batch], inherited_df: DataFrame | None
    ) -> DataFrame:
        is_unique = inherited_df is None and len(batches) <= 1
        return (
            df
            if is_unique
            else get_latest_per_key(df, self.keys, [*self.order, "batch"])
        ).drop("batch")

    def _merge(self, batches: list[Batch], target_batch: Batch) -> None:
        df = self._written(batches, None)
        self._write_sorted(
            self._newest(df, batches, None), target_batch, self._folders_for(df)
        )

    def _folders_for(self, df: DataFrame) -> dict[str, str]:
        partition_exprs, n_buckets = {}, self.buckets
        if self.dated_by:
            month_expr = (
                f"(12 * (year({self.dated_by}) - 1970) + month({self.dated_by}) - 1)"
            )
            n_rows, months = project(
                df, "greatest(count(*), 1)", f"collect_set({month_expr})"
            ).first()
            months = months or [0]
            months_per_partition = -(-MIN_FOLDER_ROWS * len(months) // n_rows)
            first_month_expr = f"{month_expr} - ({month_expr} - {min(months)}) % {months_per_partition}"
            partition_exprs["first_day"] = (
                f"add_months(DATE'1970-01-01', {first_month_expr})"
            )
            partition_exprs["last_day"] = (
                f"add_months(DATE'1970-01-01', least({first_month_expr} + {months_per_partition}, {max(months) + 1})) - 1"
            )
            n_buckets = min(
                n_buckets, max(1, n_rows // (MIN_FOLDER_ROWS * len(months)))
            )
        if self.bucket_by:
            partition_exprs |= {
                "buckets": str(n_buckets),
                "bucket": f"pmod(xxhash64({self.bucket_by}), {n_buckets})",
            }
        return partition_exprs

    def _write_sorted(
        self, df: DataFrame, batch: Batch, partition_exprs: dict[str, str]
    ) -> None:
        rebalanced_df = with_columns(df, **partition_exprs).hint(
            "rebalance", *(partition_exprs or self.keys)
        )
        self._write(
            "rows",
            rebalanced_df.sortWithinPartitions(*partition_exprs, *self.keys),
            batch,
            list(partition_exprs),
        )


@dataclass(frozen=True)
class GroupTable(_BatchedTable):
    """A table with many rows per key, replaced as a group. A group replaced with no rows still exists but is empty."""

    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self._current(self.batches())

    def find(self, lookup_keys: KeySet) -> DataFrame:
        """Look up groups by the first key column and optionally others, pruning unrelated partitions and row groups."""
        condition = _build_pushdown_filter(
            lookup_keys,
            self.keys[0],
            lookup_keys.values(self.keys[0], MAX_LISTED_VALUES),
        )
        return lookup_keys.select_from(
            lookup_keys.sieve(self._current(self.batches(), condition))
        )

    def groups(self) -> DataFrame:
        """Return the keys of all written groups, including empty ones."""
        return self._owners(self.batches()).drop("batch")

    def replace(self, df: DataFrame, groups: DataFrame) -> None:
        """Overwrite `groups` with `df`, leaving other groups unchanged. `groups` must include every key in `df`."""
        self._commit(df, groups, self._next_batch())

    def _current(
        self, batches: list[Batch], condition: Column | str = "true"
    ) -> DataFrame:
        if len(batches) <= 1:
            return project(
                self._scan("rows", self.schema, batches).filter(condition), *self.schema
            )
        # Skip listing the data files of batches whose groups have all been replaced, e.g. after a full rebuild.
        latest_batches_df = self._owners(batches).filter(condition)
        batch_numbers = project(latest_batches_df, "batch").distinct().collect()
        df = self._scan(
            "rows",
            self.schema,
            [batch for batch in batches if (batch.number,) in batch_numbers],
        ).filter(condition)
        return project(
            (
                df.join(latest_batches_df, [*self.keys, "batch"], "left_semi")
                if batch_numbers[1:]
                else df
            ),
            *self.schema,
        )

    def _merge(self, batches: list[Batch], target_batch: Batch) -> None:
        self._commit(self._current(batches), self._owners(batches), target_batch)

    def _commit(self, df: DataFrame, groups: DataFrame, batch: Batch) -> None:
        # Write the rows last, because their _SUCCESS marker commits the batch.
        self._write("groups", project(groups, *self.keys), batch)
        self._write(
            "rows", conform_to_schema(df, self.schema), batch, self.partition_by
        )

    def _owners(self, batches: list[Batch]) -> DataFrame:
        """Return each key with the latest batch that wrote it."""
        groups_df = self._scan(
            "groups", {key: self.schema[key] for key in self.keys}, batches
        )
        return aggregate(groups_df, self.keys, batch="max(batch)")


def _build_pushdown_filter(
    lookup_keys: KeySet, column: str, values: list | None
) -> Column:
    """Build a predicate that matches all lookup values of a column and supports Parquet data skipping."""
    return (
        col(column).between(*lookup_keys.bounds(column))
        if values is None
        else col(column).isin(values)
    )


def _build_bucket_filter(keys: list) -> Column:
    # Avoid higher-order functions such as `exists`: Spark prunes partitions in concurrent threads, which would share
    # the lambda variable and miss keys.
    n_buckets = col("buckets")
    return col("bucket").isin([pmod(xxhash64(lit(key)), n_buckets) for key in keys])


def _overlap_expr(start: date | None, end: date | None) -> str:
    bounds = [
        f"{comparison} {literal(day)}"
        for comparison, day in (("last_day >=", start), ("first_day <", end))
        if day
    ]
    return " AND ".join(bounds) or "true"


def _apply_filters(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    return df.filter(reduce(operator.and_, conditions)) if conditions else df
