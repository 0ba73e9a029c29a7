"""Skew-resistant operators for deduplicating, enriching and filtering rows by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, expr, octet_length

from barcast.operators.frames import aggregate, project
from barcast.session import checkpoint

# Key sets within both limits are broadcast. Keys come from requests, so even a small set can hold very long strings.
BROADCAST_KEY_LIMIT = 500_000
BROADCAST_TEXT_BYTES = 2**25
HELD_KEY_LIMIT = 20_000
# Bloom filter size in 64-bit words. The false positive rate is about 3% with a million keys.
SIEVE_WORDS = 500_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order`.

    Spark also applies the rank-one filter map-side, so a hot key with millions of writes
    shuffles only one row per task.
    """
    order_by = ", ".join(f"{column} DESC" for column in order)
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return project(rows, "*", _rank=rank).filter("_rank = 1").drop("_rank")


def enrich_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    lookup: Callable[[DataFrame], DataFrame] | None = None,
    spread_by: str = "*",
    **aggregates: str,
) -> DataFrame:
    """Enrich each row with its key's `aggregates` and the columns added by `lookup`, using a salted join.

    Rows are first aggregated to one per key, so `lookup` joins without skew and processes each key once. The result
    is joined back on the key plus a salt, a hash of the `spread_by` columns, which distributes hot keys across tasks.
    Each key is replicated only for the salts its rows have. The join is null-safe, and drops rows whose key `lookup`
    removes. The input is read twice, so checkpoint it if it is expensive or nondeterministic.
    """
    num_partitions = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted_df = project(
        rows, "*", _salt=f"pmod(xxhash64({spread_by}), 4 * {num_partitions})"
    )
    per_key_df = aggregate(salted_df, keys, _salts="collect_set(_salt)", **aggregates)
    if lookup:
        per_key_df = lookup(per_key_df)
    added_columns = [
        name for name in per_key_df.columns if name not in (*keys, "_salts")
    ]
    key_aliases = {f"_{key}_key": key for key in keys}
    exploded_df = project(
        per_key_df, *added_columns, **key_aliases, _salt_key="explode(_salts)"
    )
    join_conditions = [f"{key} <=> {alias}" for alias, key in key_aliases.items()]
    joined_df = salted_df.join(
        exploded_df, expr(" AND ".join([*join_conditions, "_salt = _salt_key"]))
    )
    return joined_df.drop(*key_aliases, "_salt", "_salt_key")


@dataclass(frozen=True)
class KeySet:
    """Distinct keys, with upper bounds on their count and total string size in bytes.

    Sets of up to `HELD_KEY_LIMIT` keys are also cached on the driver in `held`, so reading them needs no Spark job.
    """

    keys: DataFrame
    size: int
    held: pa.Table | None = None
    text_bytes: int = 0

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Build a key set by deduplicating, checkpointing and counting `keys`."""
        return cls._counted(checkpoint(keys.distinct()))

    @classmethod
    def among(cls, keys: DataFrame) -> "KeySet":
        """Build a key set without checkpointing, for keys whose source is already materialized."""
        return cls._counted(keys.distinct())

    @classmethod
    def _counted(cls, distinct_df: DataFrame) -> "KeySet":
        head = distinct_df.limit(HELD_KEY_LIMIT + 1).toArrow()
        if len(head) <= HELD_KEY_LIMIT and head.nbytes <= BROADCAST_TEXT_BYTES:
            return cls._holding(head, distinct_df)
        string_columns = [
            name for name, dtype in distinct_df.dtypes if dtype == "string"
        ]
        size, text_bytes = distinct_df.agg(
            count("*"), F.sum(octet_length(concat_ws("", *string_columns)))
        ).first()
        return cls(distinct_df, size, text_bytes=text_bytes)

    @classmethod
    def _holding(cls, table: pa.Table, template_df: DataFrame) -> "KeySet":
        return cls(
            template_df.sparkSession.createDataFrame(table, template_df.schema),
            len(table),
            table,
            table.nbytes,
        )

    def only(self, *columns: str) -> "KeySet":
        projected_df = project(self.keys, *columns)
        if self.held is None:
            return KeySet(
                projected_df.distinct(), self.size, text_bytes=self.text_bytes
            )
        return self._holding(
            self.held.group_by(columns, use_threads=False).aggregate([]), projected_df
        )

    def values(self, column: str, limit: int | None = None) -> list | None:
        """Return a column's sorted distinct non-null values, or None if there are more than `limit`."""
        if self.held is None:
            distinct_df = project(self.keys, column).dropna().distinct()
            distinct_values = (
                distinct_df if limit is None else distinct_df.limit(limit + 1)
            ).toArrow()[0]
        else:
            distinct_values = self.held[column].unique().drop_null()
        return (
            sorted(distinct_values.to_pylist())
            if limit is None or len(distinct_values) <= limit
            else None
        )

    def bounds(self, column: str) -> tuple:
        """Return a column's minimum and maximum values."""
        if self.held is None:
            return tuple(
                bound[0].as_py()
                for bound in project(
                    self.keys, f"min({column})", f"max({column})"
                ).toArrow()
            )
        return tuple(pc.min_max(self.held[column]).as_py().values())

    def sieve(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows to reduce the shuffle in `select_from`. Allows false positives but no false negatives.

        If the key set is too large to broadcast, a single-hash Bloom filter of bounded size is broadcast instead.
        Otherwise the rows are returned unchanged.
        """
        if self._is_small:
            return rows
        dtypes = dict(rows.dtypes)
        key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtypes[name]})' for name in self.keys.columns)})"
        word_index = f"pmod(shiftright({key_hash}, 6), {SIEVE_WORDS})"
        bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
        bitmap_df = aggregate(
            project(self.keys, _word=word_index, _bit=bit_mask),
            ["_word"],
            _bits="bit_or(_bit)",
        )
        return rows.join(
            broadcast(bitmap_df),
            expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0"),
            "left_semi",
        )

    def spare_others(self, rows: DataFrame) -> DataFrame:
        """Prune non-matching rows early if the key set is small enough to broadcast. Requires a single key column.

        Uses a filter, which Catalyst pushes below windows partitioned by that column. A join would not be pushed down.
        """
        (column,) = self.keys.columns
        return (
            rows.filter(col(column).isin(broadcast(self.keys)))
            if self._is_small
            else rows
        )

    @property
    def _is_small(self) -> bool:
        return (
            self.size <= BROADCAST_KEY_LIMIT and self.text_bytes <= BROADCAST_TEXT_BYTES
        )

    def select_from(
        self,
        rows: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the rows that match a key, reduced by a per-key `reduce_fn` such as `get_latest_per_key`.

        Small key sets are broadcast and joined before the reduction, so non-matching rows are never shuffled; Catalyst
        would not push the join down itself. Large key sets are joined afterwards, once hot keys have been reduced.
        """
        if self._is_small:
            return reduce_fn(
                project(
                    rows.join(broadcast(self.keys), self.keys.columns, "left_semi"),
                    *rows.columns,
                )
            )
        reduced_df = reduce_fn(rows)
        return project(
            reduced_df.join(self.keys, self.keys.columns), *reduced_df.columns
        )
