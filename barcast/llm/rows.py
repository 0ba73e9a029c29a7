"""Schema-agnostic, skew-tolerant helpers for row nesting, sampling and lookup joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from barcast.operators import keyed
from barcast.operators.frames import project


def nest_row(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add the named expressions and nest all input columns in a `row` struct to avoid name collisions."""
    return project(rows, **exprs, row="struct(*)")


def unnest_row(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Flatten the `row` struct and add the named expressions, replacing same-named fields regardless of their case."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: F.expr(expr).alias(name) for name, expr in exprs.items()}
    return rows.select(*columns.values())


def select_one_per_key(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Deduplicate on the SQL expression `key`, keeping only the keys listed in the single-column `keys_df`."""
    matched_df = (
        nest_row(rows, key=key)
        .dropDuplicates(["key"])
        .join(keys_df.toDF("key"), "key", "left_semi")
    )
    return unnest_row(matched_df)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `rows` to a checkpointed lookup table that has one row per `key`.

    The lookup table is counted and broadcast if it is small. Otherwise a shuffle join is used. Pass `salt_by` columns
    to salt that join when the key may be skewed.
    """
    if coalesce_to_cores(lookup_df).count() <= keyed.BROADCAST_KEY_LIMIT:
        return rows.join(broadcast(coalesce_to_cores(lookup_df)), key, how)
    if salt_by is None:
        return rows.join(lookup_df, key, how)
    return keyed.enrich_by_key(
        rows, [key], lambda keys: keys.join(lookup_df, key, how), salt_by
    )


def bounded_sample(rows: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Return up to `max_rows` rows with the lowest `key` hashes. Only about twice that many rows are sorted."""
    fraction = min(1.0, (2 * max_rows + 100) / max(rows.count(), 1))
    normalized_hash = F.expr(f"shiftrightunsigned(xxhash64({key}), 11) / pow(2, 53)")
    return (
        rows.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a checkpointed DataFrame to one partition per core, for a simple scan such as a count.

    This limits driver overhead, as the driver keeps metadata for every completed task, however small.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
