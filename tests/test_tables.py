import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from barcast.functions.literals import literal
from barcast.operators.keyed import KeySet
from barcast.sources import files
from barcast.sources.batches import Batch, count_batches_to_compact
from barcast.sources.tables import GroupTable, UpsertTable
from tests.builders import make_df

SCHEMA = {"key": "string", "rank": "int", "value": "string"}


def rows(spark, *values: tuple):
    return make_df(spark, "key string, rank int, value string", values)


def collect_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_upsert_keeps_latest_row_and_reads_are_snapshot_isolated(spark, tmp_path):
    inherited_df = rows(spark, ("a", 1, "old"), ("a", 5, "inherited"), ("b", 1, "old"))
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["rank"], inherited_df)
    before_df = table.read()
    table.upsert(
        rows(spark, ("a", 4, "late"), ("b", 2, "new"), ("b", 2, "new"), ("c", 1, "new"))
    )
    expected = [("a", 5, "inherited"), ("b", 2, "new"), ("c", 1, "new")]
    assert collect_tuples(table.read()) == expected
    table.upsert(rows(spark, ("c", 0, "late")))
    UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["rank"]).compact()
    assert len(table.batches()) == 1 and collect_tuples(table.read()) == expected
    assert collect_tuples(before_df) == [("a", 5, "inherited"), ("b", 1, "old")]


def test_replace_overwrites_entire_groups_and_allows_empty_groups(spark, tmp_path):
    table = GroupTable(spark, str(tmp_path), SCHEMA, ["key"], partition_by=["rank"])
    assert collect_tuples(table.read()) == collect_tuples(table.groups()) == []
    initial_df = rows(
        spark, ("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old"), ("c", 1, "old")
    )
    table.replace(initial_df, groups=initial_df)
    table.replace(rows(spark, ("a", 3, "new")), groups=rows(spark, ("a",), ("b",)))
    for _ in ("as written", "compacted"):
        assert collect_tuples(table.read()) == [("a", 3, "new"), ("c", 1, "old")]
        assert collect_tuples(table.groups()) == [("a",), ("b",), ("c",)]
        table.compact()
    assert len(table.batches()) == 1


def test_auto_compaction_merges_small_batches_and_keeps_inherited_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barcast.sources.batches.MAX_BATCHES", 2)
    table = UpsertTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        inherited=rows(spark, ("z", 0, "inherited")),
    )
    for n, key in enumerate("aba"):
        table.upsert(rows(spark, (key, n, "new")))
    assert [batch.since < batch.number for batch in table.batches()] == [True, False]
    assert collect_tuples(table.read()) == [
        ("a", 2, "new"),
        ("b", 1, "new"),
        ("z", 0, "inherited"),
    ]


def test_auto_compaction_does_not_rewrite_large_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barcast.sources.batches.MAX_BATCHES", 2)
    monkeypatch.setattr("barcast.sources.batches.SMALL_BATCH_BYTES", 20_000)
    table = GroupTable(spark, str(tmp_path), SCHEMA, ["key"])
    large_df = spark.range(2000).selectExpr("string(id) AS key", "md5(key) AS value")
    table.replace(large_df, groups=large_df)
    (large_batch,) = table.batches()
    for key_to_clear in "123":
        table.replace(rows(spark), groups=rows(spark, (key_to_clear,)))
    assert len(table.batches()) == 3 and table.batches()[0] == large_batch
    assert table.read().count() == 1997


@pytest.mark.parametrize("megabytes", [(0.01,), (11,), (500,), (0.01, 1, 40, 3000)])
def test_compaction_bounds_batch_count_and_write_amplification(megabytes):
    rng = random.Random(0)
    batch_sizes = []
    peak_batch_count = 0
    rewritten_bytes = 0
    for _ in range(10_000):
        if num_to_compact := count_batches_to_compact(batch_sizes):
            batch_sizes[-num_to_compact:] = [sum(batch_sizes[-num_to_compact:])]
            rewritten_bytes += batch_sizes[-1] if batch_sizes[-1] > 32 * 2**20 else 0
        batch_sizes.append(rng.choice(megabytes) * 2**20)
        peak_batch_count = max(peak_batch_count, len(batch_sizes))
    assert peak_batch_count <= (
        16 if max(megabytes) < 1 else 64
    ) and rewritten_bytes < 7 * sum(batch_sizes)


def test_file_listing_on_read_stays_bounded_as_writes_accumulate(
    spark, tmp_path, monkeypatch
):
    def spy_find(*args, original_find=files.find):
        listed_files.extend(matches := original_find(*args))
        return matches

    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    listed_files = []
    monkeypatch.setattr(files, "find", spy_find)
    for first, last in ((1, 20), (23, 10_000)):
        # Create empty fake batches. Every eighth is a compaction of all earlier ones, and the last is uncommitted.
        for batch_number in range(first, last + 2):
            batch_dir = (
                tmp_path
                / Batch(batch_number, batch_number if batch_number % 8 else 1).folder()
            )
            batch_dir.mkdir(parents=True)
            if batch_number <= last:
                (batch_dir / "_SUCCESS").touch()
        table.upsert(rows(spark, ("a", last, "new")))
        listed_files.clear()
        assert (
            collect_tuples(table.read()) == [("a", last, "new")]
            and len(listed_files) < 70
        )
        assert table.batches()[-1] == (last + 2, last + 2)


@pytest.mark.parametrize("held_keys", [0, 1000])
@pytest.mark.parametrize("listed_values", [1, 100])
def test_lookup_matches_special_characters_literally_regardless_of_key_count(
    spark, tmp_path, monkeypatch, held_keys, listed_values
):
    monkeypatch.setattr("barcast.operators.keyed.HELD_KEY_LIMIT", held_keys)
    monkeypatch.setattr("barcast.sources.tables.MAX_LISTED_VALUES", listed_values)
    special_rows = sorted(
        (key, 1, None)
        for key in ("${spark.app.name}", "${env:HOME}", "O'B\\", "a\x00\n`b`", "😀")
    )
    source_df = rows(spark, *special_rows, ("other", 1, None))
    upsert_table = UpsertTable(
        spark, str(tmp_path / "rows"), SCHEMA, ["key"], bucket_by="key", buckets=3
    )
    group_table = GroupTable(spark, str(tmp_path / "groups"), SCHEMA, ["key"])
    upsert_table.upsert(source_df)
    group_table.replace(source_df, groups=source_df)
    lookup_keys, empty_keys = (
        KeySet.of(keys_df.select("key"))
        for keys_df in (rows(spark, *special_rows, (None,)), rows(spark))
    )
    assert (
        collect_tuples(upsert_table.find(lookup_keys))
        == collect_tuples(group_table.find(lookup_keys))
        == special_rows
    )
    assert (
        collect_tuples(upsert_table.find(empty_keys))
        == collect_tuples(group_table.find(empty_keys.only("key")))
        == []
    )


def test_literal_prevents_variable_substitution(spark):
    assert (
        spark.range(1).selectExpr(literal("\\${spark.app.name}'")).first()[0]
        == "\\${spark.app.name}'"
    )


def test_lookup_prunes_buckets_after_bucket_count_changes(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], bucket_by="key", buckets=3
    )
    table.upsert(spark.range(300).selectExpr("string(id) AS key", "1 AS rank"))
    replace(table, buckets=5).upsert(
        spark.range(0, 300, 2).selectExpr("string(id) AS key", "2 AS rank")
    )
    lookup_keys = KeySet.of(spark.range(100, 250).selectExpr("string(id) AS key"))
    assert collect_tuples(table.find(lookup_keys)) == [
        (str(n), 2 - n % 2, None) for n in range(100, 250)
    ]

    other_bucket_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "8" not in pq.read_table(path)["key"].to_pylist()
    ]
    for path in other_bucket_files:
        path.write_bytes(
            b"deliberately corrupted, so that reading this file would fail"
        )
    assert len(other_bucket_files) == 6
    assert collect_tuples(table.find(KeySet.of(rows(spark, ("8",)).select("key")))) == [
        ("8", 2, None)
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = GroupTable(spark, str(tmp_path), SCHEMA, ["key"])
    initial_df = rows(spark, ("a", 1, "old"))
    table.replace(initial_df, groups=initial_df)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(4).selectExpr(
                "'a' AS key", "IF(id = 3, raise_error('stopped'), 1) AS rank"
            ),
            initial_df,
        )
    assert collect_tuples(table.read()) == [("a", 1, "old")]
    table.replace(rows(spark, ("a", 2, "new")), groups=initial_df)
    assert collect_tuples(table.read()) == [("a", 2, "new")]
