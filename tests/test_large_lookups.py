"""Tests for lookups whose key set is too large to broadcast."""

import re

from barcast.operators.keyed import BROADCAST_KEY_LIMIT, KeySet
from barcast.session import session_settings
from barcast.sources.tables import GroupTable
from tests.builders import collect_sorted


def test_unmatched_groups_are_prefiltered_before_shuffle(
    spark, tmp_path, capsys, monkeypatch
):
    # Shrink the prefilter's bitmap so that it produces some false positives.
    monkeypatch.setattr("barcast.operators.keyed.SIEVE_WORDS", 7, raising=False)
    table = GroupTable(
        spark,
        str(tmp_path),
        {"side": "bigint", "name": "string", "id": "bigint"},
        ["side", "name"],
    )
    source_df = spark.range(4000).selectExpr(
        "id % 2 AS side", "string(id DIV 4) AS name", "id"
    )
    table.replace(source_df, source_df.drop("id").distinct())
    keys_df = source_df.filter("id % 100 < 1 OR id = 5").selectExpr(
        "int(side) AS side", "nullif(name, '0') AS name"
    )
    lookup_keys = KeySet(keys_df, BROADCAST_KEY_LIMIT + 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.find(lookup_keys)
        matched_df.explain()
        assert re.search(
            r"Exchange hashpartitioning.*LeftSemi",
            capsys.readouterr().out.split("FileScan")[0],
            re.S,
        )
        expected = sorted([5, 7, *range(100, 4000, 100), *range(102, 4000, 100)])
        assert [row["id"] for row in collect_sorted(matched_df, "id")] == expected
        assert len(expected) < lookup_keys.sieve(table.read()).count() < 800
