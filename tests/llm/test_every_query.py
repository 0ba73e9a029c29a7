"""Tests for behavior shared by all corpus queries and writers."""

import pytest

from barcast.llm import queries
from barcast.llm.mixing import mix_sources
from barcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import table


def test_empty_input_produces_no_blocks_or_shards(spark, tmp_path):
    assert mix_sources(table(spark, []), {"web": 1}).blocks().collect() == []
    write_shards(assign_shards(table(spark, []), capacity=10), str(tmp_path / "shards"))
    assert (tmp_path / "shards").is_dir() and not list(tmp_path.rglob("shard=*"))
