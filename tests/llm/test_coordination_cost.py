"""Tests for the operators' driver memory overhead: per-task metadata and collected results."""

import random
import re
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest

from barcast.llm import toxicity
from barcast.llm.components import find_connected_components
from barcast.llm.rows import join_lookup
from barcast.operators import keyed
from barcast.session import checkpoint, session_settings

PARTITIONS = 40
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_with_task_count(spark, action: Callable[[], list]) -> tuple[list, int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, MANY_PARTITIONS_CONF):
            rows = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return rows, sum(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info
    )


def test_connected_components_uses_few_tasks_for_small_graph(spark):
    edges_df = spark.range(1, 30).selectExpr("id AS node", "id - 1 AS parent")
    rows, task_count = run_with_task_count(
        spark, lambda: find_connected_components(edges_df).collect()
    )
    assert (
        sorted(rows) == [(node, 0) for node in range(1, 30)]
        and 0 < task_count < PARTITIONS
    )


@pytest.mark.parametrize("limit", [0, keyed.BROADCAST_KEY_LIMIT])
def test_connected_components_are_independent_of_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(keyed, "BROADCAST_KEY_LIMIT", limit)
    rng = random.Random(0)
    chain = rng.sample(range(200, 300), 100)
    edges = [
        *(rng.sample(range(200), 2) for _ in range(130)),
        *zip(chain, chain[1:]),
    ] * 2
    roots = list(range(300))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    assert sorted(find_connected_components(edges_df).collect()) == [
        (node, root) for node, root in enumerate(roots) if root < node
    ]


def test_lookup_join_uses_few_tasks_for_small_table_with_many_partitions(spark):
    lookup_df = checkpoint(
        spark.range(10, numPartitions=PARTITIONS).selectExpr("id", "2 * id AS twice")
    )
    rows, task_count = run_with_task_count(
        spark, lambda: join_lookup(spark.range(5), lookup_df, "id").collect()
    )
    assert (
        sorted(rows) == [(n, 2 * n) for n in range(5)] and 0 < task_count < PARTITIONS
    )


def test_release_memory_returns_fragmented_heap_memory_to_os():
    def get_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    blocks = [b"x" * (100_000 + n) for n in range(1000)]
    rss_before = get_rss_mb()
    del blocks[:-1]
    toxicity._release_memory()
    assert get_rss_mb() < rss_before - 60
