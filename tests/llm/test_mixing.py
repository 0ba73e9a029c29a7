from collections import Counter
from statistics import variance

import pytest

from barcast.llm import queries
from barcast.llm.mixing import mix_sources
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_column_by_id,
    extra_columns_preserved,
    make_edge_case_df,
    get_physical_plan,
    table,
)

SOURCE_DOC_COUNTS = {"web": 300, "books": 40, "rare": 2, None: 25, "unwanted": 10}
WEIGHTS = {"web": 1, "books": 2, "rare": 5, None: 1}
# Each word encodes its document ID and its position in that document.
ROWS = [
    (doc_id, " ".join(f"{doc_id}.{n}" for n in range(doc_id % 23)), "en", source)
    for doc_id, source in enumerate(Counter(SOURCE_DOC_COUNTS).elements())
]


def assert_mix_matches_targets(rows, texts: dict, weights: dict) -> None:
    source_sizes = Counter()
    sampled_counts = Counter()
    for row in rows:
        assert row.size == len(plain.words(texts[row.doc_id]))
        source_sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = plain.mix_targets(source_sizes, weights)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        full_epochs = sampled_counts[row.source] // row.source_size
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


def test_usage_blocks_and_passages_are_consistent(spark, as_if_large):
    mix = mix_sources(table(spark, ROWS), WEIGHTS, block_words=4, shard_blocks=25)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    passages = mix.passages().collect()
    assert_mix_matches_targets(usage, {row[0]: row[1] for row in ROWS}, WEIGHTS)

    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in passages for word in row.text.split(" ")
    )
    assert Counter(
        int(word.split(".")[0]) for word in word_counts.elements()
    ) == Counter({r.doc_id: r.taken for r in usage})
    assert all(row.text in ROWS[row.doc_id][1] for row in passages)
    assert sorted(25 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(Counter(block.source for block in blocks if len(block.words) != 4).values())
        <= 4
    )

    rebuilt_blocks = {(block.shard, block.slot): [] for block in blocks}
    word_epoch_counts = Counter()
    for draw in sorted(mix.draws().collect(), key=lambda draw: draw.offset):
        sampled_words, block = (
            ROWS[draw.doc_id][1].split()[draw.start : draw.end],
            rebuilt_blocks[draw.shard, draw.slot],
        )
        assert (draw.offset, draw.source) == (len(block), ROWS[draw.doc_id][3])
        block.extend(sampled_words)
        word_epoch_counts.update((word, draw.epoch) for word in sampled_words)
    assert list(rebuilt_blocks.values()) == [block.words for block in blocks]
    assert word_epoch_counts == Counter(
        (word, epoch) for word, count in word_counts.items() for epoch in range(count)
    )

    web_counts = Counter(block.shard for block in blocks if block.source == "web")
    web_share = web_counts.total() / len(blocks)
    assert (
        0.5
        < variance(web_counts[shard] for shard in range(len(blocks) // 25))
        / (25 * web_share * (1 - web_share))
        < 2
    )


def test_mix_depends_on_seed_but_not_row_order(spark):
    def collect_usage(rows: list, seed: int) -> set:
        return set(
            mix_sources(table(spark, rows), WEIGHTS, block_words=4, seed=seed)
            .usage()
            .collect()
        )

    assert (
        collect_usage(ROWS, 0) == collect_usage(ROWS[::-1], 0) != collect_usage(ROWS, 1)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    mix = mix_sources(
        make_edge_case_df(spark, "target", "epoch"), "source_size", share=2.0
    )
    rows = mix.passages().collect()
    assert Counter(row[:4] for row in rows) == Counter(
        2 * [row for row in EDGE_CASE_ROWS if plain.words(row[1])]
    )
    assert extra_columns_preserved(rows)
    assert Counter((row.doc_id, row.taken) for row in mix.usage().collect()) == Counter(
        (row[0], 2 * len(plain.words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert mix_sources(table(spark, []), WEIGHTS).usage().collect() == []


def test_empty_weights_sample_no_words(spark):
    assert {
        row[3:5] for row in mix_sources(table(spark, ROWS), {}).usage().collect()
    } == {(0, 0)}


def test_query_meets_targets_without_python_udfs(spark, small_data):
    sources = sorted(set(get_column_by_id(small_data, "documents", "source").values()))
    usage_df = queries.source_mix(spark, small_data)
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    assert_mix_matches_targets(
        usage_df.collect(), get_column_by_id(small_data, "documents", "text"), weights
    )
    assert "Python" not in get_physical_plan(usage_df)
