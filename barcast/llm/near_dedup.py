"""Near-duplicate detection with Order MinHash, verified by banded alignment."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, expr

from barcast.llm.components import find_connected_components
from barcast.llm.formulas import DOCUMENT_KEY
from barcast.llm.kernels.alignment import link_blocks
from barcast.llm.kernels.order_minhash import (
    OrderMinHasher,
    add_counts,
    claim_cells,
    contested_cells,
    count_tokens,
    hash_words,
    hash_shingles,
    select_rare_tokens,
)
from barcast.llm.rows import join_lookup, select_one_per_key, coalesce_to_cores
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.keyed import enrich_by_key
from barcast.session import checkpoint

# Maximum number of cells in the token frequency table (16 MB). Affects search performance, not the result.
TOKEN_CELLS = 2**22
# Maximum number of blocks tracked per text. A pair already compared only in untracked blocks is just aligned again.
MAX_TRACKED_BLOCKS = 48
_FIRST_DOCUMENT = "min(struct(document.doc_id IS NULL, document)).document"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Texts are lowercased and split on whitespace. Two texts match if their edit similarity (one minus the word-level
    edit distance divided by the longer length) is at least `similarity`. Only the alignment determines a match.

    Texts become candidates for alignment if any of their `sketches` collide. Each collides with a probability of about
    their shingle Jaccard similarity to the power of `picks`. For randomly placed edits, recall with the defaults is
    99.8% with 10% of words changed, 93% with 15% changed, and 70% at the threshold. Clustered edits hurt recall less.

    A bucket with more than `block_texts` texts or `block_words` words is oversized and is split for verification.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 32
    picks: int = 2
    block_texts: int = 128
    block_words: int = 250_000


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id`, `class_size`, `kept` and `text_digest` (its text hash).

    Each cluster (class) is a connected component of the matches defined by `config`. Its smallest ID is used as
    `class_id`, and that document is kept.

    Exact duplicates collapse into one node. Nodes that share a sketch are verified together in one task. Oversized
    buckets take two passes, with no loss of matches: random blocks connect most of their nodes, then an exact filter
    finds all remaining candidates that could merge two clusters.

    Null, empty and blank texts form one cluster. A text shorter than a shingle is a single shingle, and long texts are
    not truncated; alignment time is proportional to length times edit distance, up to the threshold. Null IDs sort
    last. Rows with the same ID and text count as one document; the digest breaks ties between rows that share only
    the ID. Empty input produces empty output, and other columns are ignored.
    """
    sketches = checkpoint(_compute_sketches(docs, config))
    labels = _cluster_texts(docs, sketches, config).drop("document")
    doc_keys = project(
        sketches.select("document").distinct(), "document", "document.digest"
    )
    labeled_docs = checkpoint(
        enrich_by_key(
            doc_keys, ["digest"], lambda keys: keys.join(labels, "digest"), "document"
        )
    )
    clusters = enrich_by_key(
        labeled_docs,
        ["label"],
        spread_by="document",
        first=_FIRST_DOCUMENT,
        class_size="count(*)",
    )
    return project(
        clusters,
        "document.doc_id",
        class_id="first.doc_id",
        class_size="class_size",
        kept="document = first",
        text_digest="lower(hex(digest))",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by `find_near_duplicates`."""
    labels = _cluster_texts(docs, checkpoint(_compute_sketches(docs, config)), config)
    return select_one_per_key(
        docs,
        DOCUMENT_KEY,
        aggregate(labels, ["label"], kept=_FIRST_DOCUMENT).select("kept"),
    )


def _cluster_texts(
    docs: DataFrame, sketches: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return each distinct text's `digest`, first `document` and cluster `label`."""
    nodes = _deduplicate_texts(sketches)
    members = checkpoint(_find_bucket_members(nodes, config))
    texts = project(
        checkpoint(_get_candidate_texts(docs, nodes, members)), "*", label="node"
    )
    components = find_connected_components(
        _verify_candidates(_assign_initial_blocks(members), texts, config)
    )
    labels = _update_labels(
        project(nodes, "digest", "document", label="node"), components
    )

    unresolved_texts = checkpoint(
        texts.drop("label").join(_find_unresolved_nodes(members, components), "node")
    )
    if total_words := coalesce_to_cores(unresolved_texts).agg(F.sum("size")).first()[0]:
        blocks = _assign_remaining_blocks(unresolved_texts, total_words, config)
        labels = _update_labels(
            labels,
            find_connected_components(
                _verify_candidates(blocks, unresolved_texts, config)
            ),
        )
    return labels


def _compute_sketches(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    shingle_size = config.shingle_words
    hasher = OrderMinHasher(config.sketches, config.picks)

    @arrow_udf("size bigint, buckets array<bigint>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sizes, buckets = [], []
        for text in texts:
            word_hashes = hash_words(text.as_py())
            sizes.append(len(word_hashes))
            buckets.append(hasher(hash_shingles(word_hashes, shingle_size)))
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(buckets)], ["size", "buckets"]
        )

    sketches = docs.select(
        expr(DOCUMENT_KEY).alias("document"), sketch_texts("text").alias("sketch")
    )
    return sketches.select("document", "sketch.*")


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct text, with the first `document` that contains it."""
    with_digests = project(sketches, "*", "document.digest")
    texts = aggregate(
        with_digests,
        ["digest"],
        document=_FIRST_DOCUMENT,
        size="first(size)",
        buckets="first(buckets)",
    )
    return project(checkpoint(texts), "*", node="monotonically_increasing_id()")


def _find_bucket_members(nodes: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each `node` with the `pivot` (smallest node) and `parts` (partition count) of every bucket it shares.

    The number of shared buckets grows with the corpus, so only the few oversized ones use a lookup join. The others
    each fit in one task.
    """
    entries = project(nodes, "node", "size", bucket="explode(buckets)")
    partition_count_expr = _partition_count("count(*)", "sum(size)", config)
    buckets = aggregate(
        entries,
        ["bucket"],
        pivot="min(node)",
        texts="count(*)",
        parts=partition_count_expr,
    )
    shared_buckets = checkpoint(
        project(buckets.filter("texts > 1"), "bucket", "pivot", "parts")
    )
    joined_df = join_lookup(
        entries, shared_buckets.filter("parts > 1"), "bucket", "node", how="left"
    )
    unmatched_df = joined_df.filter("parts IS NULL").select("bucket", "node")
    small_bucket_members = unmatched_df.join(
        shared_buckets.filter("parts = 1").hint("merge"), "bucket"
    ).select("node", "pivot", "parts")
    return (
        joined_df.filter("parts > 1")
        .select(*small_bucket_members.columns)
        .union(small_bucket_members)
        .distinct()
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    candidates = checkpoint(
        nodes.select("node", "document", "size").join(members, "node", "left_semi")
    )
    texts = join_lookup(
        project(docs, "text", document=DOCUMENT_KEY), candidates, "document"
    )
    return texts.drop("document").dropDuplicates(["node"])


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each node to its blocks for the first verification pass.

    All small buckets with the same pivot form one block, so a text is shuffled once rather than once per sketch. A
    node in oversized buckets goes to a random partition of both the largest and the smallest, which connects the
    partitions.
    """
    small_bucket_blocks = project(
        members.filter("parts = 1"), "node", block="array(pivot, -1, -1)"
    )
    min_max_expr = "array(min(struct(parts, pivot)), max(struct(parts, pivot)))"
    selected_buckets = project(
        aggregate(members.filter("parts > 1"), ["node"], both=min_max_expr),
        "node",
        "posexplode(both)",
    )
    partition_expr = "pmod(xxhash64(node, pos), 2 * col.parts)"
    return small_bucket_blocks.union(
        project(
            selected_buckets,
            "node",
            block=f"array(col.pivot, col.parts, {partition_expr})",
        )
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `node` and `label` of each member of an oversized bucket that still spans multiple clusters."""
    oversized_df = _update_labels(
        with_columns(members.filter("parts > 1"), label="node"), components
    )
    flagged_df = enrich_by_key(
        oversized_df,
        ["pivot", "parts"],
        spread_by="node",
        is_mixed="min(label) < max(label)",
    )
    return flagged_df.filter("is_mixed").select("node", "label").distinct()


def _assign_remaining_blocks(
    unresolved_texts: DataFrame, total_words: int, config: NearDuplicateConfig
) -> DataFrame:
    """Build bounded-size blocks covering every pair of unresolved texts that could merge two clusters.

    Each pivot's texts are hash partitioned, with `outsider` texts (those outside the dominant cluster) in the first
    partitions. A block is a pair of partitions, at least one of which holds `outsider` texts.
    """

    def partition_count_expr(predicate: str) -> str:
        return _partition_count(
            f"count_if({predicate})", f"sum(if({predicate}, size, 0))", config
        )

    candidates = checkpoint(
        _find_cross_cluster_candidates(
            checkpoint(_index_rare_tokens(unresolved_texts, total_words, config))
        )
    )
    with_counts = enrich_by_key(
        candidates,
        ["pivot"],
        spread_by="node",
        outer=partition_count_expr("outsider"),
        inner=partition_count_expr("NOT outsider"),
    )
    partition_expr = (
        "if(outsider, pmod(xxhash64(node), outer), outer + pmod(xxhash64(node), inner))"
    )
    assignments = project(
        with_counts.filter("outer > 0"),
        "node",
        "pivot",
        "outsider",
        "outer",
        "inner",
        part=partition_expr,
    )
    paired_partitions_expr = "filter(sequence(0, if(outsider, outer + inner, outer) - 1), p -> p != part OR outer + inner = 1)"
    block_expr = f"explode(transform({paired_partitions_expr}, p -> array(pivot, least(p, part), greatest(p, part))))"
    return project(assignments, "node", block=block_expr)


def _index_rare_tokens(
    unresolved_texts: DataFrame, total_words: int, config: NearDuplicateConfig
) -> DataFrame:
    """Return each text's rarest tokens with their `reach`: the max size of a near duplicate sharing no rarer token."""
    selection_args = config.similarity, config.block_texts
    cells = min(16 * total_words, TOKEN_CELLS)
    count_fn = partial(count_tokens, cells=cells)
    partial_counts = unresolved_texts.select("text").mapInArrow(
        count_fn, "first bigint, cells array<int>, counts array<int>"
    )
    segments = (
        partial_counts.repartition("first")
        .mapInArrow(add_counts, "first bigint, counts array<int>")
        .toArrow()
    )
    frequencies = np.zeros(cells, np.int32)
    for start, counts in zip(segments["first"].to_pylist(), segments["counts"]):
        frequencies[start : start + len(counts)] = counts.values.to_numpy()[
            : cells - start
        ]
    frequencies_bc = unresolved_texts.sparkSession.sparkContext.broadcast(frequencies)

    @arrow_udf("tokens array<bigint>, reaches array<bigint>")
    def extract_rare_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                select_rare_tokens(
                    hash_words(text.as_py()), frequencies_bc.value, *selection_args
                )
                for text in texts
            ]
        )

    rare_tokens = checkpoint(
        unresolved_texts.select(
            "node", "label", "size", extract_rare_tokens("text").alias("rare")
        )
    )
    return _filter_cross_cluster_tokens(
        project(rare_tokens, "node", "label", "size", "rare.*"), cells
    )


def _filter_cross_cluster_tokens(rare_tokens: DataFrame, cells: int) -> DataFrame:
    """Return one row for each of a text's `tokens` that a text in another cluster may also have selected.

    Only these tokens can merge clusters, so a large cluster of near duplicates emits no rows for tokens unique to it.
    Tokens are compared by hash table cell, which allows false positives but no false negatives.
    """
    claim_fn = partial(claim_cells, cells=cells)
    cell_owners = rare_tokens.select("label", "tokens").mapInArrow(
        claim_fn, "first bigint, cells array<int>, owners array<bigint>"
    )
    bitmap = np.zeros(cells // 8 + 1, np.uint8)
    for start, bits in (
        cell_owners.repartition("first")
        .mapInArrow(contested_cells, "first bigint, bits binary")
        .collect()
    ):
        segment = bitmap[start // 8 :][: len(bits)]
        segment[:] = np.frombuffer(bits, np.uint8, len(segment))
    bitmap_bc = rare_tokens.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("array<int>")
    def find_cross_cluster_indices(token_lists: pa.Array) -> pa.Array:
        flags = np.unpackbits(bitmap_bc.value)
        indices = [
            np.flatnonzero(flags[tokens.values.to_numpy() % cells]).astype(np.int32)
            for tokens in token_lists
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    exploded_df = rare_tokens.withColumn(
        "place", explode(find_cross_cluster_indices("tokens"))
    )
    return project(
        exploded_df,
        "node",
        "label",
        "size",
        token="tokens[place]",
        reach="reaches[place]",
    )


def _find_cross_cluster_candidates(token_index: DataFrame) -> DataFrame:
    """Return the nodes that share a rare token with a node of compatible size in another cluster.

    Nodes are grouped by the token's smallest node, the `pivot`. `outsider` flags nodes outside the token's most
    frequent cluster, whose own nodes do not need to be compared with each other.
    """
    cluster_counts = aggregate(
        token_index, ["token", "label"], texts="count(*)", pivot="min(node)"
    )
    dominant_label_expr = "max(struct(texts, label)).label"
    token_stats = aggregate(
        cluster_counts,
        ["token"],
        classes="count(*)",
        main=dominant_label_expr,
        pivot="min(pivot)",
    )
    shared_tokens = join_lookup(
        token_index, checkpoint(token_stats.filter("classes > 1")), "token", "node"
    )
    flagged_df = checkpoint(
        project(
            shared_tokens,
            "token",
            "pivot",
            "node",
            "size",
            "reach",
            outsider="label != main",
        )
    )
    size_bounds = aggregate(
        flagged_df, ["token", "size", "outsider"], reach="max(reach)"
    )
    partner_bounds = checkpoint(project(size_bounds, partner="struct(*)"))
    is_compatible = "size <= partner.reach AND partner.size <= reach AND (outsider OR partner.outsider)"
    candidates = flagged_df.join(
        partner_bounds, expr(f"token = partner.token AND {is_compatible}"), "left_semi"
    )
    return aggregate(candidates, ["pivot", "node", "size"], outsider="max(outsider)")


def _partition_count(
    text_count_expr: str, word_count_expr: str, config: NearDuplicateConfig
) -> str:
    return f"ceil(greatest({text_count_expr} / {config.block_texts}, {word_count_expr} / {config.block_words}))"


def _verify_candidates(
    blocks: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Align the texts within each block and return the matches as (`node`, `parent`) edges.

    Each replica of a text lists some of its `earlier` blocks, so a pair is rarely aligned in more than one block.
    """
    node_blocks = aggregate(
        blocks, ["node"], blocks="sort_array(collect_set(xxhash64(block)))"
    )
    replicas = project(
        texts.join(node_blocks, "node"),
        "label",
        "text",
        "blocks",
        "posexplode(blocks) AS (place, block)",
    )
    block_rows = project(
        replicas,
        "block",
        "label",
        "text",
        earlier=f"slice(blocks, 1, least(place, {MAX_TRACKED_BLOCKS}))",
    )
    partitioned_df = block_rows.repartition("block").sortWithinPartitions("block")
    link_fn = partial(link_blocks, similarity=config.similarity)
    return partitioned_df.mapInArrow(link_fn, "node bigint, parent bigint")


def _update_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = join_lookup(df, components.toDF("label", "parent"), "label", how="left")
    return with_columns(joined_df, label="coalesce(parent, label)").drop("parent")
