"""Weighted mixing of sources in fixed-length blocks of words, using only DataFrame operations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barcast.functions.literals import literal, struct
from barcast.llm.formulas import (
    SPACE,
    TEXT,
    WORD,
    digest,
    let,
    regex_matches,
    permute_index,
)
from barcast.llm.numbering import (
    join_ranges,
    add_cumulative_offset,
    choose_range_bin_width,
)
from barcast.llm.rows import nest_row, join_lookup, get_shuffle_partitions, unnest_row
from barcast.operators.frames import aggregate, project
from barcast.session import checkpoint

_DOCUMENT = struct({"doc_id": "doc_id", "source": "source", "digest": digest(TEXT)})


@dataclass(frozen=True)
class MixPlan:
    """Mapping from each output slot to the document word ranges that fill it.

    `sources` holds each source's `source_size`, `weight` and `target`. `layout` holds each input row's `size` and the
    `position` of its first word within its source. `spans` holds the word range `[start, end)` of a row assigned to
    each `slot` of a `shard`, and the `epoch` (pass over the source) in which it was sampled.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` for each input row."""
        word_counts = aggregate(
            self.spans, ["document", "position"], words="sum(end - start)"
        )
        joined_df = join_lookup(self.layout, self.sources, "origin", "document").join(
            word_counts, ["document", "position"], "left"
        )
        return project(
            joined_df,
            "document.doc_id",
            "size",
            "source_size",
            "target",
            taken="coalesce(words, 0)",
            source="source",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as one row per block, with `shard`, `slot`, `source` and `words`."""
        span_expr = "struct(shard, slot, position, start, end)"
        doc_spans = aggregate(
            self.spans, ["document", "position"], spans=f"collect_list({span_expr})"
        )
        slice_expr = "struct(s.shard, s.slot, s.position, slice(words, int(s.start) + 1, int(s.end - s.start)) AS words)"
        slices_expr = let(
            f"transform(spans, s -> {slice_expr})",
            words=regex_matches("row.text", WORD),
        )
        slices = project(
            self._with_rows(doc_spans), "document.source", f"inline({slices_expr})"
        )
        words_expr = "flatten(array_sort(collect_list(struct(position, words))).words)"
        return aggregate(slices, ["shard", "slot", "source"], words=words_expr)

    def passages(self) -> DataFrame:
        """Return the mix with the input columns, as one row per contiguous document range sampled in an epoch.

        A document sampled in full keeps its text unchanged.
        """
        group_keys = ["document", "position", "size", "epoch"]
        doc_spans = aggregate(
            self.spans,
            group_keys,
            starts="collect_list(start)",
            ends="collect_list(end)",
        )
        slice_expr = "btrim(concat_ws('', slice(words, int(a) + 1, int(b - a))), ' \t\n\x0b\x0c\r')"
        bounds_expr = "array_sort(array_except(starts, ends)), array_sort(array_except(ends, starts))"
        passages_expr = let(
            f"zip_with({bounds_expr}, (a, b) -> {slice_expr})",
            words=regex_matches("row.text", f"{WORD}[{SPACE}]*"),
        )
        is_full_doc = (
            "array_except(starts, ends) = array(0L) AND array_max(ends) = size"
        )
        texts = project(
            self._with_rows(doc_spans),
            "row",
            passage=f"explode(if({is_full_doc}, array(row.text), {passages_expr}))",
        )
        return unnest_row(texts, text="passage")

    def draws(self) -> DataFrame:
        """Return the mix order without text: the word range `[start, end)` of a `doc_id` in each `slot` of a `shard`.

        `offset` is the range's position within the block, and `epoch` is the pass over `source` that sampled it.
        """
        offset_expr = "sum(end - start) OVER (PARTITION BY shard, slot ORDER BY position) - (end - start)"
        with_offsets = project(
            self.spans, "*", "document.doc_id", "document.source", offset=offset_expr
        )
        return with_offsets.select(
            "shard", "slot", "offset", "source", "epoch", "doc_id", "start", "end"
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        return (
            nest_row(self.docs, document=_DOCUMENT)
            .dropDuplicates(["document"])
            .join(doc_spans, "document")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | str,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count, allocated across sources by weight.

    `weights` is a mapping from source to weight, or a SQL expression over `source` and `source_size`, such as
    `sqrt(source_size)`. Each source is capped at `max_epochs` passes; any shortfall is redistributed by weight.

    Each source's documents are concatenated and split into blocks. Every output slot samples a source, which gives
    each shard multinomial counts. Sampling is stratified over the whole mix, so each source meets its target word
    count exactly. A source's n-th draw is the n-th block of a pseudorandom permutation that changes every epoch.
    Only a source's last block and last draw can be partial. The result is deterministic for a given input and seed.

    Null is treated as a source of its own. Sources without a positive weight are not sampled. Null and empty texts
    have no words and are never sampled; long texts span many blocks. Every row counts, including duplicates and rows
    without an ID; rows with the same ID, source and text all take their other columns from one of those rows. A hash
    breaks ties in the document order within a source. Other columns, whatever their names, appear only in `passages`.
    Empty input produces an empty mix, with no usage, blocks, draws or passages.
    """
    word_count_expr = f"bigint(regexp_count({TEXT}, {literal(WORD)}))"
    doc_sizes = checkpoint(
        project(docs, document=_DOCUMENT, origin="struct(source)", size=word_count_expr)
    )
    sources = checkpoint(_allocate_targets(doc_sizes, weights, share, max_epochs))
    layout = checkpoint(
        add_cumulative_offset(
            doc_sizes, "origin", f"document, {literal(str(seed))}", "size", "position"
        )
    )

    block_expr = f"explode(sequence(position DIV {block_words}, (position + size - 1) DIV {block_words}))"
    blocks = project(layout.filter("size > 0"), "*", block=block_expr)
    spans = project(
        blocks.join(
            _sample_blocks(sources, block_words, shard_blocks, seed),
            ["origin", "block"],
        ),
        *("shard", "slot", "epoch", "document", "position", "size"),
        start=f"greatest(block * {block_words} - position, 0)",
        end=f"least(block * {block_words} + length - position, size)",
    )
    return MixPlan(docs, sources, layout, spans.filter("start < end"))


def _allocate_targets(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | str,
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources reach their cap in ascending order of cap divided by weight. Treating each prefix of that order as
    saturated implies a number of words per unit of weight for the remaining sources; the maximum is the true level.
    """
    if not isinstance(weights, str):
        cases = [
            f"if(source <=> {literal(name)}, {literal(float(weight))}, NULL)"
            for name, weight in weights.items()
        ]
        weights = f"coalesce({', '.join([*cases, '0D'])})"
    source_sizes = project(
        aggregate(doc_sizes, ["origin"], source_size="sum(size)"), "*", "origin.source"
    )
    with_weights = project(source_sizes, "*", weight=f"greatest(double({weights}), 0D)")
    with_caps = project(
        with_weights, "*", most=f"if(weight > 0, {max_epochs} * source_size, 0)"
    )
    asc_window = (
        "OVER (ORDER BY try_divide(most, weight), source ROWS UNBOUNDED PRECEDING)"
    )
    desc_window = "OVER (ORDER BY try_divide(most, weight) DESC, source DESC ROWS UNBOUNDED PRECEDING)"
    remaining_words_expr = f"{literal(float(share))} * sum(source_size) OVER () - (sum(most) {asc_window} - most)"
    levels = project(
        with_caps,
        "*",
        level=f"try_divide({remaining_words_expr}, sum(weight) {desc_window})",
    )
    target_expr = "least(double(most), weight * max(level) OVER ())"
    return project(
        levels, "origin", "source", "source_size", "weight", target=target_expr
    )


def _sample_blocks(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per output slot, with the sampled source `block` and the `length` to read from it."""
    quotas = project(
        sources.filter("round(target) > 0"),
        "origin",
        "source_size",
        quota="bigint(round(target))",
        per_epoch=f"(source_size + {block_words - 1}) DIV {block_words}",
        extent=f"quota DIV source_size * per_epoch + (quota % source_size + {block_words - 1}) DIV {block_words}",
    )
    num_slots, num_sources = quotas.selectExpr(
        "coalesce(sum(extent), 0)", "count(*)"
    ).first()
    permuted_slots = project(
        sources.sparkSession.range(
            num_slots, numPartitions=get_shuffle_partitions(sources)
        ),
        shard=f"id DIV {shard_blocks}",
        slot=f"int(id % {shard_blocks})",
        ticket=permute_index("id", f"{max(num_slots, 1)}L", str(seed)),
    )
    source_ranges = project(
        quotas, "origin", "extent", first="sum(extent) OVER (ORDER BY origin) - extent"
    )
    slots = checkpoint(
        join_ranges(
            permuted_slots,
            "ticket",
            source_ranges,
            choose_range_bin_width(
                num_slots, num_sources, get_shuffle_partitions(sources)
            ),
        )
    )

    shard_counts = aggregate(slots, ["shard", "origin"], drawn="count(*)").join(
        quotas, "origin"
    )
    shard_offsets = project(
        shard_counts,
        "*",
        earlier="sum(drawn) OVER (PARTITION BY origin ORDER BY shard) - drawn",
    )
    draw_expr = (
        "earlier + row_number() OVER (PARTITION BY shard, origin ORDER BY slot) - 1"
    )
    draws = project(slots.join(shard_offsets, ["shard", "origin"]), "*", draw=draw_expr)
    with_epochs = project(
        draws, "*", epoch="draw DIV per_epoch", index="draw % per_epoch"
    )
    full_blocks_expr = f"source_size DIV {block_words}"
    return project(
        with_epochs,
        *("shard", "slot", "origin", "epoch"),
        block=f"if(index < {full_blocks_expr}, {permute_index('index', full_blocks_expr, f'origin, epoch, {seed}')}, index)",
        length=f"least({block_words}, least(source_size, quota - epoch * source_size) - index * {block_words})",
    )
