"""Exact deduplication using deterministic block naming (Karp-Miller-Rosenberg)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from barcast.functions.literals import literal, struct
from barcast.llm.formulas import SPACE, TEXT
from barcast.llm.kernels.naming import name_runs
from barcast.llm.rows import select_one_per_key
from barcast.operators.frames import aggregate, project
from barcast.operators.keyed import enrich_by_key
from barcast.session import checkpoint

NORMALIZED_TEXT = f"regexp_replace({TEXT}, {literal(f'[{SPACE}]+')}, ' ')"


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and the normalized text's `text_sha256`.

    Texts are duplicates if they are identical after collapsing each run of whitespace to one space. They are grouped
    by `assign_text_ids`, which compares bytes and is collision-free. The smallest id in each group is kept.

    A null text is treated as empty, and empty texts are duplicates of each other. Null ids sort last. Rows with the
    same id and normalized text count as one document; rows that share only the id are separate documents. Texts are
    compared in full regardless of length. Empty input produces empty output, and other columns are ignored.
    """
    grouped = enrich_by_key(
        checkpoint(assign_text_ids(docs, block_bytes)),
        ["identity"],
        spread_by="document",
        keep_id="min(document.doc_id)",
        group_size="count(*)",
    )
    return project(
        grouped,
        "document.doc_id",
        "keep_id",
        "group_size",
        kept="document.doc_id <=> keep_id",
        text_sha256="lower(hex(document.digest))",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Deduplicate `docs`, returning one row with all columns for each document that `find_exact_duplicates` keeps."""
    retained_docs = find_exact_duplicates(docs, block_bytes).filter("kept")
    return select_one_per_key(
        docs,
        _document_struct(f"sha2({NORMALIZED_TEXT}, 256)"),
        retained_docs.selectExpr(_document_struct("text_sha256")),
    )


def assign_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each `document` an `identity` that two documents share if and only if their normalized texts are equal.

    Texts are split into blocks of `block_bytes`, which are sorted and assigned integer ids (`name`). Adjacent ids are
    then paired and the pairs assigned ids in the same way, halving each document's block count at every level. The
    identity consists of the final id and the level that produced it.
    """
    normalized = project(docs, "doc_id", content=f"binary({NORMALIZED_TEXT})")
    block_count = f"greatest(int(ceil(length(content) / {block_bytes})), 1)"
    with_counts = project(
        normalized,
        "content",
        document=_document_struct("sha2(content, 256)"),
        width=block_count,
    )
    blocks = f"transform(sequence(0, width - 1), b -> substring(content, b * {block_bytes} + 1, {block_bytes}))"
    levels = [
        _rank_values(
            project(
                with_counts,
                "document",
                "width",
                f"posexplode({blocks}) AS (place, value)",
            )
        )
    ]
    max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _rank_values(_pair_adjacent_blocks(levels[-1].filter("width > 1")))
        )
    ids_by_level = [
        project(
            ranked.filter("width = 1"),
            "document",
            identity=struct({"level": str(level), "name": "name"}),
        )
        for level, ranked in enumerate(levels)
    ]
    return reduce(DataFrame.union, ids_by_level).distinct()


def _document_struct(sha256: str) -> str:
    # The digest only distinguishes rows that share an id. It is not used to decide which texts are equal.
    return struct({"doc_id": "doc_id", "digest": f"unhex({sha256})"})


def _pair_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    paired = project(
        blocks,
        "document",
        "name",
        side="place % 2",
        width="int((width + 1) / 2)",
        place="int(place / 2)",
    )
    pair_expr = "binary(concat_ws(' ', string(max(if(side = 0, name, NULL))), string(max(if(side = 1, name, NULL)))))"
    return aggregate(paired, ["document", "width", "place"], value=pair_expr)


def _rank_values(blocks: DataFrame) -> DataFrame:
    """Replace `value` with `name`, the row id of its first occurrence in a global sort.

    The sort key starts with a hash only to keep the range bounds small. The partitioning key is salted with the
    document and block position, so a skewed value is spread over adjacent partitions, whose ids for it are then
    remapped to the smallest. There is one remapping per partition boundary and value with that boundary's hash,
    which bounds the broadcast size.
    """
    hashed = project(blocks, "*", route="xxhash64(value)")
    ordered = hashed.repartitionByRange(
        "route", xxhash64("document", "place")
    ).sortWithinPartitions("route", "value")
    schema = project(
        blocks, "document", "width", "place", name="0L", value="binary(NULL)"
    ).schema
    ranked = checkpoint(
        project(ordered, "*", name="monotonically_increasing_id()").mapInArrow(
            name_runs, schema
        )
    )
    boundary_ids = project(
        ranked.filter("value IS NOT NULL"),
        "name",
        stitched="min(name) OVER (PARTITION BY value)",
    )
    id_mapping = broadcast(checkpoint(boundary_ids.filter("stitched < name")))
    return project(
        ranked.join(id_mapping, "name", "left"),
        "document",
        "width",
        "place",
        name="coalesce(stitched, name)",
    )
