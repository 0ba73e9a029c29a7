"""Pack tokenized documents into as few fixed-length sequences as possible, without splitting documents that fit."""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.functions.literals import struct
from barcast.llm.encoding import encode_documents
from barcast.llm.kernels.bin_completion import improve_packing
from barcast.llm.kernels.tokens import ID_TYPE
from barcast.llm.rows import nest_row, unnest_row
from barcast.llm.window_packing import pack_windows
from barcast.operators.frames import project
from barcast.operators.series import Series
from barcast.session import checkpoint

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    kept: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the token IDs into pieces of at most `capacity` tokens.

    Returns the `kept` columns plus `piece`, `start`, `length` and `ids`. Only documents longer than `capacity` are
    split, into full pieces and a remainder. See `encode_documents` for the tokenizer and the format of `ids`.

    A null or empty text yields the single token `end_id`. Every row produces its own pieces, including duplicates and
    rows without an ID. Empty input produces empty output, and other columns are ignored.
    """
    token_count_expr = f"(length(encoded) DIV {ID_TYPE.itemsize})"
    piece_bytes = capacity * ID_TYPE.itemsize
    piece_fields = {
        "piece": "piece",
        "start": "start",
        "length": f"least({token_count_expr} - start, {capacity})",
        "ids": f"substring(encoded, piece * {piece_bytes} + 1, {piece_bytes})",
    }
    pieces_expr = f"transform(sequence(0L, {token_count_expr} - 1, {capacity}), (start, piece) -> {struct(piece_fields)})"
    if conflicting_cols := {name.lower() for name in kept} & {*piece_fields, "encoded"}:
        raise ValueError(
            f"columns named {', '.join(sorted(conflicting_cols))} cannot be kept"
        )
    return project(
        encode_documents(docs, tokenizer_file, end_id, by_word, kept),
        *kept,
        f"inline({pieces_expr})",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = 4096, steps_per_piece: int = 20
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. A `length` outside 1 to `capacity` raises an error.

    The initial solution is a global best-fit-decreasing packing. Its sequences are distributed, unsplit, into pools
    of about `pool_size` pieces. Bin completion improves each pool until it is proven optimal or has used
    `steps_per_piece` steps per piece, so the result never has more sequences than best fit. Planning uses only the
    lengths, so the payload is shuffled once.

    Ties between equal-length pieces are broken by a hash of their columns, so the result does not depend on the
    partitioning. Duplicate rows are packed separately. Empty input produces empty output. Other columns pass through
    unless their names collide with the added columns.
    """
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in pieces.dtypes
        if not re.search("map<|variant", dtype)
    ]
    nested_df = checkpoint(
        nest_row(
            pieces,
            length="bigint(length)",
            content=f"xxhash64({', '.join(hashable_cols)})",
        )
    )
    # A row's position in the checkpoint is stable across retries and, unlike its contents, distinguishes duplicates.
    indexed_df = project(nested_df, "*", order="monotonically_increasing_id()")
    piece_lengths = project(
        indexed_df,
        "order",
        "length",
        "content",
        copy=Series(("content",), ("order",)).position(),
    )
    best_fit_df = pack_windows(piece_lengths, capacity, "content, copy")
    num_pools = max(1, -(-nested_df.count() // pool_size))

    def improve_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in _PLACEMENT_COLUMNS])
        indices_by_length = defaultdict(list)
        initial_packing = {}
        for index, (sequence_id, length) in enumerate(
            zip(pool["sequence_id"].to_pylist(), pool["length"].to_pylist())
        ):
            indices_by_length[length].append(index)
            initial_packing.setdefault(sequence_id, []).append(length)
        placements = np.zeros((2, len(pool)), np.int64)
        best_packing = improve_packing(
            list(initial_packing.values()), capacity, steps_per_piece * pool_size
        )
        for sequence_id, lengths in zip(initial_packing, best_packing):
            offset = 0
            for length in lengths:
                placements[:, indices_by_length[length].pop()] = sequence_id, offset
                offset += length
        return pa.table([pool["order"], *placements], ["order", *_PLACEMENT_COLUMNS])

    pooled_df = project(
        best_fit_df,
        "order",
        "length",
        *_PLACEMENT_COLUMNS,
        pool=f"sequence_id % {num_pools}",
    )
    packed_df = pooled_df.groupBy("pool").applyInArrow(
        improve_pool, "order bigint, sequence_id bigint, offset bigint"
    )
    return unnest_row(
        indexed_df.join(packed_df.hint("shuffle_hash"), "order"),
        sequence_id="sequence_id",
        offset="offset",
    )
