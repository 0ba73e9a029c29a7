"""Pack tokenized documents into context windows using best-fit-decreasing bin packing over the whole corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.functions.literals import struct
from barcast.llm.encoding import encode_documents
from barcast.llm.kernels.tokens import ID_TYPE
from barcast.llm.kernels.window_fit import Placement, plan_windows
from barcast.llm.numbering import (
    join_ranges,
    add_cumulative_offset,
    choose_range_bin_width,
)
from barcast.llm.rows import nest_row, get_shuffle_partitions, unnest_row
from barcast.operators.frames import aggregate, with_columns, project
from barcast.session import checkpoint


def chunk_for_windows(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eod_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize, append `eod_id` and split into chunks: `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `ids`.

    A document that fits in a window is not split. Any longer document is split into full windows and a remainder. See
    `encode_documents` for the tokenizer and the format of `ids`.

    Null or empty text yields the single token `eod_id`. Every row produces its own chunks, including duplicates and
    rows with a null id. Empty input yields empty output, and other columns are ignored.
    """
    id_bytes = ID_TYPE.itemsize
    n_tokens = f"(length(encoded) DIV {id_bytes})"
    ids_expr = f"substring(encoded, int(start) * {id_bytes} + 1, {capacity * id_bytes})"
    chunk = struct({"start": "start", "doc_tokens": n_tokens, "ids": ids_expr})
    encoded_df = encode_documents(docs, tokenizer_file, eod_id, by_word)
    chunks = project(
        encoded_df,
        "doc_id",
        f"inline(transform(sequence(0L, {n_tokens} - 1, {capacity}), start -> {chunk}))",
    )
    chunks_with_metadata = with_columns(
        chunks, length=f"length(ids) DIV {id_bytes}", ids_crc32="crc32(ids)"
    )
    return chunks_with_metadata.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"
    )


def pack_windows(
    chunks: DataFrame, capacity: int, key_cols: str = "doc_id, start, ids_crc32"
) -> DataFrame:
    """Add `sequence_id` (contiguous from 0) and `offset` to chunks whose `length` is between 1 and `capacity`.

    The result matches sequential best-fit decreasing: each chunk, longest first, goes to the fullest open window that
    still fits it. This depends only on lengths, so it is planned on a length histogram, which has at most `capacity`
    rows for any corpus. Spark then ranks the chunks of each length and joins the ranks to the plan.

    Ties between chunks of equal length are broken by a hash of `key_cols`, so the result is independent of
    partitioning. Duplicate rows each get their own position. A null or out-of-range length raises `ValueError`. Empty
    input yields empty output. Other columns are preserved unless an output column has the same name.
    """
    nested_df = checkpoint(
        nest_row(chunks, _length="bigint(length)", _identity=f"xxhash64({key_cols})")
    )
    sizes_df = project(
        nested_df, size=f"IF(_length BETWEEN 1 AND {capacity}, _length, NULL)"
    )
    histogram = dict(sizes_df.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(list(plan_windows(histogram, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )

    ranked_df = add_cumulative_offset(nested_df, "_length", "_identity", "1", "rank")
    bin_width = choose_range_bin_width(
        sum(histogram.values()), len(placements), get_shuffle_partitions(nested_df)
    )
    assigned_df = join_ranges(
        ranked_df,
        "rank",
        with_columns(plan, _length="length", first_rank="first"),
        bin_width,
        ["_length"],
    )
    return unnest_row(
        project(
            assigned_df,
            "row",
            window="first_window + (rank - first_rank) DIV per_window",
            place="first_offset + (rank - first_rank) % per_window * _length",
        ),
        sequence_id="window",
        offset="place",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with `length`, `ids`, and per-chunk `doc_ids` and `offsets`.

    Empty input yields empty output, and other columns are ignored.
    """
    grouped_df = aggregate(
        packed_df,
        ["sequence_id"],
        length="sum(length)",
        pieces="array_sort(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = "aggregate(pieces.ids, X'', (joined, piece) -> concat(joined, piece))"
    return project(
        grouped_df,
        "sequence_id",
        "length",
        ids=ids_expr,
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )


def assemble_padded_windows(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: padded `ids`, `length` and `padding` in tokens, and per-chunk `doc_ids` and `offsets`.

    A window is padded to `capacity` with `pad_id` unless its length is a power of two, a shape that training accepts
    without padding. Empty input yields empty output, and other columns are ignored.
    """
    windows = with_columns(
        assemble_sequences(packed_df),
        padding=f"IF(bit_count(length) = 1, 0, {capacity} - length)",
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    return with_columns(
        windows,
        ids=f"rpad(ids, int(length + padding) * {ID_TYPE.itemsize}, X'{pad_hex}')",
    )
