"""Token counts per section or field, derived from a single tokenization of each full document."""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from barcast.functions.literals import array, literal, struct
from barcast.llm.formulas import TEXT, let, regex_matches, cumulative_sums
from barcast.llm.kernels.tokens import (
    ByteSpanTokenizer,
    attribute_tokens,
    get_worker_cached,
)
from barcast.llm.rows import nest_row, unnest_row

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
ATTRIBUTION_RULES = ("first", "middle", "last", "share")

# Patterns whose matches cover a text without gaps or overlaps. Each match includes its trailing whitespace.
LINE = r"[^\n]*\n|[^\n]+"
SENTENCE_PATTERN = r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+"


def sections_from_pattern(pattern: str) -> str:
    """Build SQL for the spans of `pattern` matches, which must cover the text. Empty text yields one empty section."""
    return let(
        "transform(ends, (stop, s) -> named_struct('start', if(s = 0, 0, ends[s - 1]), 'end', stop))",
        lengths=f"transform({regex_matches(TEXT, pattern)}, part -> length(part))",
        ends=cumulative_sums("if(size(lengths) = 0, array(0), lengths)"),
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` with `separator` into `text`, and record each field's `name` and span in `sections`.

    Null fields are treated as empty. Separators belong to no section.
    """
    values = [f"coalesce(string(row.`{field}`), '')" for field in fields]
    sections, start = [], "0"
    for field, value in zip(fields, values):
        sections.append(
            struct(
                {
                    "name": literal(field),
                    "start": start,
                    "end": f"{start} + length({value})",
                }
            )
        )
        start += f" + length({value}) + {len(separator)}"
    return unnest_row(
        nest_row(df),
        text=f"concat_ws({literal(separator)}, {array(values)})",
        sections=array(sections),
    )


def count_section_tokens(
    docs: DataFrame,
    rank_file: str,
    sections: str = "sections",
    rule: str = "middle",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `n_tokens` and `sections`, with per-section counts of `tokens` and boundary-crossing tokens (`n_crossing`).

    `rank_file` is a byte-level BPE vocabulary in tiktoken format. `sections` is a SQL expression for an array of
    structs with `start` and exclusive `end` in code points; other struct fields are preserved. Tokenizing sections
    separately would count tokens that the model never sees, so each full text is tokenized once and its token spans
    are matched to the sections. Depending on `rule`, a token that crosses a boundary is attributed to the section
    containing its `first`, `middle` or `last` byte, or split by its `share` of bytes. With two middle bytes, the
    earlier is used. Under every rule, sections that partition a text sum to `n_tokens`. No shuffle is required.

    Null text has no tokens, and a null sections array is treated as empty. Sections may overlap, are clipped to the
    text, and are empty if a bound is null or `end` precedes `start`. Rows are counted independently, regardless of id
    or length. Empty input yields empty output. Other columns are preserved unless an output column has the same name.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        {"arguments": (Path(rank_file).read_bytes(), pattern)}
    )

    @arrow_udf("total bigint, tokens array<double>, crossing array<int>")
    def count_tokens(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        tokenizer = get_worker_cached(broadcast_args, ByteSpanTokenizer)
        offsets = bounds.offsets.to_numpy()
        flat_bounds = bounds.values.to_numpy()
        totals, tokens, crossings = [], [], []
        for text_scalar, start, end in zip(texts, offsets, offsets[1:]):
            text = text_scalar.as_py() or ""
            token_offsets = tokenizer.edges(text)
            n_tokens, n_crossing = attribute_tokens(
                text, token_offsets, flat_bounds[start:end].reshape(-1, 2).T, rule
            )
            totals.append(len(token_offsets) - 1)
            tokens.append(n_tokens.astype(np.float64))
            crossings.append(n_crossing.astype(np.int32))
        columns = (
            pa.array(totals),
            pa.array(tokens, pa.list_(pa.float64())),
            pa.array(crossings, pa.list_(pa.int32())),
        )
        return pa.StructArray.from_arrays(columns, ["total", "tokens", "crossing"])

    bounds_expr = "flatten(transform(parts, s -> if(s.start <= s.end, array(int(s.start), int(s.end)), array(0, 0))))"
    nested_df = nest_row(docs, parts=f"coalesce({sections}, array())")
    nested_df = nested_df.withColumn(
        "counts", count_tokens("row.text", expr(bounds_expr))
    )
    fields = {
        name: f"s.`{name}`"
        for name in nested_df.schema["parts"].dataType.elementType.names
    }
    section_expr = struct(
        fields | {"tokens": "counts.tokens[i]", "n_crossing": "counts.crossing[i]"}
    )
    return unnest_row(
        nested_df,
        n_tokens="counts.total",
        sections=f"transform(parts, (s, i) -> {section_expr})",
    )
