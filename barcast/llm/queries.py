"""Queries that run each operator with its production settings on the tables in an input directory."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barcast.llm.exact_dedup import find_exact_duplicates
from barcast.llm.formulas import TEXT
from barcast.llm.kernels.factorization import FactorizationMachine
from barcast.llm.line_dedup import drop_repeated_lines
from barcast.llm.mixing import mix_sources
from barcast.llm.near_dedup import find_near_duplicates
from barcast.llm.packing import tokenize_and_chunk, pack_pieces
from barcast.llm.quality import (
    fit_thresholds,
    apply_quality_thresholds,
    measure_quality,
    sketch_signals,
)
from barcast.llm.sharding import TEXT_DIGEST, RECORD_BYTES, assign_shards
from barcast.llm.token_counts import (
    SENTENCE_PATTERN,
    count_section_tokens,
    sections_from_pattern,
)
from barcast.llm.toxicity import fit_toxicity, score_toxicity
from barcast.llm.vector_codes import encode_vectors, fit_codebooks
from barcast.llm.window_packing import chunk_for_windows, pack_windows
from barcast.operators.frames import with_columns_once, project
from barcast.operators.keyed import enrich_by_key
from barcast.session import checkpoint

NUM_SHARDS = 24
SEQUENCE_TOKENS = 4096
EOD_TOKEN_ID = 1
WINDOW_EOD_TOKEN_ID = 2
# Weights cycle through 1, 2, 3 over the sources sorted by name.
SOURCE_WEIGHTS = "(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1"
# Hold out 20% of the documents from training to evaluate the classifier.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

# DuckDB reference queries for the results that can be expressed in SQL.
EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW copies AS (PARTITION BY normalized)
"""
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND key IN (SELECT key FROM keyed GROUP BY key HAVING count(DISTINCT doc_id) >= 10) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
_NEAREST_ENTRIES_SQL = """
    SELECT vec_id, part, entry, sum((cells.value - book.value) * (cells.value - book.value)) AS distance
    FROM cells JOIN {book} AS book USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""
_ENTRY_MEANS_SQL = f"""
    SELECT part, entry, place, coalesce(mean, value) AS value
    FROM {{book}} LEFT JOIN (
        SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM cells JOIN ({_NEAREST_ENTRIES_SQL}) USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
"""
VECTOR_CODES_SQL = f"""
WITH kept AS (
    SELECT * FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), cells AS MATERIALIZED (
    SELECT vec_id, place // (len(embedding) // 16) AS part, place,
        floor(256 * embedding[place + 1]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM kept)
), seeds AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value FROM cells QUALIFY entry < 64
), moved AS MATERIALIZED ({_ENTRY_MEANS_SQL.format(book="seeds")}
), books AS MATERIALIZED ({_ENTRY_MEANS_SQL.format(book="moved")}
), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({_NEAREST_ENTRIES_SQL.format(book="books")}) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(value, ',' ORDER BY part, entry, place)) FROM books) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_toxicity(
        read_documents(spark, data_dir), labels.filter(f"NOT {HELD_OUT}")
    )


def build_token_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None, kept: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize documents into chunks that each fit in a sequence, retaining the `kept` columns."""
    tokenizer_file = _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return tokenize_and_chunk(
        docs, tokenizer_file, SEQUENCE_TOKENS, EOD_TOKEN_ID, by_word=True, kept=kept
    )


def best_fit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, co-locating identical texts."""
    docs = read_documents(spark, data_dir)
    sizes_df = checkpoint(
        project(
            docs,
            "doc_id",
            size=RECORD_BYTES,
            text_crc32=f"crc32({TEXT})",
            copies=TEXT_DIGEST,
        )
    )
    assigned_df = assign_shards(
        sizes_df, shards=NUM_SHARDS, group="copies", size="size"
    )
    return project(
        assigned_df,
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        grown_shard="int(NULL)",
    )


def section_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per sentence, attributing each token to the sentence that contains its middle byte."""
    rank_file = _resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    counts_df = count_section_tokens(
        docs, rank_file, sections_from_pattern(SENTENCE_PATTERN), "middle"
    )
    sections = project(
        counts_df, "doc_id", "n_tokens", "posexplode_outer(sections) AS (section, part)"
    )
    return project(
        sections,
        *("doc_id", "section", "part.start", "part.end"),
        tokens="bigint(part.tokens)",
        n_crossing="part.n_crossing",
        document_tokens="n_tokens",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document when sources are mixed by `SOURCE_WEIGHTS`."""
    return mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_digest")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a hash of each remaining text."""
    cleaned_df = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return project(
        cleaned_df, "doc_id", "n_lines", "n_dropped", kept_sha256=f"sha2({TEXT}, 256)"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return project(
        scored_df, "doc_id", held_out=HELD_OUT, score="score", predicted="predicted"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's sequence and offset."""
    chunks = build_token_chunks(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        project(chunks, "doc_id", "piece", "start", "length", ids_crc32="crc32(ids)"),
        SEQUENCE_TOKENS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    metrics_df = checkpoint(measure_quality(docs).drop("text"))
    flagged_df = apply_quality_thresholds(
        metrics_df, fit_thresholds(sketch_signals(metrics_df))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return project(
        flagged_df,
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        outliers="array_join(outliers, ',')",
    )


def packed_windows(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token context windows by best fit and return each chunk's window and offset."""
    docs = read_documents(spark, data_dir)
    tokenizer_file = _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = chunk_for_windows(
        docs, tokenizer_file, SEQUENCE_TOKENS, WINDOW_EOD_TOKEN_ID, by_word=True
    )
    return pack_windows(chunks.drop("ids"), SEQUENCE_TOKENS)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each embedding as 16 bytes, with its squared quantization error and the total error for its label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors)
    encoded_df = checkpoint(encode_vectors(vectors, codebooks).drop("embedding"))
    return project(
        enrich_by_key(
            encoded_df, ["label"], spread_by="vec_id", label_error="sum(error)"
        ),
        *("vec_id", "lower(hex(code)) AS code", "error", "label_error"),
        codebooks_sha256=f"'{codebooks.sha256}'",
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
