"""From raw documents to packed training sequences, in five stages that each store their result."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, xxhash64

from barcast.llm.line_dedup import drop_repeated_lines
from barcast.llm.mixing import mix_sources
from barcast.llm.near_dedup import drop_near_duplicates
from barcast.llm.packing import pack_pieces
from barcast.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_documents,
    build_token_chunks,
    train_toxicity_model,
)
from barcast.llm.rows import nest_row, unnest_row
from barcast.llm.toxicity import drop_toxic
from barcast.session import build_session, new_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`.

    Each row is scored only on its full text, so duplicate rows and identical texts get the same score. Null and empty
    texts are scored as having no terms. Nulls in other columns have no effect, and all columns are preserved. Empty
    input produces empty output.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents. A document that loses every line is kept with empty text.

    Long texts are processed in full, and null and empty texts are unchanged. Duplicate rows and rows with a null ID
    count separately. Only `text` and `n_chars` change, regardless of other column names. Empty input produces empty
    output.
    """
    return _recompute_n_chars(
        unnest_row(
            drop_repeated_lines(nest_row(docs, doc_id="doc_id", text="text")),
            text="text",
        )
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, preserving all columns.

    Null, empty and blank texts form one cluster, and long texts are aligned in full. Null IDs sort last, ID ties are
    resolved by the lower text digest, and duplicate rows are reduced to one. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the source weights by word count, repeating, slicing or dropping documents.

    Null texts and texts with no words are dropped, and a long text can yield several passages. A null source is treated
    as its own source. Duplicate rows and rows with a null ID count separately, and ties are broken by a hash. Only
    `text` and `n_chars` change, regardless of other column names. Empty input produces empty output.
    """
    return _recompute_n_chars(mix_sources(docs, SOURCE_WEIGHTS).passages())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates, into chunks of token `ids` with a `sequence_id` and `offset`.

    Each chunk keeps only the nullable `doc_id` and `source` from its input row. `passage`, a hash of the row's text,
    distinguishes passages that the mixing stage sampled from the same document.

    A null or empty text becomes a single EOS token, and a long text is split into full sequences plus a remainder.
    Ties between chunks are broken by a hash. Empty input produces empty output.
    """
    passages_df = docs.select(
        "doc_id", "source", "text", xxhash64("text").alias("passage")
    )
    return pack_pieces(
        build_token_chunks(passages_df, kept=("doc_id", "source", "passage")),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each output is written under its stage's name to `output_dir`, by default a new folder in the shared scratch
    space, and read back for the next stage. Edge cases are handled as documented on each stage, extra columns reach
    the last stage unchanged, and empty input produces empty output.
    """
    output_root = output_dir or new_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
