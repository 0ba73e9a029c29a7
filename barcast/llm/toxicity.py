"""Toxicity scoring with a factorization machine, which models pairwise term interactions."""

import ctypes
import gc
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from barcast.functions.literals import literal
from barcast.llm.kernels.factorization import (
    FactorizationMachine,
    TrainingSchedule,
    fit,
    hash_terms,
    find_term_indices,
)
from barcast.llm.rows import (
    bounded_sample,
    nest_row,
    join_lookup,
    coalesce_to_cores,
    unnest_row,
)
from barcast.operators.frames import aggregate, project
from barcast.session import checkpoint

THRESHOLD = 0.5
# Term counts are smoothed with this many pseudo-examples at the overall positive rate.
PRIOR_EXAMPLES = 4


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> FactorizationMachine:
    """Fit a factorization machine on the texts in `docs` and the 0/1 `toxic` flags in `labels`, joined on `doc_id`.

    Training uses a hash-based sample of at most `max_examples` labelled documents, without truncation. Terms are
    counted in Spark. Each term gets a weight and latent factors, except terms found in only one example, which would
    just memorize it. All features come from the text.

    Labels with a null id, a null flag or no matching document are ignored. Conflicting labels resolve to 1. Examples
    are deduplicated by terms and label, so duplicates carry no extra weight. Null text has no terms. With no training
    examples, every text scores 1/3.
    """
    valid_labels = aggregate(
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)"),
        ["doc_id"],
        label="max(int(toxic))",
    )
    sampled_labels = checkpoint(
        bounded_sample(checkpoint(valid_labels), max_examples, "doc_id")
    )

    @arrow_udf("array<int>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_terms(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    labelled_df = join_lookup(docs.select("doc_id", "text"), sampled_labels, "doc_id")
    examples = checkpoint(
        labelled_df.select("label", extract_terms("text").alias("terms")).distinct()
    )
    vocab, importances = _build_vocabulary(examples)

    @arrow_udf("array<int>")
    def index_terms(hashes: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_term_indices(vocab, row.values.to_numpy()).astype(np.int32)
                for row in hashes
            ],
            pa.list_(pa.int32()),
        )

    # The limit can only be exceeded when multiple texts share a labelled id.
    encoded_df = examples.select(
        "label",
        index_terms("terms").alias("terms"),
        xxhash64("terms", "label").alias("order"),
    )
    if coalesce_to_cores(examples).count() > max_examples:
        encoded_df = bounded_sample(encoded_df, max_examples, "order")
    model = fit(vocab, importances, *_sort_examples(encoded_df.toArrow()), schedule)
    _release_memory()
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `predicted`, which is 1 if the score is at least 0.5.

    Texts are not truncated, and no shuffle is required. Null and empty texts get the bias-only score. Rows are scored
    independently, so identical texts get the same score regardless of id. Empty input yields empty output. Other
    columns are preserved unless an output column has the same name.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    # Marked nondeterministic only to keep a filter on the score from evaluating the UDF twice.
    scored_df = nest_row(docs).withColumn(
        "score", score_texts.asNondeterministic()("row.text")
    )
    return unnest_row(scored_df, score="score", predicted=f"int(score >= {THRESHOLD})")


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic, leaving the columns unchanged."""
    return unnest_row(
        score_toxicity(nest_row(docs, text="text"), model).filter("predicted = 0")
    )


def _sort_examples(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each example's terms (zero-copy) and label, in an order independent of partitioning."""
    order = np.argsort(sample["order"].to_numpy())
    examples = [terms.values.to_numpy() for terms in sample["terms"]]
    return [examples[i] for i in order], sample["label"].to_numpy()[order]


def _release_memory() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators would otherwise hold it until the process exits."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _build_vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and each term's importance: the absolute shift in log odds from that term alone."""
    base_rate = literal(
        coalesce_to_cores(examples)
        .selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)")
        .first()[0]
    )
    counts = aggregate(
        project(examples, "label", term="explode(terms)"),
        ["term"],
        seen="count(*)",
        toxic="sum(label)",
    )
    odds_ratio = f"(toxic / {base_rate} + {PRIOR_EXAMPLES}) / ((seen - toxic) / (1 - {base_rate}) + {PRIOR_EXAMPLES})"
    vocab = (
        project(
            counts.filter("seen > 1"), "term", evidence=f"float(abs(ln({odds_ratio})))"
        )
        .toArrow()
        .sort_by("term")
    )
    return vocab["term"].to_numpy(), vocab["evidence"].to_numpy()
