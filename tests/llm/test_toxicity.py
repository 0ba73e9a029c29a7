import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from barcast.llm import queries
from barcast.llm.kernels.factorization import (
    FactorizationMachine,
    hash_terms,
    find_term_indices,
)
from barcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_column_by_id,
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_df,
    random_text,
    table,
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id bigint, toxic int")


def test_gradients_match_finite_differences():
    texts = ["a b c", "b d", "", "a c d e"]
    labels = np.array([1, 0, 0, 1])
    rng = np.random.default_rng(0)
    terms = hash_terms("a b c d e")
    model = FactorizationMachine(
        terms, rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3))
    )

    def compute_loss() -> float:
        return -np.sum(
            np.log(np.abs(1 - labels - [model.score(text) for text in texts]))
        )

    gradients = map(
        np.atleast_1d,
        model.gradients(
            [find_term_indices(terms, hash_terms(text)) for text in texts], labels
        )[2:],
    )
    for params, gradient in zip((model.bias, model.weights, model.factors), gradients):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_score_matches_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    terms = hash_terms(random_text(0, 60))
    text = f"{random_text(0, 25)} {random_text(1, 10)}"
    weights = rng.normal(0, 0.1, len(terms))
    factors = rng.normal(size=(len(terms), 4))
    indices = [n for n, term in enumerate(terms) if term in hash_terms(text)]
    logit = (
        0.3
        + sum(weights[indices])
        + sum(factors[a] @ factors[b] for a, b in combinations(indices, 2))
        / len(indices)
    )
    score = FactorizationMachine(terms, np.array([0.3]), weights, factors).score(text)
    assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_vocabulary_contains_all_terms_shared_by_two_examples(spark):
    texts = [
        " ".join(f"w{n}x" for n in range(start, start + 9000)) for start in (0, 1000)
    ]
    model = fit_toxicity(
        make_docs_df(spark, texts), make_labels_df(spark, [(0, 0), (1, 1)])
    )
    assert len(model.terms) > 8000 and set(model.terms) == set(
        hash_terms(texts[0])
    ) & set(hash_terms(texts[1]))


def test_learns_pairwise_interactions_that_linear_weights_cannot(spark):
    # Made-up groups and epithets: each epithet is toxic with one group and harmless with the other.
    rng = random.Random(0)
    groups = ("zorbs", "quibs")
    epithets = ("soggy", "crusty")
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(2500)]
    texts = [
        f"{random_text(n, 12)} {groups[g]} {random_text(-n, 12)} {epithets[e]}"
        for n, (g, e) in enumerate(pairs)
    ]
    labels = [int(g == e) for g, e in pairs]
    fitted_model = fit_toxicity(
        make_docs_df(spark, texts), make_labels_df(spark, enumerate(labels[:2000]))
    )

    def compute_accuracy(model: FactorizationMachine) -> float:
        return np.mean(
            [
                (model.score(text) >= 0.5) == label
                for text, label in zip(texts[2000:], labels[2000:])
            ]
        )

    assert compute_accuracy(fitted_model) > 0.97
    assert (
        compute_accuracy(replace(fitted_model, factors=0 * fitted_model.factors)) < 0.6
    )


def test_generalizes_to_unseen_inflections_of_toxic_word(spark):
    # 'snarfl' is the stem of a made-up insult; 'snugl' is the stem of a harmless word.
    stems = ("snugl", "snarfl")
    suffixes = ("er", "es", "en", "os", "as")
    labels = [int(n % 4 == 0) for n in range(600)]
    texts = [
        f"{random_text(n, 30)} {stems[label]}{suffixes[n % 5]}"
        for n, label in enumerate(labels)
    ]
    model = fit_toxicity(
        make_docs_df(spark, texts), make_labels_df(spark, enumerate(labels))
    )
    for n in range(600, 620):
        assert (
            model.score(f"{random_text(n, 30)} snuglem")
            < 0.5
            < model.score(f"{random_text(n, 30)} snarflem")
        )


def test_handles_edge_case_rows_dirty_labels_and_toxic_word_at_end_of_long_text(spark):
    # 'snarfle' is a made-up insult.
    texts = [random_text(n, 30) + " snarfle" * (n % 4 == 0) for n in range(600)] + [
        None
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (600, 0),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        make_docs_df(spark, texts), make_labels_df(spark, labels), max_examples=500
    )
    assert model.score(f"{EDGE_CASE_ROWS[-1][1]} Snarfle!") > 0.5

    rows = score_toxicity(
        make_edge_case_df(spark, "score", "Predicted"), model
    ).collect()
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    clean_rows = drop_toxic(make_edge_case_df(spark, "score"), model).collect()
    assert (
        Counter(row[:4] for row in clean_rows) == Counter(EDGE_CASE_ROWS)
        and extra_columns_preserved(clean_rows)
        and clean_rows[0].score == "mine"
    )
    assert [
        row.doc_id
        for row in drop_toxic(make_docs_df(spark, texts[:5]), model).collect()
    ] == [1, 2, 3]


def test_predicts_non_toxic_without_training_examples(spark):
    model = fit_toxicity(table(spark, []), make_labels_df(spark, []))
    assert model.score("anything") == pytest.approx(1 / 3)
    assert score_toxicity(table(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = get_column_by_id(medium_data, "labels", "toxic")
    rows = sorted(queries.toxicity_scores(spark, medium_data).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean(
            [predicted == labels[doc_id] for doc_id, predicted in predictions.items()]
        )
        > 0.94
    )
    assert (
        np.mean(
            [predicted for doc_id, predicted in predictions.items() if labels[doc_id]]
        )
        >= 0.5
    )

    queries.read_documents(spark, medium_data).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = make_labels_df(
        spark,
        ((doc_id, label ^ (doc_id in predictions)) for doc_id, label in labels.items()),
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == rows


def test_query_finds_most_held_out_toxic_documents(spark, data_root):
    labels = get_column_by_id(f"{data_root}/sf0.1", "labels", "toxic")
    rows = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )
