import random
from collections import Counter

import numpy as np
import pytest

from barcast.llm import queries
from barcast.llm.quality import (
    drop_low_quality,
    fit_thresholds,
    apply_quality_thresholds,
    measure_quality,
    merge_sketches,
    sketch_signals,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_column_by_id,
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_df,
    get_physical_plan,
    random_text,
    table,
)


def symbol_heavy_text(seed: int) -> str:
    return random_text(seed, 40).replace(" ", "| ")


def test_counts_match_reference_without_python_udf_or_shuffle(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "é😀 ", "a\n", " \n", "#|\t"]
    texts = ["".join(rng.choices(parts, k=n % 70)) for n in range(300)] + [
        "a " * 8,
        "a " * 9,
        "x y\n \n ",
    ]
    metrics_df = measure_quality(
        make_docs_df(spark, texts + [row[1] for row in EDGE_CASE_ROWS])
    )
    assert "Python" not in get_physical_plan(
        metrics_df
    ) and "Exchange" not in get_physical_plan(metrics_df)
    for row in metrics_df.collect():
        assert plain.quality_counts(row.text).items() <= row.asDict().items()


def test_merged_sketches_match_single_sketch_and_estimate_quartiles(spark):
    texts = [
        " ".join(f"{n}".rjust(2 + doc_id % 40, "x") for n in range(30))
        for doc_id in range(400)
    ]
    metrics_df = measure_quality(make_docs_df(spark, texts))
    merged_df = merge_sketches(
        *(
            sketch_signals(metrics_df.filter(f"doc_id % 3 = {part}"))
            for part in range(3)
        )
    )
    assert sorted(merged_df.collect()) == sorted(sketch_signals(metrics_df).collect())
    quartiles = np.quantile(
        [2 + doc_id % 40 for doc_id in range(400)], [0.25, 0.75], method="inverted_cdf"
    )
    limits = fit_thresholds(merged_df, spreads=0, tail=0.25).first().limits
    assert limits["word_length"] == pytest.approx(quartiles, rel=0.02)


def test_thresholds_are_per_stratum_and_small_strata_shrink_to_parent(
    spark, as_if_large
):
    rows = [(n, random_text(n, 40), "en", "news") for n in range(1500)]
    rows += [(n, symbol_heavy_text(n), "de", "tables") for n in range(1500, 1540)]
    test_strata = [
        ("en", "news"),
        ("de", "tables"),
        ("en", "tiny"),
        ("de", "tiny"),
        (None, None),
    ]
    rows += [
        (2000 + n, symbol_heavy_text(n), *stratum)
        for n, stratum in enumerate(test_strata)
    ]
    retained_ids = {
        row.doc_id for row in drop_low_quality(table(spark, rows)).collect()
    }
    assert retained_ids == {*range(1540), 2001, 2003}


def test_margins_scale_per_stratum_and_outliers_match_exact_quantiles(spark):
    rng = np.random.default_rng(0)
    strata = {
        ("en", "even"): (400, 1),
        ("en", "mixed"): (300, 5),
        ("en", "few"): (9, 1),
        ("de", "even"): (30, 2),
    }
    lengths = {
        key: (30 + spread * rng.standard_t(2, n)).clip(3, 200).round()
        for key, (n, spread) in strata.items()
    }
    rows = [
        (0, " ".join(f"{n:x>{length:.0f}}" for n in range(20)), *key)
        for key in strata
        for length in lengths[key]
    ]
    metrics_df = measure_quality(table(spark, rows))
    thresholds_df = fit_thresholds(
        sketch_signals(metrics_df), spreads=1, prior_documents=50
    )
    limits = {
        tuple(row.stratum): row.limits["word_length"] for row in thresholds_df.collect()
    }
    assert np.ptp(limits["en", "mixed"]) > 2 * np.ptp(limits["en", "even"])

    exact_limits = {}
    values = np.concatenate(list(lengths.values()))
    for key in strata:
        weights = np.full(len(rows), 1 / len(rows))
        for depth in (1, 2):
            in_stratum = np.array([row[2 : 2 + depth] == key[:depth] for row in rows])
            weights = (in_stratum + 50 * weights) / (in_stratum.sum() + 50)
        deciles = np.quantile(
            values, [0.1, 0.9], weights=weights, method="inverted_cdf"
        )
        exact_limits[key] = deciles + np.ptp(deciles) * np.array([-1, 1])
    tolerance = 3 * 0.02 * 40
    confusion_matrix = Counter()
    for row in apply_quality_thresholds(metrics_df, thresholds_df).collect():
        low, high = exact_limits[row.lang, row.source] - row.word_chars / row.n_words
        if min(abs(low), abs(high)) > tolerance:
            confusion_matrix[low < 0 < high, "word_length" not in row.outliers] += 1
        assert row.kept == (not row.outliers)
    assert (
        confusion_matrix.keys() == {(True, True), (False, False)}
        and confusion_matrix.total() > 650
    )


def test_handles_edge_case_rows_unknown_strata_and_empty_input(spark):
    expected = Counter(
        row for row in EDGE_CASE_ROWS if not plain.quality_counts(row[1])["base_failed"]
    )
    rows = drop_low_quality(make_edge_case_df(spark, "n_words", "kept")).collect()
    assert (
        Counter(row[:4] for row in rows) == expected
        and extra_columns_preserved(rows)
        and rows[0].kept == "mine"
    )

    empty_df = measure_quality(table(spark, []))
    empty_thresholds_df = fit_thresholds(sketch_signals(empty_df))
    results = apply_quality_thresholds(
        measure_quality(make_edge_case_df(spark, "n_words", "kept")),
        empty_thresholds_df,
    ).collect()
    assert (
        len(results) == len(EDGE_CASE_ROWS)
        and Counter(row[:4] for row in results if row.kept) == expected
    )
    assert apply_quality_thresholds(empty_df, empty_thresholds_df).collect() == []


def test_query_rejects_low_quality_and_keeps_clean_documents(spark, medium_data):
    labels = get_column_by_id(medium_data, "labels", "quality")
    rows = queries.quality_verdicts(spark, medium_data).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
