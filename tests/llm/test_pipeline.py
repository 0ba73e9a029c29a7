from collections import Counter

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_df, random_text, table


def run_and_collect_outputs(spark, data_dir, docs_df, labels) -> dict[str, list]:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    outputs = {
        name: spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        df.dtypes == docs_df.dtypes for name, df in outputs.items() if name != "packing"
    )
    return {name: df.collect() for name, df in outputs.items()}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # 'snarfle' is a made-up insult.
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1000, 1200)]
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 60)}{' snarfle' * toxic}\nAll rights reserved",
            "en",
            "news",
        )
        for doc_id, toxic in labels
    ]
    rows.append((2000, f"{random_text(1001, 60)} appended", "en", "news"))
    docs_df = make_edge_case_df(spark).unionByName(
        table(spark, rows), allowMissingColumns=True
    )
    results = run_and_collect_outputs(
        spark,
        tmp_path,
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        labels,
    )
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in results.items()}

    non_toxic_ids = [doc_id for doc_id, toxic in labels if not toxic]
    assert (
        ids["toxicity"]
        == ids["line_dedup"]
        == Counter([*(row[0] for row in EDGE_CASE_ROWS), *non_toxic_ids, 2000])
    )
    assert not any("reserved" in (row.text or "") for row in results["line_dedup"])
    assert ids["line_dedup"] - ids["near_dedup"] == Counter([2000, 2, None, 5, 6])

    available_words = Counter()
    sampled_words = Counter()
    for counts, name in ((available_words, "near_dedup"), (sampled_words, "mixing")):
        for row in results[name]:
            counts[row.source] += len(plain.words(row.text))
            assert row.n_chars == (None if row.text is None else len(row.text))
    targets = plain.mix_targets(
        available_words, {"books": 1, "news": 2, "web": 3, None: 1}
    )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == ids["mixing"]
    )

    def count_repeats(passages: list[tuple]) -> Counter:
        return Counter(
            (doc_id, source, count)
            for (doc_id, source, _), count in Counter(passages).items()
        )

    packed = [
        (row.doc_id, row.source, row.passage)
        for row in results["packing"]
        if row.piece == 0
    ]
    assert count_repeats(packed) == count_repeats(
        [(row.doc_id, row.source, row.text) for row in results["mixing"]]
    )


def test_empty_corpus_produces_empty_stage_outputs(spark, tmp_path):
    assert not any(
        run_and_collect_outputs(spark, tmp_path, table(spark, []), []).values()
    )
