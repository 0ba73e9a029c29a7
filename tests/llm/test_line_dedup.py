import random
from collections import Counter

from pyspark.sql import DataFrameWriter

from barcast.llm import queries
from barcast.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_df,
    get_physical_plan,
    run_reference_sql,
    table,
)


def test_dedup_keys_ignore_only_surrounding_whitespace_and_ascii_case(
    spark, as_if_large
):
    texts = [
        "Menu É\nown\n\nrare",
        " MENU É\t\r\n\nrare\nrare\nrare\n",
        "menu É",
        "menu é\n\nmenu  É",
    ]
    rows = sorted(
        drop_repeated_lines(
            make_docs_df(spark, texts), min_documents=3, batches=2
        ).collect()
    )
    expected = [
        ("own\n\nrare", 4, 1),
        ("\nrare\nrare\nrare\n", 6, 1),
        ("", 1, 1),
        (texts[3], 3, 0),
    ]
    assert [(row.text, row.n_lines, row.n_dropped) for row in rows] == expected


def test_counts_persist_across_batches_compactions_replays_and_failed_writes(
    spark, tmp_path
):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), buckets=2, min_documents=3, fanout=2)

    (tmp_path / "level0-batches0to0-buckets2-unfinished").mkdir()
    batches = [
        ["all\nsome\ntwice"],
        ["all"],
        ["all\nsome"],
        ["all\ntwice"],
        ["all\nsome"],
    ]
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        open_index().add(make_docs_df(spark, batches[batch_id]), batch_id)
    runs = open_index().runs()
    assert [(run.level, run.first, run.last) for run in runs] == [(2, 0, 3), (0, 4, 4)]
    assert [
        sorted(row.documents for row in spark.read.parquet(run.path).collect())
        for run in runs
    ] == [[2, 2, 3], [3]]
    assert len(spark.read.parquet(runs[0].path).inputFiles()) <= 2
    assert (
        open_index().clean(make_docs_df(spark, ["all\nnew\nsome\ntwice"])).first().text
        == "new\ntwice"
    )


def test_batch_merge_does_not_shuffle_sorted_runs(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path), buckets=3)
    docs_df = make_docs_df(spark, [f"line {n}" for n in range(50)])
    index.add(docs_df, 0)
    for path in spark.read.parquet(index.runs()[0].path).inputFiles():
        hashes = [row.line for row in spark.read.parquet(path).collect()]
        assert hashes == sorted(hashes)

    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "saveAsTable",
        lambda self, *_, **__: plans.append(get_physical_plan(self._df)),
    )
    index.add(docs_df, 1)
    (plan,) = plans
    assert (
        plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
        and "LeftAnti" in plan
    )
    assert (
        plan.rindex("Exchange") < plan.index("LocalTableScan")
        and plan.count("Sort [") == 1
    )


def test_random_and_very_long_documents_match_python_reference(spark):
    rng = random.Random(0)
    line_pool = [
        f"{pad}{word}{n}{pad}"
        for n in range(60)
        for word in ("line", "LINE", "É", "é")
        for pad in ("", " \t")
    ]
    docs = [rng.choices([*line_pool, "", " "], k=rng.randint(1, 9)) for _ in range(150)]
    docs.append([line_pool[n % 7] if n % 2 else str(n) for n in range(200_000)])
    doc_freq = Counter(
        key
        for lines in docs
        for key in {line.encode().strip().lower() for line in lines} - {b""}
    )
    expected = [
        "\n".join(line for line in lines if doc_freq[line.encode().strip().lower()] < 5)
        for lines in docs
    ]
    cleaned_df = drop_repeated_lines(
        make_docs_df(spark, ["\n".join(lines) for lines in docs]), min_documents=5
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = drop_repeated_lines(
        make_edge_case_df(spark, "n_lines", "places"), min_documents=2, batches=1
    ).collect()
    expected = [
        (doc_id, "" if doc_id == 2 else text, (text or "").count("\n") + 1, doc_id == 2)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows
    ) == Counter(expected)
    assert extra_columns_preserved(rows)
    assert drop_repeated_lines(table(spark, []), batches=2).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        queries.repeated_lines(spark, medium_data),
        run_reference_sql(medium_data, queries.REPEATED_LINES_SQL),
    )
