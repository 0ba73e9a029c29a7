"""Quality rules whose thresholds come from quantile sketches per language and source, with SQL functions only."""

from functools import reduce

from pyspark.sql import DataFrame

from barcast.functions.literals import array, literal, struct
from barcast.llm.formulas import TEXT, WORD, let, regex_matches
from barcast.llm.rows import nest_row, join_lookup, unnest_row
from barcast.operators.frames import aggregate, with_columns, with_columns_once, project
from barcast.operators.keyed import enrich_by_key
from barcast.session import checkpoint

# The marks that count as symbols, and the words in a window that counts as repeated.
SYMBOLS = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 8
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Sketch buckets grow by this factor, so a quantile q is at most 2% of (q + SKETCH_ORIGIN) too high.
SKETCH_GROWTH = 1.02
SKETCH_ORIGIN = 0.01

# Most documents have none of some things that are counted. Counting one more than there are keeps such a rate from
# being 0 throughout, so that its spread shows what a single occurrence means in documents of the stratum's lengths.
SIGNALS = {
    "word_length": "word_chars / n_words",
    "symbols": "(n_symbols + 1) / n_words",
    "capitals": "(n_capitals + 1) / word_chars",
    "duplicate_lines": "(n_dup_lines + 1) / n_words",
    "echoes": "(n_echoes + 1) / n_words",
}


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add each whole text's counts and `base_failed`: under 20 words, or over 30% of them repeated.

    The counts are `n_words`, the code points in them `word_chars`, `n_symbols`, `n_capitals`, the words equal to the
    one before `n_echoes`, the lines with a word `n_lines`, those equal to an earlier one `n_dup_lines`, and
    `n_repeat_words`, the words in any window of eight that occurs more than once.

    A null text is empty, counts 0 throughout and fails. Each row is measured by itself, whatever its id. No rows
    give no rows. Other columns pass through, except those named like the added ones.
    """
    counts = _count_expressions()
    measures = let(
        struct({name: f"bigint({formula})" for name, formula in counts.items()}),
        words=regex_matches("body", WORD),
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {literal(WORD)})",
    )
    measured = project(
        with_columns_once(nest_row(docs, body=TEXT), measures=measures),
        "row",
        "measures.*",
    )
    return unnest_row(
        measured, **{name: name for name in counts}, base_failed=BASE_FAILED
    )


def sketch_signals(measured: DataFrame) -> DataFrame:
    """A DDSketch of every signal per `lang` and `source`, as rows of `signal`, `bucket` and its `documents`.

    Only documents that pass the base rules count. A sketch has at most about 1,400 buckets, and unlike a randomized
    one it is the same in whatever order its parts were merged.
    """
    values = array(
        struct({"signal": literal(name), "value": formula})
        for name, formula in SIGNALS.items()
    )
    observed = project(
        measured.filter("NOT base_failed"), "lang", "source", f"inline({values})"
    )
    bucket = f"int(ceil(log({SKETCH_GROWTH}D, 1 + value / {SKETCH_ORIGIN}D)))"
    return merge_sketches(
        project(observed, "lang", "source", "signal", bucket=bucket, documents="1L")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """The sketches of several batches as one, exactly as if they had been sketched together."""
    keys = ["lang", "source", "signal", "bucket"]
    return aggregate(
        reduce(DataFrame.unionByName, sketches), keys, documents="sum(documents)"
    )


def fit_thresholds(
    sketches: DataFrame,
    spreads: float = 4.0,
    tail: float = 0.1,
    prior_documents: float = 200,
) -> DataFrame:
    """Per `stratum` of language and source, the `limits`, `low` and `high`, of each signal.

    They lie `spreads` times the distance between the quantiles `tail` and 1 - `tail` beyond those quantiles, so a
    stratum without outliers loses nothing, and nothing but the sketches sets a margin. A stratum's sketch is merged
    with `prior_documents` documents' worth of its language's, and a language's likewise with that of everything. So a
    small stratum leans on the larger ones, and less with every document. The default puts twenty documents in each
    tail, so that a handful of junk cannot move one.
    """
    sketches = checkpoint(sketches)
    scopes = array(
        struct({"breadth": str(breadth), "lang": lang, "source": source})
        for breadth, (lang, source) in enumerate(
            [("lang", "source"), ("lang", "NULL"), ("NULL", "NULL")]
        )
    )
    scoped = aggregate(
        with_columns(sketches, scope=f"explode({scopes})"),
        ["scope", "signal", "bucket"],
        n="sum(documents)",
    )
    histograms = aggregate(
        scoped,
        ["scope"],
        documents=f"sum(n) / {len(SIGNALS)}",
        cells="collect_list(struct(signal, bucket, n))",
    )
    named = sketches.select("lang", "source").distinct()
    strata = project(named, stratum="struct(lang, source)", scope=f"explode({scopes})")
    levels = enrich_by_key(
        strata,
        ["scope"],
        lambda keys: keys.join(histograms.hint("merge"), "scope"),
        "stratum",
    )

    prior = literal(float(prior_documents))
    passed_on = f"IF(scope.breadth = 2, 0, {prior} / (documents + {prior}))"
    narrower = "OVER (PARTITION BY stratum ORDER BY scope.breadth)"
    left_over = f"lag({passed_on}, 1, 1) {narrower} * lag({passed_on}, 2, 1) {narrower}"
    weighted = with_columns(
        levels, weight=f"{left_over} * (1 - {passed_on}) / documents"
    )
    cumulative = with_columns(
        project(weighted, "stratum", "scope.breadth", "weight", "inline(cells)"),
        share="round(sum(n * weight) OVER (PARTITION BY stratum, signal ORDER BY bucket, breadth), 12)",
    )

    def edge(bucket: str, share: float) -> str:
        return f"{SKETCH_ORIGIN}D * (pow({SKETCH_GROWTH}D, min({bucket}) FILTER (WHERE share >= {share}D)) - 1)"

    # A quantile is known only to its bucket, so the lower is taken at the bucket's start and the upper at its end.
    quantiles = {"lower": edge("bucket - 1", tail), "upper": edge("bucket", 1 - tail)}
    margin = f"{literal(float(spreads))} * (upper - lower)"
    fences = struct({"low": f"lower - {margin}", "high": f"upper + {margin}"})
    limits = f"map_from_entries(collect_list(struct(signal, {fences})))"
    return aggregate(
        aggregate(cumulative, ["stratum", "signal"], **quantiles),
        ["stratum"],
        limits=limits,
    )


def apply_quality_thresholds(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `outliers`, the signals beyond their stratum's limits, and `kept`: neither those nor a base rule fail.

    A value on a limit passes. Null is a language and a source like any other. Only the base rules apply in a stratum
    that `thresholds` lacks. Repeated rows each get a verdict, and no rows give no rows. Other columns pass through,
    except those named like the added ones.
    """
    rows = nest_row(measured, stratum="struct(lang, source)")
    joined = join_lookup(rows, checkpoint(thresholds), "stratum", "row.doc_id", "left")
    joined = project(
        joined,
        "row",
        "limits",
        *(f"row.{name}" for name in (*_count_expressions(), "base_failed")),
    )
    beyond = array(
        f"if({formula} NOT BETWEEN limits['{name}'].low AND limits['{name}'].high, '{name}', NULL)"
        for name, formula in SIGNALS.items()
    )
    judged = project(
        joined,
        "row",
        "base_failed",
        outliers=f"if(base_failed, array(), array_compact({beyond}))",
    )
    return unnest_row(
        judged, outliers="outliers", kept="NOT base_failed AND size(outliers) = 0"
    )


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """The rows that pass thresholds fitted on `docs` with the `settings` of `fit_thresholds`.

    Texts are measured twice rather than stored.
    """
    measured = measure_quality(
        nest_row(docs, doc_id="doc_id", text="text", lang="lang", source="source")
    )
    thresholds = fit_thresholds(sketch_signals(measured), **settings)
    return unnest_row(apply_quality_thresholds(measured, thresholds).filter("kept"))


def _count_expressions() -> dict[str, str]:
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(body, '{SYMBOLS}')",
        "n_capitals": r"regexp_count(body, '\\p{Lu}')",
        "n_echoes": "size(filter(words, (word, w) -> word = get(words, w - 1)))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count(),
    }


def _repeated_word_count() -> str:
    """Sorts the windows of `words` to find equal ones, unless their hashes already show that all differ."""
    starts = f"sequence(0, size(words) - {REPEAT_NGRAM_SIZE})"
    window = ", ".join(f"words[w + {shift}]" for shift in range(REPEAT_NGRAM_SIZE))
    all_differ = f"size(array_distinct(transform({starts}, w -> xxhash64({window})))) = size(words) - {REPEAT_NGRAM_SIZE - 1}"
    has_twin = "w.text IN (get(windows, i - 1).text, get(windows, i + 1).text)"
    covered = let(
        f"aggregate(transform(repeats, (w, r) -> least(get(repeats, r + 1) - w, {REPEAT_NGRAM_SIZE})), 0, (n, own) -> n + own)",
        windows=f"sort_array(transform({starts}, w -> named_struct('text', concat_ws(' ', {window}), 'start', w)))",
        repeats=f"sort_array(filter(windows, (w, i) -> {has_twin}).start)",
    )
    return f"CASE WHEN size(words) <= {REPEAT_NGRAM_SIZE} THEN 0 WHEN {all_differ} THEN 0 ELSE {covered} END"
