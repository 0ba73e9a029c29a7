"""Line-level deduplication across documents, using an LSM-style index of sorted runs of line hashes."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barcast.functions.literals import literal
from barcast.llm.formulas import DOCUMENT_KEY, TEXT, digest, let
from barcast.llm.rows import nest_row, join_lookup, get_shuffle_partitions, unnest_row
from barcast.operators.frames import aggregate, project
from barcast.session import checkpoint, new_scratch_folder, session_settings
from barcast.sources.files import find

_INDEX_SCHEMA = "line BINARY, documents BIGINT"
_RUN_MARKER = re.compile(
    r"(.*/level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+)/_SUCCESS"
)
# Without this, Spark re-sorts each bucket before a sort-merge join, even if it is a single sorted file.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class SortedRun:
    """A directory of line hashes for batches `first` through `last`, bucketed and sorted by hash."""

    path: str
    level: int
    first: int
    last: int
    buckets: int


@dataclass(frozen=True)
class LineIndex:
    """Index of each line's document frequency, persisted in `folder` across batches and applications.

    Lines are normalized into keys by trimming whitespace and lowercasing A to Z; blank lines have no key.
    A run stores each key's count as of its last batch. Once a count reaches `min_documents`, the key is permanently
    frequent and later batches stop writing it. A level with `fanout` runs is compacted into one run at the next level.

    Runs are bucketed tables, so adding a batch shuffles and sorts only that batch, not the index. A run becomes visible
    once fully written, and superseded runs are ignored but not deleted. An index requires a single writer and a fixed
    `min_documents`.
    """

    spark: SparkSession
    folder: str
    buckets: int
    min_documents: int = 10
    fanout: int = 4

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("the fanout must be at least 2")

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Add a batch's line counts to the index. Batch IDs increase from 0; already indexed batches are skipped."""
        self.add_hashed(hash_lines(docs), batch_id)

    def add_hashed(self, hashed_docs: DataFrame, batch_id: int) -> None:
        """Add a batch that was already hashed by `hash_lines`. See `add`."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            # Spark deduplicates strings with a hash set, but compares binary values pairwise.
            distinct_expr = (
                "array_distinct(CAST(array_compact(lines) AS array<string>))"
            )
            lines = project(
                hashed_docs, line=f"explode(CAST({distinct_expr} AS array<binary>))"
            )
            batch_counts = aggregate(lines, ["line"], added="count(*)").repartition(
                self.buckets, "line"
            )
            updates = project(batch_counts, "*", earlier="0L")
            for run_df in map(self._read, runs):
                updates = updates.join(run_df.hint("merge"), "line", "left")
                updates = project(
                    updates, "line", "added", earlier="greatest(earlier, documents)"
                )
                # Referencing the count keeps this join above the aggregation, where a frequent line is a single row.
                frequent_lines = (
                    self._frequent_in(run_df).toDF("frequent").hint("merge")
                )
                updates = updates.join(
                    frequent_lines, expr("line = frequent AND earlier > 0"), "left_anti"
                )
            self._write(
                project(updates, "line", documents="earlier + added"),
                0,
                batch_id,
                batch_id,
            )
        self._compact()

    def clean(self, docs: DataFrame, hashed_docs: DataFrame | None = None) -> DataFrame:
        """Remove the currently frequent lines from `text`, and add `n_lines` and `n_dropped`.

        Pass `hashed_docs` to avoid recomputing `hash_lines(docs)`.
        """
        lines = project(
            hash_lines(docs) if hashed_docs is None else hashed_docs,
            "document",
            "posexplode_outer(lines)",
        )
        nonblank_lines = lines.toDF("document", "place", "line").filter(
            "line IS NOT NULL"
        )
        matches = join_lookup(
            nonblank_lines, checkpoint(self.frequent()), "line", "document, place"
        )
        drop_positions = aggregate(matches, ["document"], places="collect_set(place)")
        joined_df = nest_row(docs, document=DOCUMENT_KEY).join(
            drop_positions, "document", "left"
        )
        cleaned_text_expr = let(
            "array_join(transform(array_except(sequence(0, size(lines) - 1), places), p -> lines[p]), '\\n')",
            lines="split(row.text, '\\n')",
        )
        return unnest_row(
            joined_df,
            text=f"if(places IS NULL, row.text, {cleaned_text_expr})",
            n_lines="coalesce(octet_length(row.text) - octet_length(replace(row.text, '\\n')), 0) + 1L",
            n_dropped="coalesce(array_size(places), 0L)",
        )

    def frequent(self) -> DataFrame:
        """Return the `line` hashes seen in at least `min_documents` documents. Each is frequent in exactly one run."""
        empty_df = project(self.spark.range(0), line="binary(NULL)")
        return reduce(
            DataFrame.union,
            (self._frequent_in(self._read(run)) for run in self.runs()),
            empty_df,
        )

    def runs(self) -> list[SortedRun]:
        """Return the committed runs that compaction has not superseded, oldest first."""
        markers = map(
            _RUN_MARKER.fullmatch, find(self.spark, f"{self.folder}/level*/_SUCCESS")
        )
        committed_runs = [
            SortedRun(marker[1], *map(int, marker.groups()[1:]))
            for marker in markers
            if marker
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def _frequent_in(self, run_df: DataFrame) -> DataFrame:
        return run_df.filter(f"documents >= {self.min_documents}").select("line")

    def _compact(self) -> None:
        level = 0
        while (runs := self.runs()) and level <= runs[0].level:
            level_runs = [run for run in runs if run.level == level]
            if len(level_runs) >= self.fanout:
                self._write(
                    self._merged(level_runs),
                    level + 1,
                    level_runs[0].first,
                    level_runs[-1].last,
                )
            level += 1

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        """Return each key's latest (highest) count, partitioned by bucket so each bucket is written as one file."""
        entries = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            *(run.path for run in runs)
        )
        return aggregate(
            entries.repartition(self.buckets, "line"),
            ["line"],
            documents="max(documents)",
        )

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        path = f"{self.folder}/level{level}-batches{first_batch}to{last_batch}-buckets{self.buckets}-{uuid.uuid4().hex}"
        with self._table_name() as name, session_settings(
            self.spark, _SORTED_BUCKET_SCAN_CONF
        ):
            entries.write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(
                name, "parquet", path=path
            )

    def _read(self, run: SortedRun) -> DataFrame:
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_INDEX_SCHEMA}) USING parquet"
                f" CLUSTERED BY (line) SORTED BY (line) INTO {run.buckets} BUCKETS LOCATION {literal(run.path)}"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark needs a catalog entry for bucketing metadata. Dropping an external table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each `document` with the hashes of its normalized `lines`, in order, with null for blank lines."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # `lower` is much faster than `translate`, but is only equivalent for ASCII lines.
    lower_expr = f"if(length(line) = octet_length(line), lower(line), translate(line, '{uppercase}', '{uppercase.lower()}'))"
    trimmed_expr = (
        f"transform(split({TEXT}, '\\n'), line -> btrim(line, ' \t\x0b\x0c\r'))"
    )
    hashes_expr = (
        f"transform({trimmed_expr}, line -> if(line = '', NULL, {digest(lower_expr)}))"
    )
    return project(docs, document=DOCUMENT_KEY, lines=hashes_expr)


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove every line whose key occurs in at least `min_documents` rows, and add `n_lines` and `n_dropped`.

    All rows are added to a new `LineIndex` in `batches` batches before cleaning, so first occurrences are removed too.

    Texts are split on line feeds. Even a very long text is processed as a whole, in time linear in its length.
    A null or empty text counts as one blank line, and blank lines are always preserved. A text with all lines removed
    becomes empty. A key is counted at most once per row, and every row counts, including duplicates and rows without
    an ID. Empty input produces empty output. Other columns pass through unless their names collide with the added
    columns.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark,
        new_scratch_folder(spark, "line-index"),
        get_shuffle_partitions(docs),
        min_documents,
    )
    hashed_docs = checkpoint(hash_lines(docs))
    for batch_id in range(batches):
        index.add_hashed(
            hashed_docs.filter(f"pmod(xxhash64(document), {batches}) = {batch_id}"),
            batch_id,
        )
    return index.clean(docs, hashed_docs)
