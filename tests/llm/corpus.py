"""Small document tables for tests. All text is synthetic."""

import os
import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = "the an re in or ter con ment al ing de st pro la mi su ber ti on ge wa cu ex fi".split()
# Column names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = (
    "row document digest key size position origin words lines line body limits parts counts content width value name"
    " label node place order pool _salt _group _cell _order chunks numbers ends found base Stratum a.b"
).split()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


# Covers null and duplicate IDs; null, empty and blank text; a duplicate row; special characters; and a very long text.
EDGE_CASE_ROWS = [
    (1, random_text(1, 40), "en", "web"),
    (2, random_text(2, 40), "en", "web"),
    (2, random_text(2, 40), "en", "web"),
    (3, random_text(3, 30), None, None),
    (3, random_text(4, 50), "fr", None),
    (None, random_text(5, 25), "en", "books"),
    (None, None, None, None),
    (4, None, "en", "web"),
    (5, "", "en", "web"),
    (6, " \t\r\n", "en", "books"),
    (7, "Ünï 😀 çode\x00 <|endoftext|>\r\nİ é ́ΟΔΟΣ\x85x\x0by", "de", "books"),
    (8, "\n".join(random_text(seed, 100) for seed in range(100, 700)), "en", "books"),
]


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def make_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def make_edge_case_df(spark: SparkSession, *extra_col_names: str) -> DataFrame:
    """Build a DataFrame of `EDGE_CASE_ROWS`, adding a map column and columns with colliding names set to 'mine'."""
    extra_cols = [
        lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_col_names)
    ]
    return table(spark, EDGE_CASE_ROWS).select(
        "*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags")
    )


def extra_columns_preserved(rows: Sequence) -> bool:
    return all(
        row[name] == "mine" and row.tags == {"k": 1}
        for row in rows
        for name in COLLIDING_COLUMNS
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_reference_sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for table_name in ("documents", "labels"):
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(statement).to_arrow_table()


def get_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    return dict(
        zip(
            *run_reference_sql(data_dir, f"SELECT doc_id, {column} FROM {table_name}")
            .to_pydict()
            .values()
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
