"""Test lookup thread safety: Spark plans a query's scans in multiple threads that share the lookup's partition filter."""

from concurrent.futures import ThreadPoolExecutor

from barcast.operators.keyed import KeySet
from barcast.sources.tables import MAX_LISTED_VALUES, UpsertTable


def test_concurrently_planned_scans_read_all_matching_buckets(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        {"ticker": "string"},
        ["ticker"],
        bucket_by="ticker",
        buckets=128,
    )
    tickers_df = spark.range(MAX_LISTED_VALUES).selectExpr("concat('T', id) AS ticker")
    table.upsert(tickers_df)
    matched_df = table.find(KeySet.among(tickers_df))
    with ThreadPoolExecutor(8) as pool:
        assert (
            list(pool.map(lambda _: matched_df.count(), range(24)))
            == [MAX_LISTED_VALUES] * 24
        )
