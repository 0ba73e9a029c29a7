"""Readers for the input tables. All of them use explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.frames import project
from barcast.operators.settings import SETTINGS_FOLDER
from barcast.schemas import TABLE_SCHEMAS, to_ddl
from barcast.sources.bar_files import read_deliveries


def read_settings_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of `TICKER.json` files into the `ticker_settings` table schema."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return project(
        files_df,
        file_name=f"concat('{SETTINGS_FOLDER}/', {file_name_expr})",
        json_text="value",
    )


@dataclass(frozen=True)
class InputTables:
    """A folder that holds each input table as a Parquet file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        if table == "daily_bars":
            return read_deliveries(self.spark, self.path(table))
        df = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self.path(table)
        )
        # Response bodies compress so well that a file too small to split can hold enough parsing work for all cores.
        parallelism = self.spark.sparkContext.defaultParallelism
        if table == "bar_downloads" and len(df.inputFiles()) < parallelism:
            return df.repartition(parallelism, "download_id")
        return df
