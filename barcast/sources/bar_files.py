"""Readers for bar delivery files whose optional columns may differ from file to file.

Every row gets the full declared schema plus a bitmask of the columns missing from its source file, so one file's
schema never affects another's rows. Parquet and ORC readers fill a missing column with its default value instead of
null. Using a sentinel as that default distinguishes missing columns from nulls during the scan. This needs no separate
pass over the file schemas and also works for files that a stream discovers later.

A file that is missing a required column is invalid. It raises an error unless the caller chooses to skip invalid
files, which can then be listed with `find_invalid_files`.
"""

from collections.abc import Collection
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from barcast.functions.literals import literal
from barcast.operators.bars import (
    REQUIRED_COLUMNS,
    mark_missing_columns,
    missing_columns_mask,
)
from barcast.operators.frames import aggregate, conform_to_schema, with_columns, project
from barcast.schemas import (
    DELIVERY_SCHEMA,
    FILE_ORIGIN_SCHEMA,
    OPTIONAL_COLUMNS,
    TABLE_SCHEMAS,
    UNSUPPLIED_COLUMN,
    to_ddl,
)

_DECLARED_SCHEMA = TABLE_SCHEMAS["daily_bars"]
_TEXT_FORMATS = ("csv", "json")

# Sentinel per data type, returned when a file is missing the column. All are far outside the range of real values.
_MISSING_COLUMN_SENTINELS = {
    "double": "-1.2718281828459045E308",
    "bigint": "-9182736455463728190",
    "string": "'\\u0001absent'",
    "date": "DATE '+99999-01-01'",
    "timestamp": "TIMESTAMP_LTZ '+99999-01-01 00:00:00Z'",
}


def read_deliveries(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    *,
    skip_unsound: bool = False,
) -> DataFrame:
    """Read bar deliveries from Parquet, ORC, JSON Lines or CSV files with any subset of the optional columns.

    A file with missing required columns raises an error naming the file and the columns, or is skipped entirely if
    `skip_unsound` is set. A JSON file's columns are the union of the keys on all its lines.
    """
    if file_format in _TEXT_FORMATS:
        deliveries_df = _read_by_layout(
            spark, path, file_format, allow_unsound=skip_unsound
        )
        return deliveries_df.filter("missing_columns IS NULL").select(*DELIVERY_SCHEMA)
    if skip_unsound:
        return _flag_unsupplied_columns(
            spark.read.load(
                path, file_format, _build_sentinel_schema(spark, file_format)
            ).filter(_is_valid_file_expr())
        )
    # Sentinels are outside the range of real values, so this check can skip row groups using min/max statistics.
    validation_df = spark.read.load(
        path, file_format, _build_sentinel_schema(spark, file_format, REQUIRED_COLUMNS)
    )
    errors_df = project(
        validation_df.filter(_any_missing_expr(REQUIRED_COLUMNS)),
        complaint=_error_message_expr(),
    )
    for (error_message,) in errors_df.orderBy("complaint").limit(1).collect():
        raise ValueError(error_message)
    return _flag_unsupplied_columns(
        spark.read.load(
            path,
            file_format,
            _build_sentinel_schema(spark, file_format, OPTIONAL_COLUMNS),
        )
    )


def stream_deliveries(
    spark: SparkSession,
    reader: DataStreamReader,
    folder: str,
    file_format: str = "parquet",
    *,
    skip_unsound: bool = False,
) -> DataFrame:
    """Stream bar deliveries from the Parquet or ORC files that land in a folder.

    The stream fails on an invalid file. Restarting it with `skip_unsound` resumes from the failed micro-batch.
    """
    if file_format in _TEXT_FORMATS:
        raise ValueError(
            f"a feed of bars cannot be {file_format}: such files declare no columns that a scan can test"
        )
    raw_df = reader.load(
        folder, file_format, _build_sentinel_schema(spark, file_format)
    )
    return _flag_unsupplied_columns(
        raw_df.filter(
            _is_valid_file_expr()
            if skip_unsound
            else f"assert_true({_is_valid_file_expr()}, {_error_message_expr()}) IS NULL"
        )
    )


def read_deliveries_with_provenance(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all files, including invalid ones, adding `file_path` and `missing_columns` (null for valid files)."""
    if file_format in _TEXT_FORMATS:
        return _read_by_layout(spark, path, file_format, allow_unsound=True)
    raw_df = spark.read.load(
        path, file_format, _build_sentinel_schema(spark, file_format)
    )
    deliveries_df = _flag_unsupplied_columns(
        with_columns(
            raw_df,
            file_path="_metadata.file_path",
            missing_columns=_missing_columns_expr(),
        ),
        *FILE_ORIGIN_SCHEMA,
    )
    return with_columns(deliveries_df, **_sentinel_to_null_exprs(REQUIRED_COLUMNS))


def find_invalid_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the `file_path`, `missing_columns` and `n_rows` of each file that `skip_unsound` would skip."""
    invalid_df = read_deliveries_with_provenance(spark, path, file_format).filter(
        "missing_columns IS NOT NULL"
    )
    return aggregate(invalid_df, FILE_ORIGIN_SCHEMA, n_rows="count(*)")


def _build_sentinel_schema(
    spark: SparkSession,
    file_format: str,
    columns: Collection[str] = tuple(_DECLARED_SCHEMA),
) -> StructType:
    """Build a read schema in which the given columns default to a sentinel when missing from a file."""
    config_key = f"spark.sql.{file_format}.enableVectorizedReader"
    if spark.conf.get(config_key).lower() != "true":
        raise ValueError(
            f"bar files need {config_key}, because Spark's row reader cannot tell a lacking column from null"
        )
    defaults = {
        name: {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[_DECLARED_SCHEMA[name]]}
        for name in columns
    }
    fields = StructType.fromDDL(to_ddl(DELIVERY_SCHEMA))
    return StructType(
        [
            StructField(field.name, field.dataType, True, defaults.get(field.name))
            for field in fields
        ]
    )


def _any_missing_expr(columns: Collection[str]) -> str:
    return " OR ".join(
        f"{name} = {_MISSING_COLUMN_SENTINELS[_DECLARED_SCHEMA[name]]}"
        for name in columns
    )


def _is_valid_file_expr() -> str:
    return f"({_any_missing_expr(REQUIRED_COLUMNS)}) IS NOT TRUE"


def _missing_columns_expr() -> str:
    name_exprs = ", ".join(
        f"IF({_any_missing_expr([name])}, '{name}', NULL)" for name in REQUIRED_COLUMNS
    )
    return f"IF({_any_missing_expr(REQUIRED_COLUMNS)}, concat_ws(', ', {name_exprs}), NULL)"


def _error_message_expr() -> str:
    return f"concat('missing required columns: ', {_missing_columns_expr()}, ' in ', _metadata.file_path)"


def _sentinel_to_null_exprs(columns: Collection[str]) -> dict[str, str]:
    return {name: f"IF({_any_missing_expr([name])}, NULL, {name})" for name in columns}


def _flag_unsupplied_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    missing_mask = missing_columns_mask(
        {name: _any_missing_expr([name]) for name in OPTIONAL_COLUMNS}
    )
    # Deliveries that were read and written back have every column, so preserve their existing bitmask.
    mask_exprs = {
        UNSUPPLIED_COLUMN: f"{missing_mask} | coalesce({UNSUPPLIED_COLUMN}, 0)"
    }
    return with_columns(
        df, **_sentinel_to_null_exprs(OPTIONAL_COLUMNS), **mask_exprs
    ).select(*DELIVERY_SCHEMA, *extra_columns)


def _read_by_layout(
    spark: SparkSession, path: str, file_format: str, allow_unsound: bool
) -> DataFrame:
    """Read text files with one scan per distinct column layout.

    The data collected to the driver is no larger than Spark's own file listing.
    """
    layouts_df = aggregate(
        _read_text_file_columns(spark, path, file_format),
        ["names"],
        files="sort_array(collect_list(file_path))",
    )
    dfs = [spark.range(0)]
    for column_names, file_paths in layouts_df.collect():
        missing_columns = ", ".join(
            name for name in REQUIRED_COLUMNS if name not in column_names
        )
        if missing_columns and not allow_unsound:
            raise ValueError(
                f"missing required columns: {missing_columns} in {file_paths[0]}"
            )
        # CSV columns are matched by position, so unknown ones have to be declared too.
        column_defs = [
            (
                f"{name} {_DECLARED_SCHEMA[name]}"
                if name in _DECLARED_SCHEMA
                else f"_{i} string"
            )
            for i, name in enumerate(column_names)
        ]
        raw_df = spark.read.load(
            list(map(unquote, file_paths)),
            file_format,
            ", ".join(column_defs) or "_0 string",
            header=True,
        )
        provenance_exprs = {
            "file_path": "_metadata.file_path",
            "missing_columns": f"nullif({literal(missing_columns)}, '')",
        }
        dfs.append(mark_missing_columns(with_columns(raw_df, **provenance_exprs)))
    return reduce(
        DataFrame.union,
        (conform_to_schema(df, DELIVERY_SCHEMA | FILE_ORIGIN_SCHEMA) for df in dfs),
    )


def _read_text_file_columns(
    spark: SparkSession, path: str, file_format: str
) -> DataFrame:
    lines_df = project(
        spark.read.text(path),
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    if file_format == "csv":
        first_block_df = with_columns(
            lines_df.filter("file_block_start = 0 AND value != ''"),
            line_no="monotonically_increasing_id()",
        )
        return aggregate(
            first_block_df,
            ["file_path"],
            names="""split(replace(min_by(value, line_no), '"', ''), ',')""",
        )
    json_keys_df = with_columns(
        lines_df,
        name=f"explode(array_intersect(json_object_keys(value), {literal(list(_DECLARED_SCHEMA))}))",
    )
    return aggregate(json_keys_df, ["file_path"], names="sort_array(collect_set(name))")
