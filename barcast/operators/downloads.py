"""Validate and parse provider responses stored as CSV text, each with its own header.

The first line lists the field names. A wide response covers multiple symbols and lists each column's symbol on line two.
"""

from pyspark.sql import DataFrame

from barcast.functions.dates import parse_date
from barcast.functions.literals import array, literal, struct
from barcast.functions.names import symbol_to_ticker
from barcast.functions.numeric import finite_or_null
from barcast.operators.bars import missing_columns_mask
from barcast.operators.features import add_features, fill_gaps
from barcast.operators.frames import with_columns, with_columns_once, project
from barcast.operators.keyed import get_latest_per_key
from barcast.operators.series import Series
from barcast.schemas import (
    BAR_FIELD_TO_COLUMN,
    BAR_KEY,
    BAR_VALUES_SCHEMA,
    INDICATORS,
    LINE_ORDER,
    REQUIRED_FIELDS,
    UNSUPPLIED_COLUMN,
)

_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Matches a date followed by numeric or empty cells. The possessive quantifier avoids a stack overflow on wide lines.
_DATA_LINE = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:,(?:{_NUMBER})?)*+\z"
_OHLC = ("Open", "High", "Low", "Close")


def inspect_downloads(downloads: DataFrame) -> DataFrame:
    """Split each response into headers and data lines, and assign a validation status.

    `status` is the first match among 'empty', 'missing_fields', 'bad_values' and 'ok'. Malformed text never raises.
    """
    with_lines = with_columns_once(
        downloads, _lines=r"array_remove(split(coalesce(csv_text, ''), r'\r?\n'), '')"
    )
    with_headers = with_columns_once(
        with_lines,
        fields="coalesce(split(get(_lines, 0), ','), array())",
        column_symbols="split(get(_lines, 1), ',')",
        is_wide="substring_index(get(_lines, 1), ',', 1) <=> 'Ticker'",
    )
    with_data_lines = with_columns_once(
        with_headers, data_lines="slice(_lines, IF(is_wide, 3, 2), size(_lines))"
    )
    date_expr = parse_date("substring_index(line, ',', 1)")
    is_valid_line = f"size(split(line, ',')) = size(fields) AND line RLIKE {literal(_DATA_LINE)} AND {date_expr} IS NOT NULL"
    validated = with_columns_once(
        with_data_lines,
        has_ohlc=f"size(array_except({literal(_OHLC)}, fields)) = 0",
        missing_fields=f"array_join(array_except({literal(REQUIRED_FIELDS)}, fields), ',')",
        n_lines="bigint(size(data_lines))",
        n_bad_lines=f"bigint(size(filter(data_lines, line -> NOT ({is_valid_line}))))",
    )
    status_expr = """CASE WHEN n_lines = 0 THEN 'empty'
                     WHEN missing_fields != '' THEN 'missing_fields'
                     WHEN n_bad_lines > 0 THEN 'bad_values'
                     ELSE 'ok' END"""
    return with_columns(validated, status=status_expr).drop("_lines")


def parse_single_ticker_bars(inspected: DataFrame) -> DataFrame:
    """Parse valid single-ticker responses into one typed bar per data line, keeping duplicate dates."""
    layouts = with_columns_once(
        inspected.filter("status = 'ok' AND NOT is_wide"),
        ticker=symbol_to_ticker("symbols"),
        places=array(
            f"array_position(fields, {literal(name)})" for name in BAR_FIELD_TO_COLUMN
        ),
        has_open="array_contains(fields, 'Open')",
    )
    return _read_bars(
        _split_lines(layouts), *BAR_KEY, *LINE_ORDER, "has_open", "has_ohlc"
    )


def wide_to_long(inspected: DataFrame) -> DataFrame:
    """Unpivot valid wide responses to one bar per download, ticker and date, dropping all-null bars."""
    tickers = f"transform(column_symbols, (symbol, i) -> IF(i = 0 OR symbol = '', NULL, {symbol_to_ticker('symbol')}))"
    with_tickers = with_columns_once(
        inspected.filter("status = 'ok' AND is_wide"), column_tickers=tickers
    )
    with_labels = with_columns_once(
        with_tickers,
        labels="zip_with(fields, column_tickers, (name, owner) -> concat(name, ',', owner))",
    )
    positions = array(
        f"array_position(labels, concat({literal(name + ',')}, owner))"
        for name in BAR_FIELD_TO_COLUMN
    )
    layout = struct({"ticker": "owner", "places": positions})
    distinct_tickers = "array_distinct(array_compact(column_tickers))"
    layouts = with_columns_once(
        with_labels, layouts=f"transform({distinct_tickers}, owner -> {layout})"
    )
    key = ["download_id", *BAR_KEY]
    bars = _read_bars(
        project(_split_lines(layouts), "*", "inline(layouts)"), *key, "line_no"
    )
    return (
        get_latest_per_key(bars, key, ["line_no"])
        .drop("line_no")
        .dropna(how="all", subset=list(BAR_VALUES_SCHEMA))
    )


def compute_download_features(parsed_bars: DataFrame) -> DataFrame:
    """Compute gap-filled indicators, treating each single-ticker response as a separate series.

    Available indicators depend on the header: %K requires the OHLC fields, and `gap` is 0 without an open field.
    """
    series = Series(("download_id",), ("bar_date",))
    bars = get_latest_per_key(
        parsed_bars, ["download_id", "bar_date"], ["line_no"]
    ).filter("adj_close IS NOT NULL")
    features = with_columns(
        add_features(bars, series),
        stoch_k="IF(has_ohlc, stoch_k, NULL)",
        gap="IF(has_open, gap, 0)",
    )
    return fill_gaps(
        project(features, "download_id", *BAR_KEY, "adj_close", *INDICATORS), series
    )


def get_latest_downloads(downloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Map each ticker in the universe to the latest `download_id` that lists its symbol, or null if none does."""
    symbol_downloads = project(
        downloads, "download_id", "fetched_at", symbol="explode(split(symbols, ' '))"
    )
    latest = get_latest_per_key(
        symbol_downloads, ["symbol"], ["fetched_at", "download_id"]
    )
    return project(universe.join(latest, "symbol", "left"), "ticker", "download_id")


def extract_selected_bars(
    inspected: DataFrame, selected_downloads: DataFrame
) -> DataFrame:
    """Extract bars for each selected (`ticker`, `download_id`) pair, flagging columns missing from the header."""
    key = ["download_id", *BAR_KEY]
    single_ticker_bars = project(
        get_latest_per_key(parse_single_ticker_bars(inspected), key, ["line_no"]),
        *key,
        *BAR_VALUES_SCHEMA,
    )
    optional_fields = {
        column: name
        for name, column in BAR_FIELD_TO_COLUMN.items()
        if name not in REQUIRED_FIELDS
    }
    mask = missing_columns_mask(
        {
            column: f"NOT array_contains(fields, '{name}')"
            for column, name in optional_fields.items()
        }
    )
    headers = project(inspected, "download_id", **{UNSUPPLIED_COLUMN: mask})
    bars = single_ticker_bars.unionByName(wide_to_long(inspected)).filter(
        "adj_close IS NOT NULL"
    )
    return bars.join(
        selected_downloads.join(headers, "download_id"), ["download_id", "ticker"]
    )


def _split_lines(downloads: DataFrame) -> DataFrame:
    lines = project(downloads, "*", "posexplode(data_lines) AS (line_no, line)")
    return with_columns_once(
        lines,
        cells="split(line, ',')",
        bar_date="try_cast(substring_index(line, ',', 1) AS date)",
    )


def _read_bars(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse bar columns from `cells` using the 1-based positions in `places`, where 0 marks a missing field."""
    parsed = with_columns_once(
        lines,
        numbers="transform(places, place -> try_cast(nullif(get(cells, int(place) - 1), '') AS double))",
        volume_text=f"get(cells, int(places[{list(BAR_VALUES_SCHEMA).index('volume')}]) - 1)",
    )
    value_exprs = {
        column: finite_or_null(f"numbers[{i}]")
        for i, column in enumerate(BAR_VALUES_SCHEMA)
    }
    # Truncate plain decimal volumes as strings, since casting through double loses precision above 2^53.
    value_exprs["volume"] = rf"""IF(volume_text RLIKE r'^[+-]?[0-9]+\.?[0-9]*\z',
                               try_cast(substring_index(volume_text, '.', 1) AS bigint),
                               try_cast({value_exprs["volume"]} AS bigint))"""
    return project(parsed, *passthrough_cols, **value_exprs)
