"""Expressions for tickers, version labels, record ids and the logical names of stored objects."""

from barcast.defaults import SYMBOL_SUFFIX
from barcast.functions.literals import literal

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Suffixes of the logical artifact names stored in a registry record.
ARTIFACT_SUFFIXES = {
    "model_path": ".ckpt",
    "scaler_path": "_scaler.pkl",
    "metrics_path": "_metrics.pkl",
}


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace; SQL's plain trim removes only spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def ticker_to_symbol(ticker: str) -> str:
    return f"concat({ticker}, {literal(SYMBOL_SUFFIX)})"


def symbol_to_ticker(symbol: str) -> str:
    return f"regexp_replace({symbol}, r'\\Q{SYMBOL_SUFFIX}\\E\\z', '')"


def parse_version_number(label: str) -> str:
    """Extract the number from a label such as 'v12'. Return null for any other format, such as 'v2-rc'."""
    return f"try_cast(regexp_extract({label}, r'^v([0-9]{{1,9}})\\z', 1) AS bigint)"


def next_version_label(version_number: str) -> str:
    """Return the label of the next version, or 'v1' if the version number is null."""
    return f"concat('v', coalesce({version_number}, 0) + 1)"


def record_id(*parts: str) -> str:
    """Concatenate the key columns with underscores, formatting dates as YYYY-MM-DD."""
    return f"concat_ws('_', {', '.join(f'string({part})' for part in parts)})"


def snapshot_name(as_of: str, ticker: str) -> str:
    return f"concat(replace(string({as_of}), '-', '/'), '/', {ticker}, '.parquet')"


def artifact_names(ticker: str, version: str) -> dict[str, str]:
    stem = record_id(ticker, version)
    return {
        column: f"concat('models/', {stem}, {literal(suffix)})"
        for column, suffix in ARTIFACT_SUFFIXES.items()
    }
