"""Default job parameters. Each can be overridden through the job's arguments."""

from datetime import date

MARKET_ZONE = "America/Sao_Paulo"
SYMBOL_SUFFIX = ".SA"

# Training history covers [HISTORY_START, HISTORY_END); a snapshot covers the LOOKBACK_DAYS before its as-of date.
HISTORY_START = date(2018, 1, 1)
HISTORY_END = date(2025, 10, 31)
LOOKBACK_DAYS = 120

BASE_SEED = 42
# Approximate interval between training checkpoints.
SEGMENT_SECONDS = 60

# Number of bucket directories per write for tables that are looked up by ticker.
BUCKETS = 8
