"""DataFrame transformations that process all tickers at once and do not write to any store."""
