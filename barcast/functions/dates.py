"""Date expressions that do not depend on the session time zone."""

from collections.abc import Iterable
from datetime import date

from barcast.defaults import MARKET_ZONE
from barcast.functions.literals import literal

# Year-month-day with a four-digit year; month and day may be unpadded.
DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# A half-open date range [start, end). None means unbounded on that side.
Period = tuple[date | None, date | None]
ALL_TIME: tuple[Period] = ((None, None),)


def in_periods(day: str, periods: Iterable[Period]) -> str:
    """Build a predicate that checks whether a date falls in any of the periods."""
    predicates = (
        [
            f"{day} {op} {literal(bound)}"
            for op, bound in zip((">=", "<"), period)
            if bound
        ]
        for period in periods
    )
    return f"({' OR '.join(' AND '.join(conditions) or 'true' for conditions in predicates) or 'false'})"


def to_market_date(timestamp: str, time_zone: str = MARKET_ZONE) -> str:
    """Convert a timestamp to a date in the market's time zone."""
    seconds = f"unix_seconds(from_utc_timestamp({timestamp}, {literal(time_zone)}))"
    return f"date_from_unix_date(int(floor({seconds} / 86400)))"


def parse_date(text: str) -> str:
    """Parse the entire string as a date, returning null if it is malformed or not a valid calendar date."""
    return f"IF({text} RLIKE r'^{DAY_PATTERN}\\z', try_cast({text} AS date), NULL)"


def parse_date_param(text: str, today: str) -> str:
    """Parse an optional date parameter, returning `today` if it is null or empty and null if it is invalid."""
    return f"IF(coalesce({text}, '') = '', {today}, {parse_date(text)})"


def next_forecast_date(data_date: str) -> str:
    """Return the forecast date, which is always the next calendar day, even on a weekend."""
    return f"date_add({data_date}, 1)"
