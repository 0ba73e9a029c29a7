"""Numeric expressions that never raise, regardless of the input data or the session's ANSI mode."""

# Differences below this are floating-point noise.
NOISE_TOLERANCE = "1e-9"

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def all_finite(values: str) -> str:
    """Check that every element of an array is non-null and finite."""
    return f"(arrays_overlap({values}, array(float('nan'), float('inf'), float('-inf'))) <=> false)"


def safe_divide(dividend: str, divisor: str, if_zero: str | float) -> str:
    """Divide, returning `if_zero` for a zero divisor. A null divisor returns null, not the fallback."""
    return f"IF({divisor} = 0, {if_zero}, try_divide({dividend}, {divisor}))"


def percent_change(value: str, base: str) -> str:
    """Return the percent change from `base` to `value`, or null if `base` is zero."""
    return f"(100 * (try_divide({value}, {base}) - 1))"


def span(low: str, high: str) -> str:
    """Return the range between a scaler's bounds, or 1 if they are equal, so that a constant column scales to 0."""
    return f"IF({high} = {low}, 1D, {high} - {low})"


def scale(value: str, low: str, high: str) -> str:
    """Apply min-max scaling without clipping."""
    return f"(({value} - {low}) / {span(low, high)})"


def unscale_price(scaled: str) -> str:
    """Convert a scaled label or network output back to a price using the row's `target_min` and `target_max`."""
    return f"(double({scaled}) * {span('target_min', 'target_max')} + target_min)"
