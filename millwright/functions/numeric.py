"""Numeric expressions that handle non-finite values, negative values and rounding edge cases."""


def all_finite(*values: str) -> str:
    """Build a predicate that is true when every value is finite (not NaN or infinite)."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return " AND ".join(f"abs(double({value})) < double('inf')" for value in values)


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null so that aggregates ignore them."""
    return f"IF({all_finite(value)}, {value}, NULL)"


def floor_div(value: str, divisor: int) -> str:
    """Return the exact integer quotient, rounded toward negative infinity."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def mean_of_hundredths(value: str, weight: str = "1") -> str:
    """Build an aggregate for the exact mean of two-decimal values, rounded half away from zero to two decimals.

    Uses integer arithmetic on hundredths, because a floating-point sum depends on row order
    and can cause a tie to round either way.
    """
    weighted_sum = (
        f"sum(CAST(CAST({value} AS decimal(20, 2)) * 100 AS decimal(20, 0)) * {weight})"
    )
    total_weight = f"sum(IF({value} IS NULL, NULL, {weight}))"
    return f"((2 * {weighted_sum} + int(sign({weighted_sum})) * {total_weight}) div (2 * {total_weight})) / 100"
