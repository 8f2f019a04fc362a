"""Exact arithmetic for monetary amounts and ratios."""

MONEY_TYPE = "DECIMAL(18, 2)"

# The rank error of an approximate percentile is at most 1/accuracy of the group's row count.
PERCENTILE_ACCURACY = 2000


def cast_money(amount: str) -> str:
    """Cast ``amount`` to the decimal type used for reported totals."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def sum_money(amount: str) -> str:
    """Return the exact sum of ``amount``, or 0 if there are no non-null values."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def divide_half_up(numerator: str, denominator: str) -> str:
    """Divide and round half away from zero, returning null for a zero denominator.

    Uses only integer division to avoid double rounding of values just below a half.
    """
    dividend = f"({numerator})"
    divisor = f"({denominator})"
    magnitude = f"(2 * abs({dividend}) + abs({divisor})) DIV (2 * abs({divisor}))"
    sign = f"if(({dividend} < 0) = ({divisor} < 0), 1, -1)"
    return f"CASE WHEN {divisor} != 0 THEN {sign} * ({magnitude}) END"


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Return the ratio as ``DECIMAL(precision, scale)``, rounded half away from zero."""
    unscaled = divide_half_up(f"({numerator}) * {10**scale}L", denominator)
    return f"CAST(CAST({unscaled} AS DECIMAL(20, 0)) / {10**scale} AS DECIMAL({precision}, {scale}))"
