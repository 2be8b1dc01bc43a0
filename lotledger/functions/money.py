"""Expressions for monetary amounts, represented as unrounded EUR doubles."""

HALF_CENT = 0.005


def worth(quantity: str, price: str) -> str:
    """Return quantity times price, or null if either is null."""
    return f"(double({quantity}) * double({price}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide `numerator` by `denominator`, returning null if either is null or `denominator` is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def total(value: str) -> str:
    """Sum over a group, treating nulls as 0."""
    return f"coalesce(sum({value}), 0)"


def round_float_noise(value: str) -> str:
    """Round off floating-point error so the amount can be compared with a threshold it may equal exactly."""
    return f"cast({value} AS decimal(38,10))"
