"""Exact monetary arithmetic, for the few decisions that depend on two amounts being equal.

A quantity times a price has a scale of 20 and a precision of up to 40. Spark's maximum decimal precision is 38, so it
would round the product. An amount is therefore stored as a coarse and a fine term, which can be summed separately at
any size.
"""


def _fractional_part(value: str, scale: int) -> str:
    return f"cast({value} - floor({value}) AS decimal({scale},{scale}))"


def product_terms(quantity: str, price: str) -> tuple[str, str]:
    """Split quantity times price into a coarse term (whole units) and a fine term (fractional units)."""
    return (
        f"(floor({quantity}) * {price})",
        f"({_fractional_part(quantity, 10)} * {price})",
    )


def amount(coarse: str, fine: str) -> str:
    """Add the two terms into a `struct<whole, fraction>`, which sorts in numeric order."""
    coarse = f"cast({coarse} AS decimal(35,10))"
    fine = f"cast({fine} AS decimal(35,20))"
    remainder = f"({_fractional_part(coarse, 10)} + {fine})"
    return f"struct(floor({coarse}) + floor({remainder}) AS whole, {_fractional_part(remainder, 20)} AS fraction)"


def to_double(exact_amount: str) -> str:
    """Convert an `amount` struct to a double."""
    return f"(double({exact_amount}.whole) + double({exact_amount}.fraction))"


def _to_unscaled(quantity: str) -> str:
    return f"cast({quantity} * 1E10BD AS decimal(22,0))"


def weighted_digits(coarse: str, fine: str, weight: str) -> tuple[str, str, str]:
    """Multiply an amount's first 15, next 15 and last 10 digits by a quantity, giving three summable integers."""
    upper = f"cast(({coarse} + floor({fine}, 10)) * 1E10BD AS decimal(31,0))"
    digit_groups = (
        f"floor({upper}, -15) div 1E15BD",
        f"pmod({upper}, 1E15BD)",
        f"pmod({fine}, 1E-10BD) * 1E20BD",
    )
    return tuple(
        f"cast({digits} AS decimal(16,0)) * {_to_unscaled(weight)}"
        for digits in digit_groups
    )


def long_division(
    output_col: str, high: str, middle: str, low: str, divisor: str
) -> dict[str, str]:
    """Build column expressions that divide sums of `weighted_digits` by a quantity no less than their total weight.

    The last, `output_col`, holds the quotient as a struct: `upper` (digits up to ten decimal places), `lower` (the next
    ten) and `beyond` (the remaining fraction). Equal quotients compare equal regardless of how they were summed, and
    quotients that differ within 36 decimal places do not.
    """
    return {
        "_size": _to_unscaled(divisor),
        "_middle": f"pmod({high}, _size) * 1E15BD + {middle}",
        "_low": f"_middle % _size * 1E10BD + {low}",
        output_col: f"""struct(
            ({high} - pmod({high}, _size)) div _size * 1E15BD + _middle div _size + _low div _size div 1E10BD AS upper,
            _low div _size % 1E10BD AS lower,
            cast(_low % _size AS decimal(22,0)) / _size AS beyond)""",
    }
