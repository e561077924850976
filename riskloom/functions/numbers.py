"""Safe arithmetic expressions that return a finite double or null instead of NaN, infinity or an error."""

_MAX_DOUBLE = "1.7976931348623157E308D"


def finite_or_null(value: str) -> str:
    """Return the value, or null if it is NaN or infinite."""
    return f"if(abs(double({value})) <= {_MAX_DOUBLE}, {value}, NULL)"


def product(left: str, right: str) -> str:
    """Multiply as doubles to avoid integer overflow on large counts."""
    return finite_or_null(f"double({left}) * {right}")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles; return null if either operand is null or non-finite, or if the denominator is 0."""
    return finite_or_null(
        f"try_divide(double({numerator}), {finite_or_null(denominator)})"
    )
