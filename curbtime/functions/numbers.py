"""Rounding, means and ratios that are deterministic across engines and row orders."""

from __future__ import annotations

# Doubles are interpreted as decimals with 15 significant digits.
_FIFTEEN_DIGIT_FORMAT = "0.00000000000000E0"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def from_hundredths(hundredths: str, decimal_type: str) -> str:
    """Convert a row's integer hundredths to a decimal with scale 2, or null on overflow.

    Casting an interval to a decimal uses 64-bit arithmetic, whereas multiplying by 0.01 would
    allocate arbitrary-precision numbers for every row.
    """
    return f"try_cast(({hundredths}) * INTERVAL '0.01' SECOND AS {decimal_type})"


def two_places(value: str, decimal_type: str) -> str:
    """Round a double half away from zero to a decimal with scale 2, or null on overflow.

    The double 1.005 is stored just below the midpoint but prints as 1.005, so it rounds to 1.01.
    Values near a midpoint need string formatting; the fast path rounds in floating point.
    """
    hundredths = f"rint({value} * 100)"
    use_fast_path = (
        f"abs({value} * 100 - {hundredths}) < 0.499D AND abs({value}) < 1e9D"
    )
    formatted = (
        f"try_cast(format_number({value}, '{_FIFTEEN_DIGIT_FORMAT}') AS {decimal_type})"
    )
    return (
        f"IF({use_fast_path}, {from_hundredths(hundredths, decimal_type)}, {formatted})"
    )


def exact_ratio(numerator: str, denominator: str) -> str:
    """Divide two counts to 24 decimal places, enough to rank ratios of up to 10^12 rows exactly."""
    return (
        f"(CAST({numerator} AS decimal(14,0)) / CAST({denominator} AS decimal(23,0)))"
    )


def exact_mean(total: str, count: str) -> str:
    """Compute the mean of scale-2 values to 22 decimal places, or null if there are none.

    Spark's built-in `avg` keeps six places, which would round 1.00499975 to 1.005 and then 1.01.
    """
    quotient = (
        f"try_divide(CAST({total} AS decimal(18,2)), CAST({count} AS decimal(19,0)))"
    )
    return f"CAST({quotient} AS decimal(26,22))"


def round_mean(value: str, decimal_type: str = "decimal(8,2)") -> str:
    """Round an `exact_mean` result, or a mean or difference of such results, to two decimal places.

    Rounding off two guard digits first restores exact ties that repeating decimals narrowly miss.
    """
    return f"CAST(round(round({value}, 20), 2) AS {decimal_type})"
