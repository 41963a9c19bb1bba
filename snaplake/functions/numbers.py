"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional surrounding blanks, sign and exponent.
# Anything else (``Not Available``, ``inf``, ``NaN``, ``0x1p3``, ``10F``,
# ``1,234``) is not a number.
NUMBER_PATTERN = r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number (NULL stays NULL)."""
    return _col(c).rlike(NUMBER_PATTERN)


def coerce_numeric(c: Column | str) -> Column:
    """Parse text as a double; anything that is not a plain number becomes NULL.

    ``try_cast`` alone accepts ``NaN``, ``Infinity``, ``1d`` and hex floats,
    so the pattern guards it.
    """
    col = _col(c)
    return F.when(is_number(col), F.trim(col).try_cast("double"))


# Exact type for sums and ratios of parsed values.
EXACT = "decimal(28,9)"


def exact(c: Column | str) -> Column:
    """The value as an exact decimal; NULL if it has too many digits for one."""
    return _col(c).try_cast(EXACT)


def _fits(c: Column) -> Column:
    """Whether the decimal holds the whole value (true for NULL)."""
    return exact(c).cast("double").eqNullSafe(c.cast("double"))


def mean_half_even(c: Column | str, places: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded to ``places`` decimals with exact ties to even.

    A double sum is only approximately a tie, and which side it lands on depends
    on the order the partitions were added in; so the mean is taken of exact
    decimals.  A group with a value that no such decimal holds (1e19 or more, or
    over nine decimals) is averaged in doubles.
    """
    value = _col(c)
    whole = F.bround(F.avg(exact(value)), places).cast("double")
    return F.when(F.min(_fits(value)), whole).otherwise(F.bround(F.avg(value.cast("double")), places))


def ratio_half_even(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded like :func:`mean_half_even`; NULL for a NULL or zero denominator."""
    num, den = _col(numerator), _col(denominator)
    whole = F.bround(exact(num) / exact(den), places).cast("double")
    rough = F.bround(num.cast("double") / den.cast("double"), places)
    return F.when((den != 0) & _fits(num) & _fits(den), whole).when(den != 0, rough)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero (scale, round, unscale)."""
    scale = float(10**places)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)
