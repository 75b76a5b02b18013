"""Amount rounding.

Graph statements write amounts with six decimals, rounding the shortest
decimal text of the double half-up (0.0078125 gives 0.007813). A cast to
DECIMAL(38,6) does exactly that and yields NULL for NaN, infinities and
magnitudes of 1e32 or more, which cannot be rounded into a path.
"""

from pyspark.sql import Column


def _decimal6(amount: Column) -> Column:
    return amount.try_cast("decimal(38,6)")


def amount6(amount: Column) -> Column:
    """The amount rounded half-up to six decimals, as DOUBLE; NULL if it cannot be rounded."""
    return _decimal6(amount).cast("double")


def amount_text(amount: Column) -> Column:
    """The amount as text with exactly six decimals (10.5 gives 10.500000)."""
    return _decimal6(amount).cast("string")


def finite_amount(amount: Column) -> Column:
    """True when the amount is finite with magnitude below 1e32."""
    return _decimal6(amount).isNotNull()
