"""Path identity: SHA-256 of the compact JSON array of the eleven values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitflow.functions.money import amount_text
from remitflow.schemas import PATH_VALUE_COLUMNS


def path_id(prefix: str = "", amount_column: str = "amount") -> Column:
    """Lower-case SHA-256 hex of ``["v1",...,"v11"]``.

    The values are taken from the columns named in ``PATH_VALUE_COLUMNS``
    (optionally with a prefix); the amount, read from ``amount_column``,
    enters as six-decimal text.
    ``to_json`` escapes quotes, backslashes and control characters and
    leaves non-ASCII text as it is, so equal paths always hash equally.
    """
    values = [
        amount_text(F.col(prefix + amount_column)) if c == "amount" else F.col(prefix + c)
        for c in PATH_VALUE_COLUMNS
    ]
    return F.sha2(F.to_json(F.array(*values)), 256)
