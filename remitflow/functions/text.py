"""Text helpers: extract-line splitting and graph-statement quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_cells(line: Column, n: int) -> tuple[list[Column], Column]:
    """Split an extract line the way the extracts are written.

    Trailing commas are removed, then the line is split on every comma,
    with no quoting, trimming or normalisation. Returns the first ``n``
    cells (NULL when missing) and the number of cells.
    """
    cells = F.split(F.regexp_replace(line, ",+\\z", ""), ",", -1)
    return [F.get(cells, i) for i in range(n)], F.size(cells)


def cypher_quote(value: Column) -> Column:
    """Escape a text value for a single-quoted graph-statement literal:
    backslashes are doubled first, then each apostrophe gets a backslash."""
    return F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
