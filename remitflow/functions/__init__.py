"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from remitflow.functions.money import amount6, amount_text, finite_amount
from remitflow.functions.paths import path_id
from remitflow.functions.text import cypher_quote, extract_cells
from remitflow.functions.time import epoch_bucket_start, utc_date

__all__ = [
    "amount6", "amount_text", "finite_amount", "path_id", "cypher_quote",
    "extract_cells", "epoch_bucket_start", "utc_date",
]
