"""The transfer-path graph.

A path is the eleven values customer, account, card, rounded amount,
account, card, customer of a matched transfer. The stored graph is the set
of distinct paths keyed by ``path_id``; nodes and edges are derived from it
in two layouts:

* ``path`` layout: every path owns four nodes and three edges, as a
  whole-path graph merge creates them;
* ``entity`` layout: nodes with equal label and properties are shared, so
  the graph connects.

Edge amounts are rounded path amounts, not transfer totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.money import amount6, amount_text, finite_amount
from remitflow.functions.paths import path_id
from remitflow.functions.text import cypher_quote
from remitflow.schemas import PATH_COLUMNS, PATH_VALUE_COLUMNS


def transfer_paths(enriched: DataFrame) -> DataFrame:
    """One row per distinct path of enriched transfers, with its ``path_id``.

    The distinct runs as a partial + final hash aggregate, so recurring
    paths (payroll, standing orders) collapse before the shuffle; the hash
    is computed once per distinct path.
    """
    values = enriched.select(*[
        F.col("amount6").alias("amount") if c == "amount" else F.col(c) for c in PATH_VALUE_COLUMNS
    ]).distinct()
    return values.select(path_id().alias("path_id"), *PATH_VALUE_COLUMNS)


def account_transfers(transactions: DataFrame) -> DataFrame:
    """Account-only graph: distinct (src, dst, six-decimal amount); no lookups needed."""
    return (transactions
            .filter(F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull()
                    & finite_amount(F.col("amount")))
            .select(F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst"),
                    amount6(F.col("amount")).alias("amount"))
            .distinct())


_ROLES = {
    "orig_customer": ("Customer", "orig_customer_id", "orig_name", None, None, None),
    "orig_account": ("Account", None, None, "orig_account", "orig_card", "orig_expiration"),
    "dest_account": ("Account", None, None, "dest_account", "dest_card", "dest_expiration"),
    "dest_customer": ("Customer", "dest_customer_id", "dest_name", None, None, None),
}
_NODE_PROPS = ["custId", "name", "accountNumber", "cardNumber", "expiration"]


def _node_struct(role: str) -> F.Column:
    label, *props = _ROLES[role]
    fields = [F.lit(role).alias("role"), F.lit(label).alias("label")]
    for prop, col in zip(_NODE_PROPS, props):
        fields.append((F.col(col) if col else F.lit(None).cast("string")).alias(prop))
    return F.struct(*fields)


def graph_nodes_path(paths: DataFrame) -> DataFrame:
    """Four nodes per path (one per role), never shared between paths."""
    nodes = F.array(*[_node_struct(r) for r in _ROLES])
    return paths.select("path_id", F.inline(nodes))


def graph_edges_path(paths: DataFrame) -> DataFrame:
    """Three edges per path: two OWNS and one TRANSFER_TO carrying the amount."""
    none = F.lit(None).cast("double")
    edges = F.array(
        F.struct(F.lit("orig_customer").alias("src_role"), F.lit("orig_account").alias("dst_role"),
                 F.lit("OWNS").alias("relationship"), none.alias("amount")),
        F.struct(F.lit("orig_account").alias("src_role"), F.lit("dest_account").alias("dst_role"),
                 F.lit("TRANSFER_TO").alias("relationship"), F.col("amount").alias("amount")),
        F.struct(F.lit("dest_customer").alias("src_role"), F.lit("dest_account").alias("dst_role"),
                 F.lit("OWNS").alias("relationship"), none.alias("amount")),
    )
    return paths.select("path_id", F.inline(edges))


def graph_nodes_entity(paths: DataFrame) -> DataFrame:
    """Shared nodes: one per distinct label and property set at either path end."""
    nodes = F.array(*[_node_struct(r).dropFields("role") for r in _ROLES])
    return paths.select(F.inline(nodes)).distinct()


def graph_edges_entity(paths: DataFrame) -> DataFrame:
    """Distinct OWNS and TRANSFER_TO edges between shared nodes."""
    s = F.lit(None).cast("string")
    d = F.lit(None).cast("double")

    def owns(end: str) -> F.Column:
        return F.struct(
            F.lit("OWNS").alias("relationship"),
            F.col(f"{end}_customer_id").alias("src_cust_id"), F.col(f"{end}_name").alias("src_name"),
            s.alias("src_account"), s.alias("src_card"), s.alias("src_expiration"),
            F.col(f"{end}_account").alias("dst_account"), F.col(f"{end}_card").alias("dst_card"),
            F.col(f"{end}_expiration").alias("dst_expiration"), d.alias("amount"))

    transfer = F.struct(
        F.lit("TRANSFER_TO").alias("relationship"), s.alias("src_cust_id"), s.alias("src_name"),
        F.col("orig_account").alias("src_account"), F.col("orig_card").alias("src_card"),
        F.col("orig_expiration").alias("src_expiration"), F.col("dest_account").alias("dst_account"),
        F.col("dest_card").alias("dst_card"), F.col("dest_expiration").alias("dst_expiration"),
        F.col("amount").alias("amount"))
    return paths.select(F.inline(F.array(owns("orig"), transfer, owns("dest")))).distinct()


# Whole-path merge statement; the spacing is part of the format.
PATH_STATEMENT_FORMAT = (
    "MERGE (custA:Customer {custId:'%s',name:'%s'})-[:OWNS]->"
    "(acctA:Account {accountNumber:'%s', cardNumber:'%s' , expiration:'%s'})"
    "-[r:TRANSFER_TO {amount:%s}]->"
    "(acctB:Account {accountNumber:'%s', cardNumber:'%s' , expiration:'%s'})"
    "<-[:OWNS]-(custB:Customer {custId:'%s',name:'%s'})"
)
# Account-only merge statement.
ACCOUNT_STATEMENT_FORMAT = (
    "MERGE (accountFrom:Account {accountNum:'%s'})-[r:TRANSFER_TO {amount:%s}]->"
    "(accountTo:Account {accountNum:'%s'})"
)


def path_statements(paths: DataFrame) -> DataFrame:
    """``(path_id, statement)``: one whole-path merge per path, values escaped."""
    args = [amount_text(F.col("amount")) if c == "amount" else cypher_quote(F.col(c))
            for c in PATH_VALUE_COLUMNS]
    return paths.select("path_id", F.format_string(PATH_STATEMENT_FORMAT, *args).alias("statement"))


def account_statements(transfers: DataFrame) -> DataFrame:
    """``(src, dst, amount, statement)`` for the account-only graph."""
    stmt = F.format_string(ACCOUNT_STATEMENT_FORMAT, cypher_quote(F.col("src")),
                           amount_text(F.col("amount")), cypher_quote(F.col("dst")))
    return transfers.select("src", "dst", "amount", stmt.alias("statement"))


def new_paths(paths: DataFrame, stored: DataFrame) -> DataFrame:
    """Paths whose ``path_id`` the stored graph does not hold yet.

    Only the ``path_id`` column of the store is read. The anti join shuffles
    both sides by ``path_id`` unless AQE finds one side small.
    """
    return paths.join(stored.select("path_id"), "path_id", "left_anti").select(*PATH_COLUMNS)


def merged_paths(paths: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored graph after a merge: every stored row plus the new paths."""
    return stored.select(*PATH_COLUMNS).unionByName(new_paths(paths, stored))

