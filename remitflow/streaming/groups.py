"""Groups of customers connected by transfers, kept up to date day by day.

A group is named by its least customer id. The store under ``root`` holds two
tables: ``members`` names for each customer the group it belonged to when it
was first seen and never changes, and ``groups`` names the present group of
each of those. A day's transfers only ever join groups, so a day costs one look
at its own transfers and one new version of ``groups``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.operators.graph_algorithms import checkpointed, connected_components
from remitflow.sinks import tables

MEMBER_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("first_group", T.StringType())])
MERGER_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("old_group", T.StringType()),
    T.StructField("customers", T.LongType()),
    T.StructField("new_group", T.StringType()),
])
EPOCH = date(1970, 1, 1)


def start_groups(spark: SparkSession, root: str, customers: DataFrame, edges: DataFrame) -> None:
    """Create the store from the known ``customers (customer_id)`` and the ``edges (src, dst)`` between them."""
    members = connected_components(edges, vertices=customers.select("customer_id")).select(
        F.col("vertex").alias("customer_id"), F.col("component").alias("first_group"))
    tables.write_batch(members, f"{root}/members", tables.BASE_BATCH)
    stored = tables.read_batches(spark, f"{root}/members", MEMBER_SCHEMA)
    sizes = stored.groupBy("first_group").agg(F.count(F.lit(1)).alias("customers"))
    tables.replace_atomically(sizes.select("first_group", F.col("first_group").alias("group_id"), "customers",
                                           F.lit(EPOCH).alias("day")), f"{root}/groups")


def last_day(spark: SparkSession, root: str) -> date:
    """The last day that the store holds; 1970-01-01 if only its start."""
    return tables.read_current(spark, f"{root}/groups").agg(F.max("day")).first()[0] or EPOCH


def joining_links(spark: SparkSession, root: str, links: DataFrame) -> DataFrame:
    """Those of ``links (day, src, dst)`` that may join groups or bring new customers, between the names of groups.

    Links within a present group join nothing, nor do later links between the same two groups. So few are
    left, however many transfers there are, and adding them day by day gives the same groups.
    """
    present = customer_groups(spark, root)
    named = links.dropna(subset=["src", "dst"])
    for end in ("src", "dst"):
        named = named.join(present.toDF(end, f"{end}_group"), end, "left")
    src, dst = F.coalesce("src_group", "src"), F.coalesce("dst_group", "dst")
    return checkpointed(named.filter((src != dst) | F.col("src_group").isNull())
                        .groupBy(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"))
                        .agg(F.min("day").alias("day")))


def add_day(spark: SparkSession, root: str, day: date, edges: DataFrame) -> None:
    """Join the groups that the transfers of ``day`` connect; ``edges (src, dst)`` are their customers.

    Days come in ascending order; one that the store holds is passed over.
    Customers not seen before are groups of their own until then. The new
    groups appear in one step at the end, so a stopped call can be repeated.
    """
    if day <= last_day(spark, root):
        return
    number = (day - EPOCH).days
    links = checkpointed(edges.select("src", "dst").dropna().distinct())
    seen = links.select(F.explode(F.array("src", "dst")).alias("customer_id")).distinct()
    members = tables.read_batches(spark, f"{root}/members", MEMBER_SCHEMA, before=number)
    unseen = checkpointed(seen.join(members, "customer_id", "left_anti").select(
        "customer_id", F.col("customer_id").alias("first_group")))
    tables.write_batch(unseen, f"{root}/members", number)

    groups = tables.read_current(spark, f"{root}/groups").drop("day")
    now = checkpointed(seen.join(members, "customer_id").join(groups, "first_group").select("customer_id", "group_id")
                       .unionByName(unseen.withColumnRenamed("first_group", "group_id")))
    ends = [now.select(F.col("customer_id").alias(end), F.col("group_id").alias(f"{end}_group")) for end in ("src", "dst")]
    between = checkpointed(links.join(ends[0], "src").join(ends[1], "dst").select(
        F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).filter("src != dst").distinct())
    # Most days connect few groups, and later ones often none.
    renamed = between if between.isEmpty() else checkpointed(connected_components(between).filter("vertex != component"))
    renamed = renamed.toDF("group_id", "new_group")

    everyone = groups.unionByName(unseen.select("first_group", F.col("first_group").alias("group_id"),
                                                F.lit(1).cast("long").alias("customers")))
    sizes = everyone.join(renamed, "group_id").groupBy("group_id", "new_group").agg(F.sum("customers").alias("customers"))
    tables.write_batch(sizes.select(F.lit(day).alias("day"), F.col("group_id").alias("old_group"), "customers", "new_group"),
                       f"{root}/mergers", number)
    joined = everyone.join(renamed, "group_id", "left").select(
        "first_group", F.coalesce("new_group", "group_id").alias("group_id"), "customers", F.lit(day).alias("day"))
    tables.replace_atomically(joined, f"{root}/groups")


def group_mergers(spark: SparkSession, root: str) -> DataFrame:
    """Every group that lost its name: the ``day``, its ``customers`` before, and the group that took it in."""
    return tables.read_batches(spark, f"{root}/mergers", MERGER_SCHEMA)


def customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """``(customer_id, group_id)`` at present."""
    members = tables.read_batches(spark, f"{root}/members", MEMBER_SCHEMA)
    return members.join(tables.read_current(spark, f"{root}/groups"), "first_group").select("customer_id", "group_id")
