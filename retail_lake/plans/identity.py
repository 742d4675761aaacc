"""Identity graph: visitors, customers and CRM contacts linked through logins and shared e-mails."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.columns import is_valid_email, normalised_email
from retail_lake.operators.graph import connected_components

NODE_TYPES = ("visitor", "customer", "contact")


def identity_graph(
    sessions: DataFrame, events: DataFrame, customers: DataFrame, contacts: DataFrame
) -> DataFrame:
    """One row per visitor, customer and contact with its cluster (smallest node_id) and size.

    Links: a session or event row carrying both a visitor and a customer; shop customers and CRM
    contacts sharing a valid, normalised e-mail. An e-mail group is linked as a star around its
    smallest member, so a very common address adds one edge per member, not one per pair.
    """
    typed = []
    for df in (sessions, events):
        typed.append(df.select(F.lit("visitor").alias("node_type"), F.col("visitor_id").alias("node_id")))
        typed.append(df.select(F.lit("customer").alias("node_type"), F.col("customer_id").alias("node_id")))
    typed.append(customers.select(F.lit("customer").alias("node_type"), F.col("customer_id").alias("node_id")))
    typed.append(contacts.select(F.lit("contact").alias("node_type"), F.col("contact_id").alias("node_id")))
    nodes = (
        reduce(DataFrame.unionByName, typed)
        .where(F.col("node_id").isNotNull())
        .distinct()
        .withColumn("nid", F.monotonically_increasing_id())
        .checkpoint()
    )

    def nid(df: DataFrame, node_type: str, column: str, alias: str) -> DataFrame:
        ids = nodes.where(F.col("node_type") == node_type).select(
            F.col("node_id").alias(column), F.col("nid").alias(alias)
        )
        return df.join(ids, column)

    logins = [
        df.select("visitor_id", "customer_id")
        .where(F.col("visitor_id").isNotNull() & F.col("customer_id").isNotNull())
        for df in (sessions, events)
    ]
    login_pairs = reduce(DataFrame.unionByName, logins).distinct()
    login_edges = nid(nid(login_pairs, "visitor", "visitor_id", "a"), "customer", "customer_id", "b").select("a", "b")

    def email_members(df: DataFrame, node_type: str, column: str) -> DataFrame:
        key = normalised_email(F.col("email"))
        keyed = df.select(column, key.alias("_email")).where(
            F.col(column).isNotNull() & F.col("_email").isNotNull() & is_valid_email(F.col("_email"))
        )
        return nid(keyed, node_type, column, "n").select("_email", "n")

    members = email_members(customers, "customer", "customer_id").unionByName(
        email_members(contacts, "contact", "contact_id")
    )
    hub = members.groupBy("_email").agg(F.min("n").alias("hub"))
    email_edges = members.join(hub, "_email").select(F.col("n").alias("a"), F.col("hub").alias("b"))

    components = connected_components(login_edges.unionByName(email_edges))
    labelled = nodes.join(components, nodes["nid"] == components["node"], "left").select(
        "node_type", "node_id", F.coalesce(F.col("component"), F.col("nid")).alias("component")
    )
    clusters = labelled.groupBy("component").agg(
        F.min("node_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return labelled.join(clusters, "component").select("node_type", "node_id", "cluster_id", "cluster_size")
