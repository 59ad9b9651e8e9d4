"""Graph jobs over creator activity: links between accounts, and between the domains they contribute to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from pagetide.operators.communities import find_communities
from pagetide.operators.components import connected_components
from pagetide.operators.cooccurrence import (
    to_symmetric_edges,
    count_cooccurrences,
    count_group_sets,
    collect_groups_by_member,
)
from pagetide.operators.ordered import running_last, with_running_aggregates
from pagetide.operators.pagerank import pagerank
from pagetide.session import truncate_lineage
from pagetide.sources.inputs import read_events
from pagetide.transforms.events import is_human, is_registered


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the user ids that are connected through shared names, to review counts split over several ids."""
    return link_accounts(read_events(spark, data_dir))


def link_accounts(events: DataFrame) -> DataFrame:
    """Assign each account to a connected component, identified by its smallest id.

    Ids that share a name are linked to that name's smallest id rather than pairwise.
    """
    user_names = truncate_lineage(
        events.filter(is_registered())
        .groupBy("user_id", "user_name")
        .agg(count("*").alias("pages"))
    )
    non_empty_names = user_names.filter(col("user_name") != "")
    name_stats = non_empty_names.groupBy("user_name").agg(
        F.min("user_id").alias("dst"), count("*").alias("ids")
    )
    edges = user_names.join(name_stats.filter(col("ids") > 1), "user_name").select(
        col("user_id").alias("src"), "dst"
    )
    labels = connected_components(edges).withColumnRenamed("node", "user_id")
    users = user_names.groupBy("user_id").agg(F.sum("pages").alias("pages"))
    linked_users = users.join(labels, "user_id")
    groups = linked_users.groupBy("label").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("pages").alias("group_pages"),
    )
    return users.join(labels.join(groups, "label"), "user_id", "left").select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("group_pages", "pages").alias("group_pages"),
    )


def domain_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered creators shared by each pair of domains."""
    return compute_creator_overlap(read_events(spark, data_dir))


def compute_creator_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared creator count and Jaccard similarity for domain pairs with at least one creator in common."""
    cooccurrences = _count_shared_creators(events.filter(is_registered()))
    domain_sizes = cooccurrences.filter(col("a") == col("b")).select("a", "shared")
    pairs = cooccurrences.filter(col("a") != col("b")).toDF(
        "domain_a", "domain_b", "shared_users"
    )
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return (
        pairs.join(domain_sizes.toDF("domain_a", "users_a"), "domain_a")
        .join(domain_sizes.toDF("domain_b", "users_b"), "domain_b")
        .select(
            *pairs.columns,
            "users_a",
            "users_b",
            (col("shared_users") / union_size).alias("jaccard"),
        )
    )


def domain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains into communities based on shared human creators."""
    return cluster_domains(read_events(spark, data_dir))


def cluster_domains(events: DataFrame) -> DataFrame:
    """Return each domain's ``strength`` (shared creators, summed over other domains) and ``community``."""
    cooccurrences = _count_shared_creators(events.filter(is_human()))
    weight = when(col("a") != col("b"), col("shared")).otherwise(0)
    endpoints = cooccurrences.select(
        explode(array("a", "b")).alias("domain"), weight.alias("weight")
    )
    strengths = endpoints.groupBy("domain").agg(F.sum("weight").alias("strength"))
    communities = find_communities(to_symmetric_edges(cooccurrences)).withColumnRenamed(
        "node", "domain"
    )
    return strengths.join(communities, "domain", "left").withColumn(
        "community", coalesce("community", "domain")
    )


def domain_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by how creators move between them across consecutive page creations."""
    return rank_domains_by_flow(read_events(spark, data_dir))


def rank_domains_by_flow(events: DataFrame) -> DataFrame:
    """Compute each domain's inbound and outbound transition counts and its PageRank on the transition graph."""
    user_events = events.filter(is_registered()).select(
        "user_id", "event_time", "seq", "domain"
    )
    with_previous = with_running_aggregates(
        user_events, ["user_id"], ["event_time", "seq"], previous=running_last("domain")
    )
    transitions = truncate_lineage(
        with_previous.groupBy(
            col("previous").alias("src"), col("domain").alias("dst")
        ).count()
    )
    edges = transitions.filter(col("src") != col("dst")).withColumnRenamed(
        "count", "weight"
    )
    domains = transitions.select(col("dst").alias("node")).distinct()
    in_weights = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    out_weights = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    ranked = (
        pagerank(domains, edges)
        .join(in_weights, "node", "left")
        .join(out_weights, "node", "left")
    )
    return ranked.fillna(0).select(
        col("node").alias("domain"), "moves_in", "moves_out", "score"
    )


def _count_shared_creators(events: DataFrame) -> DataFrame:
    return truncate_lineage(
        count_cooccurrences(
            count_group_sets(collect_groups_by_member(events, "user_id", "domain"))
        )
    )
