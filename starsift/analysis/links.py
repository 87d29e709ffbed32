"""Analysis of the product graph built from the catalog's ``related`` lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_element_at,
)

from starsift.operators.aggregates import sum_or_zero
from starsift.operators.components import connected_components
from starsift.operators.joins import lookup_join
from starsift.operators.pagerank import pagerank
from starsift.scratch import materialize


def build_product_graph(
    products: DataFrame, relation: str
) -> tuple[DataFrame, DataFrame]:
    """Return all products as ``node`` and distinct ``(source, target)`` edges without self-loops or unknown targets."""
    targets = array_distinct(try_element_at("related", lit(relation)))
    adjacency = materialize(
        products.select(col("asin").alias("source"), targets.alias("targets")),
        "related",
    )
    candidate_edges = adjacency.select(
        "source", explode("targets").alias("target")
    ).filter(col("source") != col("target"))
    edges = lookup_join(
        candidate_edges,
        adjacency.select(col("source").alias("target")),
        "target",
        ["source"],
        "left_semi",
    )
    return adjacency.select(col("source").alias("node")), edges.select(
        "source", "target"
    )


def compute_centrality(
    products: DataFrame, relation: str = "also_bought", damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as a popularity measure independent of sales rank, returning ``(asin, in_links, score)``."""
    nodes, edges = build_product_graph(products, relation)
    # All edges of a source come from a single catalog row, which bounds the window partition size.
    weighted_edges = materialize(
        edges.withColumn("share", 1 / count("*").over(Window.partitionBy("source"))),
        "links",
    )
    return pagerank(nodes, weighted_edges, damping).withColumnRenamed("node", "asin")


def find_product_families(
    products: DataFrame, totals: DataFrame, relation: str = "bought_together"
) -> DataFrame:
    """Assign each product to a family (its connected component), with the family's size and review count.

    A family is identified by its smallest ``asin``. ``totals`` holds ``reviews_count_product`` per ``asin``.
    """
    nodes, edges = build_product_graph(products, relation)
    node_components = nodes.join(connected_components(edges), "node", "left")
    members = node_components.select(
        col("node").alias("asin"), coalesce("component", "node").alias("component")
    )
    summary = (
        members.join(totals, "asin", "left")
        .groupBy("component")
        .agg(
            F.min("asin").alias("family"),
            count("*").alias("family_size"),
            sum_or_zero("reviews_count_product").alias("family_reviews"),
        )
    )
    summary = materialize(summary, "families")
    sizes = summary.select("component", "family_size")
    return lookup_join(members, summary, "component", ["asin"], counts=sizes).drop(
        "component"
    )
