"""Jobs that analyse the product link graph."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analysis import links
from starsift.plans.inputs import Inputs
from starsift.sources.database import Source


def also_bought_pagerank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the also-bought graph."""
    return links.compute_centrality(
        Inputs(spark, source).products(), "also_bought", damping
    )


def bought_together_families(spark: SparkSession, source: Source) -> DataFrame:
    """Find product families (connected components) in the bought-together graph, with their review counts."""
    inputs = Inputs(spark, source)
    return links.find_product_families(
        inputs.products(), inputs.product_totals(), "bought_together"
    )
