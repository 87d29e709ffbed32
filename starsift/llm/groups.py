"""Group near duplicates into connected components, each labelled with its minimum member id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from starsift.llm.documents import KEY_COLUMNS, NULL_ID_SENTINEL
from starsift.operators.components import connected_components
from starsift.operators.joins import lookup_join
from starsift.scratch import materialize


def label_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` to materialized ``(id, digest, node, ...)`` rows, given ``edges`` between nodes.

    Rows sharing a node are in the same component. ``component_id`` is the component's minimum id, and ``kept`` is true
    only for the member with the smallest key. Node and component sizes may be arbitrarily skewed.
    """
    labelled = lookup_join(
        members, connected_components(edges), "node", KEY_COLUMNS, "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node")), "members"
    )
    min_keys = labelled.groupBy("component").agg(
        F.min(struct(*KEY_COLUMNS)).alias("earliest")
    )
    return lookup_join(labelled, min_keys, "component", KEY_COLUMNS).select(
        *members.columns,
        nullif(col("earliest.id"), lit(NULL_ID_SENTINEL)).alias("component_id"),
        (col("earliest") == struct(*KEY_COLUMNS)).alias("kept"),
    )
