"""Column expressions for catalog rows: sales rank, revenue score and category tree nodes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    exp,
    flatten,
    forall,
    lit,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from starsift.functions.columns import ColumnOrName, as_column

# The main sales-rank category. Must match the source data exactly, including the HTML entity.
MAIN_CATEGORY = "Sports &amp; Outdoors"

PATH_SEPARATOR = " > "


def category_rank(
    ranks: ColumnOrName = "salesRank", category: str = MAIN_CATEGORY
) -> Column:
    """Return the sales rank for an exact match on ``category``, or null if there is none."""
    return try_element_at(ranks, lit(category))


def rank_decay(
    price: ColumnOrName, rank: ColumnOrName, mean_rank: ColumnOrName
) -> Column:
    """Compute a revenue score that equals the price at rank 1 and decays exponentially as the rank increases."""
    return as_column(price) * exp(try_divide(1.0 - as_column(rank), mean_rank))


def category_nodes(categories: ColumnOrName = "categories") -> Column:
    """Return the distinct ``(category_path, depth)`` nodes of a product's paths, truncating each at its first null."""

    def get_path_nodes(path: Column) -> Column:
        prefixes = transform(path, lambda _, index: F.slice(path, 1, index + 1))
        valid_prefixes = F.filter(
            prefixes, lambda prefix: forall(prefix, lambda name: name.isNotNull())
        )
        return transform(
            valid_prefixes,
            lambda prefix: struct(
                array_join(prefix, PATH_SEPARATOR).alias("category_path"),
                size(prefix).alias("depth"),
            ),
        )

    return array_distinct(flatten(transform(array_compact(categories), get_path_nodes)))
