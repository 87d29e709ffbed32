"""Feature hashing for text models, which avoids building or broadcasting a vocabulary."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    format_string,
    get,
    lit,
    sort_array,
    stddev,
    struct,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from starsift.functions.columns import ColumnOrName
from starsift.operators.sampling import (
    ROWS_PER_PARTITION,
    repartition_deterministically,
)
from starsift.scratch import drop_materialized, materialize

HASH_BUCKETS = 1 << 17
WEIGHT_DECIMALS = 4

# Convergence threshold for the relative improvement in the objective. Reaching the iteration limit is an error.
TOLERANCE = 1e-7
MAX_ITERATIONS = 5_000

# Value of a penalty row's only feature, large enough to make the row's label and the intercept negligible.
PENALTY_FEATURE = 1e6

LinearModel = LinearRegressionModel | LogisticRegressionModel


def term_buckets(terms: ColumnOrName, field: str, width: int = HASH_BUCKETS) -> Column:
    """Hash each term into one of ``width`` buckets (a power of two). Hashes are namespaced by ``field``."""
    return coalesce(
        transform(terms, lambda term: _bucket(lit(field), term, width=width)), array()
    )


def pair_buckets(buckets: ColumnOrName) -> Column:
    """Return a hash bucket for each bigram, computed from the buckets of its two terms."""
    next_buckets = F.slice(buckets, 2, array_size(buckets))
    return transform(
        next_buckets, lambda bucket, index: _bucket(get(buckets, index), bucket)
    )


def store_examples(
    df: DataFrame, label: str, width: int = HASH_BUCKETS, value: float = 1.0
) -> DataFrame:
    """Materialize ``df`` with ``buckets`` converted to ``features``, a sparse vector with ``value`` at each bucket.

    The vectors are written in MLlib's storage layout and read back as vectors. That keeps hashing in column
    expressions, which is several times faster than passing every term through ``HashingTF``.
    """
    sparse_vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(width).alias("size"),
        col("buckets").alias("indices"),
        array_repeat(lit(value), array_size("buckets")).alias("values"),
    )
    passthrough_schema = df.drop("buckets").schema
    with_sorted_buckets = df.withColumn(
        "buckets", sort_array(array_distinct("buckets"))
    )
    vectorized = with_sorted_buckets.select(
        *passthrough_schema.names, sparse_vector.alias("features")
    )
    return materialize(
        vectorized,
        label,
        StructType([*passthrough_schema, StructField("features", VectorUDT())]),
    )


def fit_to_convergence(
    estimator: LinearRegression | LogisticRegression, training: DataFrame, key: str
) -> LinearModel:
    """Fit on materialized examples, repartitioned by their unique ``key`` so that input partitioning has no effect."""
    # A tree aggregation depth of 3 avoids merging too many gradients on a single node.
    estimator = (
        estimator.setTol(TOLERANCE).setMaxIter(MAX_ITERATIONS).setAggregationDepth(3)
    )
    model = estimator.fit(
        repartition_deterministically(training, [key], training.count())
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The regression did not converge in {MAX_ITERATIONS} iterations; use a larger penalty."
        )
    return model


def fit_ridge(training: DataFrame, key: str, penalty: float) -> LinearRegressionModel:
    """Fit ridge regression with a uniform penalty on materialized examples with a string ``key`` and varying labels.

    MLlib solves for standardised weights, where a rare term's penalty grows with the number of examples. So does the
    iteration count, and each iteration shuffles one gradient per partition. For data that spans several partitions,
    the same penalty is therefore applied as one extra row per bucket, which MLlib standardises with the examples.
    """
    num_rows, label_mean, label_stddev = training.agg(
        count("*"), avg("label"), stddev("label")
    ).first()
    if num_rows < ROWS_PER_PARTITION:
        return fit_to_convergence(
            LinearRegression(regParam=penalty, standardization=False), training, key
        )
    # Match MLlib's scaling: it averages the errors and divides its penalty by the standard deviation of the labels.
    penalty_rows = training.sparkSession.range(HASH_BUCKETS).select(
        format_string("penalty %d", "id").alias(key),
        lit(label_mean).alias("label"),
        lit(num_rows * penalty / label_stddev / PENALTY_FEATURE**2).alias("weight"),
        array(col("id").cast("int")).alias("buckets"),
    )
    penalty_examples = store_examples(penalty_rows, "penalties", value=PENALTY_FEATURE)
    augmented = training.select(
        key, "label", lit(1.0).alias("weight"), "features"
    ).unionByName(penalty_examples)
    model = fit_to_convergence(LinearRegression(weightCol="weight"), augmented, key)
    drop_materialized(penalty_examples)
    return model


def linear_score(examples: DataFrame, model: LinearModel) -> Column:
    """Return the model's intercept plus the sum of each example's bucket weights.

    Weights are rounded to make reruns reproducible, because their last digits depend on task completion order.
    """
    weights = examples.sparkSession.sparkContext.broadcast(
        model.coefficients.toArray().round(WEIGHT_DECIMALS)
    )

    @arrow_udf("double")
    def sum_weights(buckets: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(buckets)), buckets.value_lengths().to_numpy()
        )
        totals = np.bincount(
            row_indices, weights.value[buckets.flatten().to_numpy()], len(buckets)
        )
        return pa.array(totals, pa.float64())

    return sum_weights(unwrap_udt(examples["features"])["indices"]) + round(
        model.intercept, WEIGHT_DECIMALS
    )


def _bucket(*cols: Column, width: int = HASH_BUCKETS) -> Column:
    return F.hash(*cols).bitwiseAND(width - 1)
