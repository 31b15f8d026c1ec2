"""Feature drift between a model's training data and new data.

The score is the population stability index (PSI) over the deciles of the training data. As a rule
of thumb, a feature scoring below 0.1 is stable and one above 0.25 has drifted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    size,
    when,
    zeroifnull,
)

from roadflow.functions.numbers import TOLERANCE, sum_columns
from roadflow.operators.features import aligned_features
from roadflow.operators.ordered import OrderedRows
from roadflow.operators.statistics import value_at_rank
from roadflow.sources.scratch import materialize
from roadflow.sources.tables import create_literal_df

_DATASETS = ("train", "request")


def feature_drift(
    train_df: DataFrame, request_df: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Return one row per feature with each dataset's row and bin counts, and the ``drift_score``.

    Bin edges are exact quantiles of the training values, and a value's bin is the number of edges
    it exceeds. Bin counts are smoothed by adding 0.5 to handle empty bins. The score is null if
    either dataset is empty. A feature missing from a dataset is treated as all zeros.

    Each dataset is scanned once to compute its value counts. The counts stay distributed; only the
    bin edges, a few per feature, are broadcast.
    """
    counts = materialize(_value_counts(train_df, request_df, features), "value-counts")
    exceeded_edges = F.filter("edges", lambda edge: col("value") - edge > TOLERANCE)

    def count_by_bin(dataset: str) -> Column:
        sums = [F.sum(when(col("bin") == i, col(dataset))) for i in range(bins)]
        return array([zeroifnull(total) for total in sums]).alias(f"{dataset}_bins")

    names_df = create_literal_df(
        train_df.sparkSession, [(name,) for name in features], "feature_name string"
    )
    binned = (
        counts.join(
            broadcast(_compute_bin_edges(counts, len(features), bins)), "feature_name"
        )
        .withColumn("bin", size(exceeded_edges))
        .unionByName(names_df, allowMissingColumns=True)
        .groupBy("feature_name")
        .agg(
            *[
                zeroifnull(F.sum(dataset)).alias(f"{dataset}_rows")
                for dataset in _DATASETS
            ],
            *map(count_by_bin, _DATASETS),
        )
    )
    return binned.withColumn("drift_score", _population_stability_index(bins))


def _value_counts(
    train_df: DataFrame, request_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    train_features, request_features = (
        df.select(lit(dataset).alias("side"), *aligned_features(df, features))
        for dataset, df in zip(_DATASETS, (train_df, request_df), strict=True)
    )
    return (
        train_features.union(request_features)
        .unpivot("side", list(features), "feature_name", "value")
        .groupBy("feature_name", "value")
        .agg(
            *[count_if(col("side") == dataset).alias(dataset) for dataset in _DATASETS]
        )
    )


def _compute_bin_edges(counts: DataFrame, feature_count: int, bins: int) -> DataFrame:
    """Compute each feature's bin ``edges``, which are all null if there are no training rows."""
    histogram = counts.select("feature_name", "value", col("train").alias("frequency"))
    row_count, total_frequency = histogram.agg(
        count("*"), zeroifnull(F.sum("frequency"))
    ).first()
    edge_ranks = [
        (i * total_frequency // feature_count - 1) // bins for i in range(1, bins)
    ]
    ordered = OrderedRows.of(
        histogram, ["value"], key="feature_name", row_count=row_count
    )
    ranked = ordered.sum_before("below", col("frequency")).rows
    edges = array([value_at_rank(lit(rank)) for rank in edge_ranks])
    return ranked.groupBy("feature_name").agg(edges.alias("edges"))


def _population_stability_index(bins: int) -> Column:
    def smoothed_share(dataset: str, bin_index: int) -> Column:
        return (col(f"{dataset}_bins")[bin_index] + 0.5) / (
            col(f"{dataset}_rows") + bins / 2
        )

    shares = [
        (smoothed_share("train", i), smoothed_share("request", i)) for i in range(bins)
    ]
    psi = sum_columns(
        [(actual - expected) * log(actual / expected) for expected, actual in shares]
    )
    return when(least("train_rows", "request_rows") > 0, psi)
