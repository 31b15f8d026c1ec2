"""The four congestion classifiers and the preparation of their training data.

A classifier is any ``pyspark.ml`` estimator that reads ``features`` and ``label`` and whose model
adds ``probability``, a vector with one entry per level.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    floor,
    struct,
    xxhash64,
)

from roadflow.functions.levels import LEVELS, PROBABILITY_COLUMNS
from roadflow.models.blocks import matrix_udf, task_count
from roadflow.models.boosting import OrdinalBoosting, boosted_chances, get_boosters
from roadflow.models.forest import CompactForest
from roadflow.models.linear import NewtonLogistic
from roadflow.models.sparse import SparseIndicators
from roadflow.models.tree_scoring import flat_trees, forest_chances
from roadflow.models.trees import FEATURE_ARRAY
from roadflow.operators.features import LABEL, aligned_features
from roadflow.session import run_concurrently
from roadflow.sources.scratch import enable_checkpoints

SEED = 42

# Columns that uniquely identify a row of the feature matrix.
_ROW_KEY = ("road_id", "seq")

Name = TypeVar("Name")

# Builds the classifiers, keyed by name, for a training set of the given size.
ClassifierFactory = Callable[[int], Mapping[str, Estimator]]


class _CoalescingEstimator(Estimator):
    """Coalesces the input partitions before fitting an estimator that makes many cheap passes."""

    def __init__(self, inner: Estimator, rows: int, min_task_rows: int) -> None:
        super().__init__()
        self.inner = inner
        self._sizing = (rows, min_task_rows)

    def _fit(self, dataset: DataFrame) -> Transformer:
        num_tasks = task_count(dataset.sparkSession, *self._sizing)
        # Coalesced partitions are skewed, so use several per core to balance the load.
        return self.inner.fit(dataset.coalesce(4 * num_tasks if num_tasks > 1 else 1))


def linear_classifier(train_rows: int, features_col: str = "features") -> Estimator:
    """Build an L2-regularised multinomial logistic regression for dense or sparse vectors."""
    # MLlib averages the loss, so 1/n gives the summed loss plus half the squared weights.
    regression = NewtonLogistic(
        featuresCol=features_col,
        family="multinomial",
        maxIter=500,
        regParam=1 / train_rows,
        standardization=False,
    )
    return _CoalescingEstimator(regression, train_rows, min_task_rows=100_000)


def _boosting_classifier(train_rows: int, **params: object) -> Estimator:
    booster = GBTClassifier(
        stepSize=0.05, maxBins=64, minInstancesPerNode=5, seed=SEED, **params
    )
    return _CoalescingEstimator(
        OrdinalBoosting(booster), train_rows, min_task_rows=16_000
    )


def standard_classifiers(train_rows: int) -> dict[str, Estimator]:
    """Build the classifiers with production settings. All treat ``road_id_enc`` as numeric."""
    scaler = StandardScaler(
        inputCol="features", outputCol="standardised", withMean=True
    )
    # Requiring three rows per child ensures that no node with fewer than five rows is split.
    forest = CompactForest(numTrees=200, maxDepth=12, minInstancesPerNode=3, seed=SEED)
    return {
        "logistic": Pipeline(
            stages=[scaler, linear_classifier(train_rows, "standardised")]
        ),
        "random_forest": forest,
        "boosted_trees": _boosting_classifier(train_rows, maxIter=200, maxDepth=5),
        "subsampled_boosting": _boosting_classifier(
            train_rows,
            maxIter=300,
            maxDepth=6,
            subsamplingRate=0.8,
            featureSubsetStrategy="0.8",
        ),
    }


def select_classifiers(
    make_classifiers: ClassifierFactory, train_rows: int, names: Sequence[str] = ()
) -> dict[str, Estimator]:
    """Return the named classifiers (default: all). Unknown names are ignored if any name matches."""
    available = make_classifiers(max(train_rows, 1))
    selected = {
        name: available[name] for name in available if not names or name in names
    }
    if not selected:
        raise ValueError(
            f"none of {list(names)} is a model; choose from {list(available)}"
        )
    return selected


def feature_vector(rows: DataFrame, names: Sequence[str]) -> Column:
    return array_to_vector(array(aligned_features(rows, names))).alias("features")


def level_label() -> Column:
    """Return the label with metadata for all three classes, in case the training data lacks one."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(LEVELS)}}
    return col(LABEL).cast("double").alias("label", metadata=metadata)


def with_row_keys(
    rows: DataFrame, row_count: int, key: Sequence[str] = _ROW_KEY
) -> DataFrame:
    """Add ``row_key``, a hash of the ``key`` columns, to training rows."""
    if row_count == 0:
        raise ValueError("there are no training rows: no road has enough readings")
    return rows.withColumn("row_key", xxhash64(*key))


def repartition_deterministically(
    keyed_df: DataFrame, num_partitions: int, *sort_cols: Column
) -> DataFrame:
    """Hash-partition by ``row_key`` and sort within partitions.

    Each partition is an unbiased sample of all roads and is recomputed identically if lost.
    """
    return keyed_df.repartition(num_partitions, "row_key").sortWithinPartitions(
        *sort_cols, "row_key"
    )


def depends_on_row_order(estimators: Iterable[Estimator]) -> bool:
    """Return whether any estimator is sensitive to row order, as MLlib's tree sampling is."""
    unwrapped = [getattr(estimator, "inner", estimator) for estimator in estimators]
    forests = [e for e in unwrapped if isinstance(e, RandomForestClassifier)]
    return not all(isinstance(forest, CompactForest) for forest in forests)


def needs_cached_rows(estimators: Iterable[Estimator]) -> bool:
    """Return whether any estimator needs cached input because it keeps no compact copy of its own."""
    final_stages = [
        e.getStages()[-1] if isinstance(e, Pipeline) else e for e in estimators
    ]
    unwrapped = [getattr(estimator, "inner", estimator) for estimator in final_stages]
    return not all(
        isinstance(e, CompactForest | OrdinalBoosting | NewtonLogistic)
        for e in unwrapped
    )


@contextmanager
def training_examples(
    rows: DataFrame,
    row_count: int,
    names: Sequence[str],
    label: Column,
    in_order: bool = True,
    key: Sequence[str] = _ROW_KEY,
    cached: bool = True,
) -> Iterator[DataFrame]:
    """Yield feature vectors and labels, persisted until the context exits if ``cached`` is true.

    Rows are repartitioned and sorted into a deterministic order only if ``in_order`` is true.
    """
    enable_checkpoints(rows.sparkSession)
    keyed_df = with_row_keys(rows, row_count, key)
    if in_order:
        # Similar rows reach the same tree nodes, so keeping them together reduces cache misses.
        vehicle_count, hour = aligned_features(rows, ["vehicle_count", "hour_of_day"])
        num_tasks = task_count(rows.sparkSession, row_count)
        keyed_df = repartition_deterministically(
            keyed_df, num_tasks, col(LABEL), floor(vehicle_count / 100), hour
        )
    columns = feature_vector(rows, names), label, "row_key"
    if not cached:
        yield keyed_df.select(
            *columns, array(aligned_features(rows, names)).alias(FEATURE_ARRAY)
        )
        return
    train_df = keyed_df.select(*columns)
    try:
        train_df.persist().count()
        yield train_df
    finally:
        train_df.unpersist()


def fit_classifiers(
    train_df: DataFrame, estimators: Mapping[Name, Estimator]
) -> dict[Name, PipelineModel]:
    """Fit the estimators concurrently to keep the cluster busy while a model selects its splits."""
    stage_lists = [
        e.getStages() if isinstance(e, Pipeline) else [e] for e in estimators.values()
    ]
    fit_fns = [partial(Pipeline(stages=stages).fit, train_df) for stages in stage_lists]
    return dict(
        zip(estimators, run_concurrently(train_df.sparkSession, *fit_fns), strict=True)
    )


def prediction_columns(probs: Column) -> list[Column]:
    """Build ``predicted_class`` and the three probability columns from a per-level array."""
    predicted_class = array_position(probs, array_max(probs)) - 1
    prob_cols = [probs[i].alias(name) for i, name in enumerate(PROBABILITY_COLUMNS)]
    return [predicted_class.cast("int").alias("predicted_class"), *prob_cols]


def _get_tree_scorer(model: Transformer) -> Callable[[Column], Column] | None:
    """Return a UDF mapping feature arrays to probabilities for a tree-only model, else ``None``."""
    classifier, *other_stages = getattr(model, "stages", [model])
    if other_stages:
        return None
    if (
        ensembles := [flat_trees(booster) for booster in get_boosters(classifier)]
    ) and all(ensembles):
        return matrix_udf(partial(boosted_chances, ensembles))
    trees = flat_trees(classifier)
    return matrix_udf(partial(forest_chances, trees)) if trees else None


def with_predictions(
    rows: DataFrame,
    model: Transformer,
    names: Sequence[str],
    indicators: SparseIndicators | None = None,
) -> DataFrame:
    """Add the :func:`prediction_columns`, matching the model's features by name."""
    row_struct = struct("*").alias("row")
    if indicators is None and (scorer := _get_tree_scorer(model)):
        scored_df = rows.select(
            row_struct, scorer(array(aligned_features(rows, names))).alias("chances")
        )
        return scored_df.select("row.*", *prediction_columns(col("chances")))
    if indicators is None:
        input_df = rows.select(row_struct, feature_vector(rows, names))
    else:
        categorical_cols = [name for name in indicators.sizes if name in rows.columns]
        projected_df = rows.select(
            row_struct, *categorical_cols, *aligned_features(rows, names)
        )
        input_df = indicators.with_vectors(projected_df, [col(name) for name in names])
    scored_df = model.transform(input_df).select(
        "row", vector_to_array("probability").alias("chances")
    )
    return scored_df.select("row.*", *prediction_columns(col("chances")))
