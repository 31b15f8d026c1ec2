"""Ordinal gradient-boosted trees for the three levels, built from MLlib's binary GBT model.

The levels are ordered, so they decompose into two binary targets: above Low and above Medium. One
ensemble is fitted per target on all training rows, and each level's probability is the difference
between adjacent cumulative probabilities (Frank and Hall, 2001).
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from roadflow.functions.levels import LEVELS
from roadflow.models.blocks import ArrayBlocks, round_to_full_waves, task_count
from roadflow.models.boosted_trees import (
    BoostingRound,
    BoostingSettings,
    boost,
    joined,
    build_layout,
)
from roadflow.models.saved_form import build_metadata, model_folder
from roadflow.models.tree_scoring import FlatTree, cache_flat_trees, sum_leaf_scores
from roadflow.models.trees import (
    compute_bin_edges,
    binned,
    build_node_table,
    write_trees,
)
from roadflow.session import run_concurrently

_ANSWERS = [f"above_{level.lower()}" for level in LEVELS[:-1]]

_SETTINGS = {
    "maxIter",
    "stepSize",
    "maxDepth",
    "minInstancesPerNode",
    "maxBins",
    "subsamplingRate",
    "featureSubsetStrategy",
    "seed",
}


class LevelProbabilities(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Combines the boosters' outputs into ``probability``, a vector with one entry per level."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # The boosters are fitted independently, so enforce P(above Medium) <= P(above Low).
        cumulative_probs = accumulate(
            [vector_to_array(name)[1] for name in _ANSWERS], least
        )
        bounds = pairwise([lit(1.0), *cumulative_probs, lit(0.0)])
        probs = array([upper - lower for upper, lower in bounds])
        return dataset.withColumn("probability", array_to_vector(probs)).drop(*_ANSWERS)


def boosted_chances(
    ensembles: Sequence[Sequence[FlatTree]], values: np.ndarray
) -> np.ndarray:
    """Compute level probabilities in NumPy, matching the boosters and :class:`LevelProbabilities`."""
    margins = np.hstack([sum_leaf_scores(trees, values) for trees in ensembles])
    cumulative_probs = np.minimum.accumulate(1 / (1 + np.exp(-2 * margins)), axis=1)
    bounds = np.pad(cumulative_probs, [(0, 0), (1, 1)], constant_values=(1, 0))
    return bounds[:, :-1] - bounds[:, 1:]


class OrdinalBoosting(Estimator):
    """Fits one ensemble per binary target on ``features`` and ``label``, using ``booster``'s params.

    Rows are sampled by ``row_key``, a hash of the row ID, or by position if that column is missing.
    """

    def __init__(self, booster: GBTClassifier) -> None:
        super().__init__()
        self.booster = booster

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        booster = self.booster
        spark = dataset.sparkSession
        row_count = dataset.count()
        if (
            unsupported := {
                param.name for param in booster.params if booster.isSet(param)
            }
            - _SETTINGS
        ):
            raise ValueError(f"use GBTClassifier to set {sorted(unsupported)}")
        if booster.getMaxBins() > 256:
            raise ValueError("a feature can have at most 256 bins")
        if row_count == 0:
            raise ValueError("there are no training rows")
        if "row_key" not in dataset.columns:
            dataset = dataset.withColumn(
                "row_key", xxhash64(monotonically_increasing_id())
            )
        train_df = dataset.select(
            vector_to_array("features").alias("values"), "label", "row_key"
        )
        edges = compute_bin_edges(train_df, row_count, booster.getMaxBins())
        settings = BoostingSettings(
            rounds=booster.getMaxIter(),
            step=booster.getStepSize(),
            max_depth=booster.getMaxDepth(),
            min_rows=booster.getMinInstancesPerNode(),
            row_share=booster.getSubsamplingRate(),
            tried_features=_feature_subset_size(
                booster.getFeatureSubsetStrategy().lower(), len(edges)
            ),
            seed=booster.getSeed() % 2**64,
        )
        layout = build_layout(edges)
        num_tasks = task_count(spark, row_count, 100_000)
        to_block = partial(binned, edges=edges)
        bundle_features = partial(joined, layout=layout)
        with ArrayBlocks(
            train_df,
            to_block,
            round_to_full_waves(spark, num_tasks),
            arrange=bundle_features,
        ) as blocks:
            rounds = boost(blocks, layout, settings)
        loaders = [
            partial(self._as_model, spark, rounds, edges, i)
            for i in range(len(_ANSWERS))
        ]
        return PipelineModel([*run_concurrently(spark, *loaders), LevelProbabilities()])

    def _as_model(
        self,
        spark: SparkSession,
        rounds: list[BoostingRound],
        edges: np.ndarray,
        question: int,
    ) -> GBTClassificationModel:
        uid = self.booster.uid
        impurity = {"impurity": "variance"}
        params = {
            name: self.booster.getOrDefault(name) for name in _SETTINGS
        } | impurity
        sizes = {"numFeatures": len(edges), "numTrees": len(rounds)}
        ensemble_metadata = build_metadata(
            "classification.GBTClassificationModel", uid, params, **sizes
        )
        tree_metadata = build_metadata(
            "regression.DecisionTreeRegressionModel", uid, impurity
        )
        node_tables = [
            _node_table(i, trees[question], edges)
            for i, (_, trees) in enumerate(rounds)
        ]
        with model_folder(spark, ensemble_metadata) as model_dir:
            write_trees(
                spark,
                model_dir,
                tree_metadata,
                [weight for weight, _ in rounds],
                node_tables,
            )
            model = GBTClassificationModel.load(model_dir).setProbabilityCol(
                _ANSWERS[question]
            )
        cache_flat_trees(model, pa.concat_tables(node_tables))
        return model.setRawPredictionCol("").setPredictionCol("")


def _feature_subset_size(strategy: str, width: int) -> int:
    """Return the number of candidate features per node for MLlib's ``featureSubsetStrategy``."""
    subset_sizes = {"all": width, "auto": width, "onethird": width / 3}
    subset_sizes |= {"sqrt": math.sqrt(width), "log2": max(math.log2(width), 1)}
    if strategy in subset_sizes:
        return math.ceil(subset_sizes[strategy])
    return int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * width)


def _node_table(tree_id: int, nodes: np.ndarray, edges: np.ndarray) -> pa.Table:
    """Convert a tree to MLlib's saved node format.

    Node variance is NaN because sums of squares are not tracked; the gains do not need them.
    """
    left = nodes["left"]
    sizes = nodes["rows"]
    means = nodes["mean"]
    explained = sizes * means**2
    nans = np.full(len(nodes), np.nan)
    gain = (explained[left] + explained[left + (left > 0)] - explained) / np.maximum(
        sizes, 1
    )
    return build_node_table(
        tree_id,
        nodes,
        edges,
        prediction=means,
        impurity=nans,
        statistics=np.column_stack([sizes, sizes * means, nans]),
        sizes=sizes,
        gain=np.maximum(gain, 0),
    )


def get_boosters(classifier: Transformer) -> list[GBTClassificationModel]:
    """Return the ensembles of an :class:`OrdinalBoosting` model, or ``[]`` for other classifiers."""
    return classifier.stages[:-1] if isinstance(classifier, PipelineModel) else []
