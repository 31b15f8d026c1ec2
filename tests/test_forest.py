"""Tests for random forest fitting: sampling and splits vs. direct calculations, and memory use."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import lit, xxhash64

from roadflow.models import forest
from roadflow.models.blocks import to_list_array
from roadflow.models.classifiers import standard_classifiers
from roadflow.models.forest import CompactForest
from roadflow.operators.splits import Split
from roadflow.plans import training


@pytest.fixture(scope="module")
def problem():
    """Generate three classes determined by two of four features, with 10% of labels randomised."""
    rng = np.random.default_rng(0)
    values = rng.integers(0, 10, (3_000, 4)) + rng.random((3_000, 4)) * [0, 0, 1, 0]
    labels = (values[:, 0] > 3) * (1 + (values[:, 1] > 6))
    return values, np.where(rng.random(3_000) < 0.1, rng.integers(0, 3, 3_000), labels)


@pytest.fixture(scope="module")
def examples(spark, problem):
    values, labels = problem
    table = pa.table(
        {
            "id": range(len(labels)),
            "values": to_list_array(values),
            "label": labels * 1.0,
        }
    )
    features = array_to_vector("values")
    row_key = xxhash64("id")
    return spark.createDataFrame(table).withColumns(
        {"features": features, "row_key": row_key}
    )


def predict_probabilities(model, df):
    return np.array(
        model.transform(df).select(vector_to_array("probability")).collect()
    )[:, 0]


def stumps(train_rows):
    return {
        "random_forest": standard_classifiers(train_rows)["random_forest"].setMaxDepth(
            1
        )
    }


def test_forest_approximates_mllib_and_is_independent_of_partitioning(examples):
    params = {"numTrees": 100, "maxDepth": 4, "minInstancesPerNode": 3, "seed": 42}
    model = CompactForest(**params).fit(examples.coalesce(1))
    with patch.object(forest, "task_count", return_value=3):
        repartitioned_model = CompactForest(**params).fit(examples.repartition(4))
    actual = predict_probabilities(model, examples)
    assert (actual == predict_probabilities(repartitioned_model, examples)).all()
    mllib_model = RandomForestClassifier(**params).fit(examples)
    assert np.abs(actual - predict_probabilities(mllib_model, examples)).mean() < 0.03
    np.testing.assert_allclose(
        model.featureImportances, mllib_model.featureImportances, atol=0.08
    )


@pytest.mark.parametrize("tree_counts", [1 << 22, 600])
def test_nodes_count_all_samples_and_choose_best_split(
    problem, monkeypatch, tree_counts
):
    monkeypatch.setattr(forest, "_TREE_COUNTS", tree_counts)
    bins = problem[0].astype(np.uint8)
    labels = problem[1].astype(np.uint8)
    keys = np.random.default_rng(1).integers(2**64, size=len(labels), dtype=np.uint64)
    blocks = [{"bins": bins, "labels": labels, "keys": keys}]
    grower = forest._TreeGrower(4, max_depth=5, min_rows=3, seed=0)
    unit_weights = np.ones(1 << 16, np.uint8)
    tree = grower.root(0)
    while len(tree.waiting):
        tree = grower.split(0, tree, grower.count(0, tree, blocks, unit_weights))

    def weighted_gini(*masks):
        class_counts = [np.bincount(labels[mask], minlength=3) for mask in masks]
        return sum(
            n.sum() - (n**2).sum() / n.sum() if n.sum() >= 3 else np.inf
            for n in class_counts
        )

    node_masks = {0: np.ones(len(labels), bool)}
    for node_id, node in enumerate(tree.nodes):
        in_node, values = node_masks[node_id], bins[:, node["feature"]]
        assert (
            node["rows"].tolist() == np.bincount(labels[in_node], minlength=3).tolist()
        )
        if node["left"]:
            splits = [
                (in_node & (values <= threshold), in_node & (values > threshold))
                for threshold in range(10)
            ]
            assert weighted_gini(*splits[node["cut"]]) == pytest.approx(
                min(weighted_gini(*s) for s in splits)
            )
            node_masks[node["left"]], node_masks[node["left"] + 1] = splits[node["cut"]]
    assert tree.nodes["depth"].max() == 5


def test_poisson_bootstrap_weights_have_unit_mean_and_variance():
    weights = forest._poisson_lookup_table()
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=1e-3)


def test_fitting_200_trees_stores_ten_bytes_per_row_without_caching_vectors(spark):
    def grow_spy(session, blocks, *args):
        stored_bytes.append(
            blocks.sum(
                lambda partition: sum(
                    a.nbytes for block in partition for a in block.values()
                )
            )
        )
        return original_grow(session, blocks, *args)

    columns = "'A' road_id", "id seq", "id % 30 load", "id % 30 div 10 congestion_level"
    matrix = spark.range(0, 900, 1, 1).selectExpr(*columns)
    stored_bytes = []
    original_grow = forest._grow
    with (
        patch.object(forest, "_grow", grow_spy),
        patch.object(
            type(matrix), "persist", side_effect=AssertionError("vectors were cached")
        ),
    ):
        fitted_models = training.fit_models(
            Split(matrix, lit(False), 900, 0), [], stumps
        )
    assert fitted_models["random_forest"].stages[-1].getNumTrees == 200
    assert stored_bytes == [900 * 10]


def test_fit_rejects_unsupported_param(examples):
    with pytest.raises(ValueError, match="impurity"):
        CompactForest(impurity="entropy").fit(examples)


def test_bitset_routing_in_deep_tree_assigns_rows_to_correct_nodes():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (5_001, 9), np.uint8)
    labels = rng.integers(0, 3, 5_001)
    block = {
        "bins": bins,
        "labels": labels.astype(np.uint8),
        "keys": labels.astype(np.uint64),
    }
    grower = forest._TreeGrower(9, max_depth=12, min_rows=3, seed=0)
    unit_weights = np.ones(1 << 16, np.uint8)
    tree = grower.root(0)
    while len(tree.waiting):
        tree = grower.split(0, tree, grower.count(0, tree, [block], unit_weights))
    rows_by_node = {0: np.arange(len(labels))}
    for node_id, node in enumerate(tree.nodes):
        rows = rows_by_node[node_id]
        assert node["rows"].tolist() == np.bincount(labels[rows], minlength=3).tolist()
        if node["left"]:
            is_above = bins[rows, node["feature"]] > node["cut"]
            rows_by_node[node["left"]], rows_by_node[node["left"] + 1] = (
                rows[~is_above],
                rows[is_above],
            )
    assert tree.nodes["depth"].max() == 12
    assert block["above"].nbytes < 4.1 * bins.nbytes


def test_gather_candidate_bins_selects_features_per_node():
    bins = np.arange(20, dtype=np.uint8)
    features = np.array([[0, 3], [4, 1]])
    actual = forest._gather_candidate_bins(
        bins, np.array([0, 5, 15]), features, np.array([1, 0, 1])
    )
    assert actual.tolist() == [[4, 5, 19], [1, 8, 16]]
    empty_indices = np.zeros(0, np.intp)
    assert forest._gather_candidate_bins(
        bins, empty_indices, features, empty_indices
    ).shape == (2, 0)


def test_pairwise_histograms_for_large_nodes_match_per_feature_histograms():
    rng = np.random.default_rng(0)
    weights = forest._poisson_lookup_table()
    bins = rng.integers(0, [1, 2, 3, 5, 9, 17, 32, 32, 32], (60_000, 9), np.uint8)
    labels = np.digitize(bins.sum(axis=1), [50, 70]).astype(np.uint8)
    keys = rng.integers(2**64, size=len(bins), dtype=np.uint64)
    blocks = [
        {"bins": bins[n::2], "labels": labels[n::2], "keys": keys[n::2]}
        for n in range(2)
    ]
    grower = forest._TreeGrower(9, max_depth=5, min_rows=3, seed=0)
    tree = grower.root(0)
    while len(tree.waiting):
        histograms = []
        for large_node_indices in np.arange(0), np.arange(0, len(tree.waiting), 2):
            with patch.object(
                forest._TreeGrower, "_large_places", return_value=large_node_indices
            ):
                histograms.append(grower.count(0, tree, blocks, weights))
        np.testing.assert_array_equal(*histograms)
        tree = grower.split(0, tree, histograms[0])
