"""Shared tree ensemble utilities for binning features and writing MLlib node tables."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roadflow.functions.levels import LEVELS
from roadflow.models.blocks import Block, to_list_array, to_matrix
from roadflow.sources.tables import create_literal_df

# Optional array copy of ``features``, which avoids building a vector only to convert it back.
FEATURE_ARRAY = "feature_array"

# As in MLlib, bin edges are computed from a sample of roughly this many rows.
_BINNING_SAMPLE_ROWS = 10_000

# Keeps a merged block under 2**18 rows, the limit of boosting's per-block counters.
_MERGED_BLOCKS = 16


def as_arrays(examples: DataFrame) -> DataFrame:
    """Select each example's feature array (``values``), ``label`` and ``row_key``."""
    has_array = FEATURE_ARRAY in examples.columns
    values = col(FEATURE_ARRAY) if has_array else vector_to_array("features")
    return examples.select(values.alias("values"), "label", "row_key")


def compute_bin_edges(df: DataFrame, row_count: int, num_bins: int) -> np.ndarray:
    """Compute the upper edges of approximately equal-frequency bins for each feature."""
    is_sampled = (
        pmod(xxhash64("row_key"), lit(max(row_count // _BINNING_SAMPLE_ROWS, 1))) == 0
    )
    sample = to_matrix(
        df.where(is_sampled).select("values").toArrow()[0].combine_chunks()
    )
    edges = np.full((sample.shape[1], num_bins - 1), np.inf)
    for feature_edges, values in zip(edges, sample.T, strict=True):
        distinct, counts = np.unique(values, return_counts=True)
        cuts = np.arange(len(distinct) - 1)
        if len(cuts) >= num_bins:
            steps = np.arange(1, num_bins)
            cuts = np.searchsorted(np.cumsum(counts), steps * len(values) / num_bins)
            # A frequent value gets one bin; the other bins it would span go to larger values.
            cuts = (
                np.maximum.accumulate(cuts - steps).clip(
                    max=len(distinct) - 1 - num_bins
                )
                + steps
            )
        feature_edges[: len(cuts)] = (distinct[cuts] + distinct[cuts + 1]) / 2
    return edges


def binned(batch: pa.RecordBatch, edges: np.ndarray) -> Block:
    values = to_matrix(batch["values"])
    labels = batch["label"].to_numpy(zero_copy_only=False)
    if not (np.isfinite(values).all() and np.isin(labels, range(len(LEVELS))).all()):
        raise ValueError(
            "features must be finite numbers, and labels the codes of levels"
        )
    bins = np.empty(values.shape, np.uint8)
    for feature, feature_edges in enumerate(edges):
        column = np.ascontiguousarray(values[:, feature])
        bins[:, feature] = (column > feature_edges[feature_edges < np.inf, None]).sum(
            axis=0, dtype=np.uint8
        )
    keys = batch["row_key"].to_numpy().astype(np.uint64)
    return {"bins": bins, "labels": labels.astype(np.uint8), "keys": keys}


def merged(blocks: Iterator[Block]) -> Iterator[Block]:
    """Concatenate blocks into larger ones to amortise per-call overhead."""
    while group := list(islice(blocks, _MERGED_BLOCKS)):
        yield {
            name: np.concatenate([block[name] for block in group]) for name in group[0]
        }


def build_node_table(
    tree_id: int,
    nodes: np.ndarray,
    edges: np.ndarray,
    *,
    prediction: np.ndarray,
    impurity: np.ndarray,
    statistics: np.ndarray,
    sizes: np.ndarray,
    gain: np.ndarray,
) -> pa.Table:
    """Convert a tree's nodes (``left``, ``feature``, ``cut``) to an MLlib node table."""
    left, is_split = nodes["left"], nodes["left"] > 0
    thresholds = edges[nodes["feature"], nodes["cut"]][is_split]
    offsets = np.concatenate([[0], np.cumsum(is_split)]).astype(np.int32)
    split = {
        "featureIndex": np.where(is_split, nodes["feature"], -1),
        "leftCategoriesOrThreshold": pa.ListArray.from_arrays(offsets, thresholds),
        "numCategories": np.full(len(nodes), -1, np.int32),
    }
    data = {
        "id": np.arange(len(nodes), dtype=np.int32),
        "prediction": prediction.astype(np.float64),
        "impurity": impurity,
        "impurityStats": to_list_array(statistics),
        "rawCount": sizes.astype(np.int64),
        "gain": np.where(is_split, gain, -1),
        "leftChild": np.where(is_split, left, -1),
        "rightChild": np.where(is_split, left + 1, -1),
        "split": pa.record_batch(split).to_struct_array(),
    }
    tree_ids = np.full(len(nodes), tree_id, np.int32)
    return pa.table(
        {"treeID": tree_ids, "nodeData": pa.record_batch(data).to_struct_array()}
    )


def write_trees(
    spark: SparkSession,
    folder: str,
    header: str,
    weights: Sequence[float],
    nodes: list[pa.Table],
) -> None:
    """Write an ensemble's metadata and node tables, using ``header`` as every tree's metadata."""
    rows = [(tree_id, header, weight) for tree_id, weight in enumerate(weights)]
    metadata_df = create_literal_df(
        spark, rows, "treeID int, metadata string, weights double"
    )
    metadata_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    spark.createDataFrame(pa.concat_tables(nodes).combine_chunks()).write.parquet(
        f"{folder}/data"
    )
