"""Candidate pruning and block assignment for the set similarity join.

Comparing all pairs of blocks in a large group of near-duplicates has quadratic time and shuffle
cost. To avoid this, the sets are first compared with a few *pivots*. Sets similar to the same pivot
form a *cluster* (the ``circle`` column), whose members are known to belong to the same group and
are never compared with each other. All other candidate pairs are still searched.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from roadflow.llm.corpus import Columns, join_results, map_groups, materialize
from roadflow.llm.divide_skip import InvertedIndex

_BLOCK_SHINGLES = 500_000

# Sample several pivots, since one may be an outlier that shares only a passage with the group.
_PIVOTS = 8


def required_overlap(similarity: Fraction, total_sizes: np.ndarray) -> np.ndarray:
    """Return the minimum overlap to reach Jaccard ``similarity``, given each pair's total size."""
    return -(
        -similarity.numerator
        * total_sizes
        // (similarity.numerator + similarity.denominator)
    )


def unpack_shingle_sets(tile: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode the binary ``shingles`` column and return the sets and their sizes."""
    sets = [np.frombuffer(blob, np.uint64) for blob in tile["shingles"].to_pylist()]
    return sets, np.array(list(map(len, sets)))


def build_memberships(sets: DataFrame, sets_per_block: int) -> DataFrame:
    """Return one row per (set, leader) pair, excluding single-member neighbourhoods."""
    members = sets.select(explode("leaders").alias("leader"), "row", "size", "copies")
    pivot_samples = [
        min_by("row", xxhash64("row", lit(seed))) for seed in range(_PIVOTS)
    ]
    stats = members.groupBy("leader").agg(
        count("*").alias("members"),
        _blocks(count("*"), F.sum("size"), sets_per_block).alias("blocks"),
        array_distinct(array(pivot_samples)).alias("pivots"),
    )
    return members.join(
        materialize(stats.where(col("members") > 1), "neighbourhoods"), "leader"
    )


def cluster_by_pivot(
    members: DataFrame, shingled: DataFrame, closeness: Fraction
) -> DataFrame:
    """Assign a cluster (``circle``) to each set with at least ``closeness`` similarity to a pivot.

    Each set is compared with the pivots of its largest neighbourhood and assigned to the matching
    pivot with the most matches. Single-block neighbourhoods are skipped, since their sets are
    shuffled only once anyway.
    """
    largest = F.max(struct("members", "leader", "blocks", "pivots")).alias("home")
    assignments = members.where(col("blocks") > 1).groupBy("row", "copies").agg(largest)
    block = pmod(xxhash64("row"), "home.blocks").alias("block")
    indexed = assignments.select("home.leader", block, "home.pivots", "row", "copies")
    probes = indexed.select(
        "leader", "block", explode("pivots").alias("row")
    ).distinct()
    tiles = indexed.drop("pivots").unionByName(probes, allowMissingColumns=True)
    search = partial(_find_sets_near_pivots, closeness=closeness)
    schema = "row long, copies long, pivot long"
    results = map_groups(
        join_results(shingled, tiles, "row"), ["leader", "block"], search, schema
    )
    matches = materialize(results, "close-to-pivots")
    return (
        matches.join(materialize(matches.groupBy("pivot").count(), "pivots"), "pivot")
        .groupBy("row", "copies")
        .agg(F.max(struct("count", "pivot"))["pivot"].alias("circle"))
    )


def count_cluster_links(clusters: DataFrame) -> DataFrame:
    """Return each set's minimum cluster row id (``reached``) and other-row count (``links``)."""
    totals = clusters.groupBy("circle").agg(
        F.min("row").alias("reached"), F.sum("copies").alias("rows")
    )
    return (
        clusters.join(materialize(totals, "circle-sizes"), "circle")
        .select("row", "reached", (col("rows") - col("copies")).alias("links"))
        .where(col("links") > 0)
    )


def route_to_blocks(
    members: DataFrame, clusters: DataFrame, sets_per_block: int
) -> DataFrame:
    """Return the cluster (``circle``) and block assignments (``places``) of each set to search.

    Each assignment holds the neighbourhood's ``leader``, the set's ``block`` in it, and
    ``partners``, the number of leading blocks to compare against. A neighbourhood's largest cluster
    occupies the trailing (inner) blocks, which are not compared with each other. Each unclustered
    set gets a unique negative cluster id.
    """
    members = members.select("leader", "row", "size", "copies")
    members = members.join(clusters.select("row", "circle"), "row", "left")
    cluster = when(col("circle").isNotNull(), struct("sets", "size", "circle"))
    inner_sets = zeroifnull("largest.sets")
    inner_size = zeroifnull("largest.size")
    outer_sets = col("sets") - inner_sets
    outer_size = col("size") - inner_size
    layouts = (
        members.groupBy("leader", "circle")
        .agg(count("*").alias("sets"), F.sum("size").alias("size"))
        .groupBy("leader")
        .agg(
            F.max(cluster).alias("largest"),
            *[F.sum(c).alias(c) for c in ("sets", "size")],
        )
        .where(outer_sets > 0)
        .select(
            "leader",
            col("largest.circle").alias("inner_circle"),
            _blocks(inner_sets, inner_size, sets_per_block).alias("inner"),
            _blocks(outer_sets, outer_size, sets_per_block).alias("outer"),
        )
    )
    is_inner = col("circle") == col("inner_circle")
    n_inner, n_outer = col("inner"), col("outer")
    offset = when(is_inner, n_outer).otherwise(0)
    n_blocks = when(is_inner, n_inner).otherwise(n_outer)
    assignment = struct(
        "leader",
        (offset + pmod(xxhash64("row"), n_blocks)).alias("block"),
        when(is_inner, n_outer).otherwise(n_outer + n_inner).alias("partners"),
    )
    return (
        members.join(materialize(layouts, "block-layouts"), "leader")
        .withColumns(
            {"place": assignment, "circle": coalesce("circle", -1 - col("row"))}
        )
        .groupBy("row", "copies", "circle")
        .agg(sort_array(collect_list("place")).alias("places"))
    )


def _blocks(n_sets: Column, n_shingles: Column, sets_per_block: int) -> Column:
    return least(
        n_sets, ceil(greatest(n_sets / sets_per_block, n_shingles / _BLOCK_SHINGLES))
    )


def _find_sets_near_pivots(tile: pa.Table, closeness: Fraction) -> Columns:
    """Build a block's inverted index and probe it with the pivots (rows with null ``copies``)."""
    sets, sizes = unpack_shingle_sets(tile)
    is_pivot = tile["copies"].is_null().to_numpy()
    indexed = np.flatnonzero(~is_pivot)
    pivots = np.flatnonzero(is_pivot)
    index = InvertedIndex([sets[i] for i in indexed])
    candidate_mask = np.ones(len(indexed), bool)
    hits = [
        index.search(
            sets[i],
            required_overlap(closeness, sizes[indexed] + sizes[i]),
            candidate_mask,
        )
        for i in pivots
    ]
    match_indices = indexed[np.concatenate(hits)]
    row_ids = tile["row"].to_numpy()
    return {
        "row": row_ids[match_indices],
        "copies": tile["copies"].take(match_indices).combine_chunks(),
        "pivot": np.repeat(row_ids[pivots], list(map(len, hits))),
    }
