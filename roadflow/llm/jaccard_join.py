"""Exact Jaccard self-join on word shingles, using T-occurrence search within neighbourhoods.

1. Deduplicate documents by shingle set.
2. Build an inverted index to get each shingle's document frequency (``holders``) and its *leader*,
   the first row that contains it.
3. Apply prefix filtering: two similar sets must share a shingle that is among the rarest of both,
   so each set joins the *neighbourhood* of every leader of its rarest shingles. Most sets have only
   unique shingles in this prefix and are pruned.
4. Group equal-sized sets that differ only in unique shingles, such as pages from one template, into
   a *family*. Members overlap equally with any other set, so only one representative is searched.
5. Split each neighbourhood into blocks of bounded size and query each for a few pivots with
   DivideSkip. Sets close to a pivot form a cluster (``circle``). Jaccard distance is a metric, so
   all sets within half the distance threshold of a pivot are linked without being compared.
6. For each pair of blocks not contained in a single cluster, index one block and query it with the
   sets of the other using DivideSkip. Sets that share several neighbourhoods are compared only in
   the first.
7. Return link counts and a spanning forest from each task, never pairs, and merge the forests.

Shingles are compared by 64-bit hash. Exact duplicates and family members need no extra search, and
a cluster's cost is linear in its size. Each neighbour outside a cluster is searched against all of
the cluster's members.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from roadflow.llm import neighbourhoods
from roadflow.llm.arrays import (
    from_list_array,
    from_byte_planes,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    duplicate_masks,
    run_offsets,
    splitmix64,
    to_list_array,
    to_planes,
)
from roadflow.llm.components import connected_components
from roadflow.llm.corpus import (
    Columns,
    flat_map,
    join_results,
    map_buckets,
    map_groups,
    numbered,
    shuffle_partitions,
    text_columns,
    unpack_with_results,
    materialize,
    write_table,
)
from roadflow.llm.divide_skip import InvertedIndex
from roadflow.llm.neighbourhoods import required_overlap, unpack_shingle_sets
from roadflow.llm.texts import NOT_SPACE, TextBatch
from roadflow.sources import scratch

# A posting packs the high 48 bits of a shingle's hash with the low 16 bits of its row id. Hash
# collisions in those bits merge shingles when building neighbourhoods, which only adds candidates.
_ROW_BITS = 16
_ROW_MASK = (1 << _ROW_BITS) - 1
_POSTINGS_PER_BUCKET = 2_000_000
# Postings per shingle that a batch sends to the primary bucket; the rest go to a salted bucket.
_MAX_PRIMARY_POSTINGS = 4

_PAIRS_PER_BATCH = 1 << 17

# Grouping key for families; ``mark`` is a hash of a set's ``shared`` shingles.
_FAMILY_KEY = ["size", "shared", "mark", "leaders"]

_POSTINGS_SCHEMA = "bucket int, base long, is_surplus boolean, postings binary"
_INVERTED_LIST_SCHEMA = "shingle long, rows array<long>, is_whole boolean"


def with_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_sets: int = 500,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    forms a single shingle. A null or blank text has no shingles and no links. Adds:

    - ``n_shingles``, and ``n_links``: the number of other linked rows, including duplicates;
    - ``component_id``: the minimum ``doc_id`` in the connected component, null only if all are null;
    - ``is_first``: true for the one row per component with the minimum ``doc_id`` (nulls last),
      with ties broken by read order.

    Other columns pass through unless a result column has the same name. ``block_sets`` only affects
    task size. Disabling ``count_links`` omits ``n_links``. The components are the same, but loosely
    connected groups are cheaper, since a cluster can then include every set linked to its pivot.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    spark = docs.sparkSession
    similarity = Fraction(min_percent) / 100
    pivot_similarity = (1 + similarity) / 2 if count_links else similarity
    summarize = partial(_summarize, width=shingle_words)
    summary = text_columns(
        spark, col("doc.text"), summarize, "digest binary, size long"
    )
    rows = materialize(numbered(docs).withColumns(summary), "documents")
    path = scratch.new_path(spark, "similarity-groups")
    with scratch.scope(spark):
        sets = materialize(_deduplicate_sets(rows), "sets")
        inverted_lists = materialize(
            _build_inverted_lists(rows, shingle_words), "inverted-lists"
        )
        candidates = materialize(
            _find_candidates(
                sets, _count_shingles_by_frequency(inverted_lists), min_percent
            ),
            "candidates",
        )
        families = materialize(
            _group_into_families(candidates, min_percent), "families"
        )
        members = materialize(
            neighbourhoods.build_memberships(families, block_sets), "members"
        )
        shingle_sets = materialize(
            _compute_member_shingles(rows, members, shingle_words), "shingle-sets"
        )
        clusters = materialize(
            neighbourhoods.cluster_by_pivot(members, shingle_sets, pivot_similarity),
            "circles",
        )
        routes = materialize(
            neighbourhoods.route_to_blocks(members, clusters, block_sets), "routes"
        )
        search_matches = _find_similar_sets(shingle_sets, routes, similarity)
        matches = materialize(
            search_matches.unionByName(neighbourhoods.count_cluster_links(clusters)),
            "links",
        )
        groups = materialize(
            _build_duplicate_groups(
                sets, _assign_components(candidates, families, matches)
            ),
            "groups",
        )
        # Use row as the join key for texts, so a large group of duplicates does not cause skew.
        grouped = write_table(rows.select("row", "digest").join(groups, "digest"), path)
    results = {
        "n_shingles": col("size"),
        "component_id": coalesce("first.doc_id", "doc.doc_id"),
        **({"n_links": zeroifnull("links")} if count_links else {}),
        "is_first": coalesce("first.row", "row") == col("row"),
    }
    return unpack_with_results(
        join_results(rows, grouped.drop("digest"), "row", "left"), results
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, represented by its minimum ``row``."""
    doc_id = col("doc.doc_id")
    return (
        rows.where(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("row"),
            count("*").alias("copies"),
            F.min(struct(doc_id.isNull().alias("no_id"), doc_id, "row")).alias("first"),
        )
    )


def _build_inverted_lists(rows: DataFrame, width: int) -> DataFrame:
    """Build inverted lists for shingles found in multiple rows; long lists come in fragments."""
    n_postings = rows.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        shuffle_partitions(rows.sparkSession), n_postings // _POSTINGS_PER_BUCKET
    )
    partition_batch = partial(_partition_postings, width=width, buckets=buckets)
    postings = flat_map(
        rows.select("row", "digest", "doc.text"), partition_batch, _POSTINGS_SCHEMA
    )
    return map_buckets(postings, _invert_postings, _INVERTED_LIST_SCHEMA)


def _count_shingles_by_frequency(inverted_lists: DataFrame) -> DataFrame:
    """Count each row's shared ``shingles`` by document frequency (``holders``) and ``leader``."""
    inverted_lists = inverted_lists.withColumns(
        {"holders": F.size("rows"), "leader": array_min("rows")}
    )
    fragments = inverted_lists.where(~col("is_whole"))
    totals = fragments.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("leader").alias("leader")
    )
    with_totals = fragments.drop("holders", "leader").join(
        materialize(totals, "long-lists"), "shingle"
    )
    return (
        inverted_lists.where("is_whole")
        .unionByName(with_totals)
        .select(explode("rows").alias("row"), "holders", "leader", "shingle")
        .groupBy("row", "holders", "leader")
        .agg(count("*").alias("shingles"), bit_xor(xxhash64("shingle")).alias("mark"))
    )


def _find_candidates(
    sets: DataFrame, shingle_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Return the sets that pass the prefix filter, with the ``leaders`` of their rarest shingles."""
    by_frequency_desc = Window.partitionBy("row").orderBy(
        desc("holders"), desc("leader")
    )
    # A shingle can be the rarest in a qualifying overlap only if enough others are at least as common.
    leader = when(100 * col("no_rarer") >= min_percent * col("size"), col("leader"))
    return (
        shingle_counts.join(sets.select("row", "size", "copies"), "row")
        .withColumn("no_rarer", F.sum("shingles").over(by_frequency_desc))
        .groupBy("row", "size", "copies")
        .agg(
            F.sum("shingles").alias("shared"),
            bit_xor("mark").alias("mark"),
            sort_array(collect_set(leader)).alias("leaders"),
        )
        .where(F.size("leaders") > 0)
    )


def _group_into_families(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Return each family's representative ``row`` and whether its sets form a clique."""
    shared, size = col("shared"), col("size")
    return (
        candidates.groupBy(_FAMILY_KEY)
        .agg(F.min("row").alias("row"), F.sum("copies").alias("copies"))
        .withColumn("is_clique", 100 * shared >= min_percent * (2 * size - shared))
    )


def _compute_member_shingles(
    rows: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Compute the packed ``shingles`` of each ``row`` that has neighbours."""

    def pack_shingles(texts: TextBatch) -> Columns:
        return {
            "shingles": [shingles.tobytes() for shingles in _shingle_sets(texts, width)]
        }

    texts = join_results(rows.select("row", "doc.text"), members, "row", "left_semi")
    packed = text_columns(
        rows.sparkSession, col("text"), pack_shingles, "shingles binary"
    )
    return texts.withColumns(packed).drop("text")


def _find_similar_sets(
    shingle_sets: DataFrame, routes: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return each matched set's ``links`` count and minimum reachable row, per block pair."""
    tiles = (
        join_results(shingle_sets, routes, "row")
        .select("*", posexplode("places").alias("earlier", "place"))
        .withColumn("other", explode(sequence(lit(0), col("place.partners") - 1)))
        .select(
            "place.leader",
            least("place.block", "other").alias("indexed"),
            greatest("place.block", "other").alias("asking"),
            F.slice("places.leader", 1, "earlier").alias("earlier_leaders"),
            *["place.block", "row", "copies", "circle", "shingles"],
        )
    )
    return map_groups(
        tiles,
        ["leader", "indexed", "asking"],
        partial(_search_blocks, similarity=similarity),
        "row long, reached long, links long",
    )


def _assign_components(
    candidates: DataFrame, families: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the component ``root`` and ``links`` count of each set that is linked to another."""
    edges = matches.where(col("reached") < col("row")).select("row", "reached")
    roots = connected_components(edges.toDF("node", "parent")).toDF("row", "root")
    external_links = matches.groupBy("row").agg(F.sum("links").alias("outward"))
    linked_families = (
        families.join(roots, "row", "left")
        .join(external_links, "row", "left")
        .where(col("is_clique") | col("outward").isNotNull())
        .select(
            *_FAMILY_KEY,
            "outward",
            coalesce("root", "row").alias("root"),
            when(col("is_clique"), col("copies")).alias("clique_rows"),
        )
    )
    link_count = zeroifnull("outward") + zeroifnull(col("clique_rows") - col("copies"))
    linked_sets = candidates.join(
        materialize(linked_families, "linked-families"), _FAMILY_KEY
    )
    return linked_sets.select("row", "root", link_count.alias("links"))


def _build_duplicate_groups(sets: DataFrame, linked_sets: DataFrame) -> DataFrame:
    """Return the ``links`` count and the component's ``first`` row for each linked ``digest``."""
    link_count = col("copies") - 1 + zeroifnull("links")
    assigned_sets = materialize(
        sets.join(linked_sets, "row", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "row").alias("root"),
            link_count.alias("links"),
        )
        .where(col("links") > 0),
        "placed-sets",
    )
    first_rows = materialize(
        assigned_sets.groupBy("root").agg(F.min("first").alias("first")), "components"
    )
    return assigned_sets.drop("first").join(first_rows, "root").drop("root")


def _shingle_sets(texts: TextBatch, width: int) -> Iterator[np.ndarray]:
    hashes, offsets = texts.lower().runs(NOT_SPACE).shingles(width)
    for start, end in pairwise(offsets):
        sorted_hashes = np.sort(hashes[start:end])
        yield sorted_hashes[run_offsets(sorted_hashes)[:-1]]


def _summarize(texts: TextBatch, width: int) -> Columns:
    sets = list(_shingle_sets(texts, width))
    return {"digest": list(map(xxh3_128_digest, sets)), "size": list(map(len, sets))}


def _partition_postings(
    batch: pa.RecordBatch, width: int, buckets: int
) -> Iterator[Columns]:
    """Range-partition postings by shingle and delta-encode them, skipping in-batch duplicates."""
    for first, last in pairwise(run_offsets(batch["row"].to_numpy() >> _ROW_BITS)):
        _, is_duplicate = duplicate_masks(
            batch["digest"][first:last].dictionary_encode().indices.to_numpy()
        )
        deduplicated = batch[first:last].filter(~is_duplicate)
        row_ids = deduplicated["row"].to_numpy()
        postings = _build_postings(TextBatch.of(deduplicated["text"]), row_ids, width)
        shingles = postings >> _ROW_BITS
        is_surplus = np.zeros(len(postings), bool)
        is_surplus[_MAX_PRIMARY_POSTINGS:] = (
            shingles[_MAX_PRIMARY_POSTINGS:] == shingles[:-_MAX_PRIMARY_POSTINGS]
        )
        primary_buckets = shingles // ((1 << 64 - _ROW_BITS) // buckets + 1)
        for surplus, salt in ((False, 0), (True, splitmix64(row_ids[:1]) % buckets)):
            selected, bucket_ids = (
                postings[is_surplus == surplus],
                primary_buckets[is_surplus == surplus],
            )
            runs = run_offsets(bucket_ids)
            deltas = [
                np.diff(selected[start:end], prepend=np.uint64(0))
                for start, end in pairwise(runs)
            ]
            yield {
                "bucket": (bucket_ids[runs[:-1]] + salt) % buckets,
                "base": np.full(len(deltas), row_ids[0] & ~_ROW_MASK),
                "is_surplus": np.full(len(deltas), surplus),
                "postings": list(map(to_planes, deltas)),
            }


def _build_postings(texts: TextBatch, row_ids: np.ndarray, width: int) -> np.ndarray:
    parts = [part.lower().runs(NOT_SPACE).shingles(width) for part in texts.slices()]
    counts = np.concatenate([np.diff(offsets) for _, offsets in parts])
    postings = np.concatenate([hashes for hashes, _ in parts]) >> _ROW_BITS << _ROW_BITS
    postings |= np.repeat((row_ids & _ROW_MASK).astype(np.uint64), counts)
    postings.sort()
    return postings[run_offsets(postings)[:-1]]


def _invert_postings(dealt: pa.Table) -> Columns:
    runs = [
        np.cumsum(from_byte_planes(blob.as_buffer(), np.uint64))
        for blob in dealt["postings"]
    ]
    postings = np.concatenate(runs)
    lengths = list(map(len, runs))
    order = np.argsort(postings)
    postings = postings[order]
    run_ids = row_indices(lengths_to_offsets(lengths))[order]
    bounds = run_offsets(postings >> _ROW_BITS)
    starts, sizes = bounds[:-1], np.diff(bounds)
    has_surplus = np.logical_or.reduceat(
        dealt["is_surplus"].to_numpy()[run_ids], starts
    )
    is_shared = has_surplus | (sizes > 1)
    keep_mask = np.repeat(is_shared, sizes)
    row_ids = dealt["base"].to_numpy()[run_ids[keep_mask]] + (
        postings[keep_mask] & _ROW_MASK
    ).astype(int)
    return {
        "shingle": postings[starts[is_shared]] >> _ROW_BITS,
        "rows": to_list_array(row_ids, lengths_to_offsets(sizes[is_shared])),
        "is_whole": (~has_surplus & (sizes < _MAX_PRIMARY_POSTINGS))[is_shared],
    }


def _search_blocks(tile: pa.Table, similarity: Fraction) -> Columns:
    row_ids, copies, blocks, clusters = (
        tile[name].to_numpy() for name in ("row", "copies", "block", "circle")
    )
    sets, sizes = unpack_shingle_sets(tile)
    indexed_block = tile["indexed"][0].as_py()
    query_block = tile["asking"][0].as_py()
    indexed = np.flatnonzero(blocks == indexed_block)
    index = InvertedIndex([sets[i] for i in indexed])
    all_queries = np.flatnonzero(blocks == query_block)
    shares_leader = _make_shared_leader_filter(
        tile["earlier_leaders"].combine_chunks(), indexed
    )
    roots = np.arange(len(row_ids))
    link_counts = np.zeros(len(row_ids), np.int64)
    for queries in np.array_split(
        all_queries, len(all_queries) * len(indexed) // _PAIRS_PER_BATCH + 1
    ):
        pair_mask = (indexed < queries[:, None]) | (indexed_block != query_block)
        pair_mask &= ~shares_leader(queries) & (
            clusters[indexed] != clusters[queries, None]
        )
        min_overlap = required_overlap(
            similarity, sizes[indexed] + sizes[queries, None]
        )
        query_idx, match_idx = index.search_all(
            [sets[i] for i in queries], min_overlap, pair_mask
        )
        query_idx = queries[query_idx]
        match_idx = indexed[match_idx]
        np.add.at(link_counts, query_idx, copies[match_idx])
        np.add.at(link_counts, match_idx, copies[query_idx])
        roots = _union_pairs(roots, query_idx, match_idx)
    min_row_ids = row_ids.copy()
    is_linked = link_counts > 0
    np.minimum.at(min_row_ids, roots, row_ids)
    return {
        "row": row_ids[is_linked],
        "reached": min_row_ids[roots[is_linked]],
        "links": link_counts[is_linked],
    }


def _make_shared_leader_filter(
    leader_lists: pa.Array, indexed: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that flags which ``indexed`` sets share a leader with each query set."""
    leaders, offsets = from_list_array(leader_lists)
    distinct, leaders = np.unique(leaders.to_numpy(), return_inverse=True)
    counts = np.diff(offsets)
    positions = row_indices(lengths_to_offsets(counts[indexed]))
    cells = leaders[concat_ranges(offsets[indexed], counts[indexed])], positions // 8
    member_bitmaps = np.zeros((len(distinct), len(indexed) // 8 + 1), np.uint8)
    np.bitwise_or.at(member_bitmaps, cells, (128 >> positions % 8).astype(np.uint8))

    def shares_leader(queries: np.ndarray) -> np.ndarray:
        n_leaders = counts[queries]
        shared = np.zeros((len(queries), member_bitmaps.shape[1]), np.uint8)
        bitmaps = member_bitmaps[leaders[concat_ranges(offsets[queries], n_leaders)]]
        shared[n_leaders > 0] = np.bitwise_or.reduceat(
            bitmaps, lengths_to_offsets(n_leaders[n_leaders > 0])[:-1]
        )
        return np.unpackbits(shared, axis=1, count=len(indexed)).view(bool)

    return shares_leader


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each (``left``, ``right``) pair in the union-find forest and return every set's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
