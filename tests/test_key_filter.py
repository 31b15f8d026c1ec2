"""Tests for using a Bloom filter to split off rows that cannot match a join key."""

import pytest

from roadflow.operators import joins


@pytest.mark.parametrize(("words", "most_joined"), [(1 << 20, 1_000), (8, 20_000)])
def test_bloom_filter_keeps_all_matches_with_bounded_false_positives(
    spark, monkeypatch, words, most_joined
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    df = spark.range(-10_000, 10_000)
    keys_df = spark.range(-10_000, 10_000, 40)
    split_dfs = joins.split_by_bloom_filter(df, keys_df, "id")
    candidate_ids, unmatched_ids = (
        split_df.toArrow()["id"].to_pylist() for split_df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-10_000, 10_000))
    assert (
        set(candidate_ids) >= set(range(-10_000, 10_000, 40))
        and len(candidate_ids) <= most_joined
    )
