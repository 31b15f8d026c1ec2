"""Test fill-in-the-middle examples against a reference that splits each full text by regex."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from roadflow.llm import queries
from roadflow.llm.chunk_memo import ChunkCache, TextUnits
from roadflow.llm.infilling import Sentinels, restored_text, with_infilling
from roadflow.llm.texts import TextBatch
from tests.compare import assert_rows, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    enumerate_docs,
    prose,
    write_documents,
)

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    "has <P> inside",
    "<S>",
    "ends in <M>",
    "< <P <S M> > <",
    " ",
    "a ",
    " é\xa0语 \x1c😀\n",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_row(doc_id, text):
    text = text or ""
    seed_hash = digest(f"42:{'' if doc_id is None else doc_id}")
    units = UNIT_PATTERN.findall(text)
    draws = [int(seed_hash[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, digest(text), digest(text)
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < 80 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    output = f"{context}<M>{middle}"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        digest(output),
        digest(text),
    )


def make_units(texts, cache):
    return TextUnits(TextBatch.of(pa.array(texts, pa.string())), cache)


def test_query_matches_brute_force(spark, tmp_path, sample_docs):
    docs = [
        *sample_docs,
        *EDGE_CASE_DOCS,
        *enumerate_docs(EDGE_CASE_TEXTS * 20 + [prose("long", 70_000)] * 6),
    ]
    result_df = queries.infilling_round_trip(
        spark, write_documents(spark, tmp_path, docs)
    )
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,"
        "output_sha256:string,restored_sha256:string>"
    )
    expected = [expected_row(*doc) for doc in docs]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_rows(result_df, expected)


@given(
    st.lists(st.text("ab é语😀\n\t", max_size=12), max_size=90), st.integers(0, 3_000)
)
@settings(deadline=None)
def test_unit_boundaries_are_unaffected_by_cache_eviction(fragments, generation_bytes):
    text = prose(len(fragments), 30).join(["", *fragments[:2]]) + "".join(fragments)
    cache = ChunkCache(generation_bytes)
    units = UNIT_PATTERN.findall(text)
    for _ in range(3):
        result = make_units([text] * (len(units) + 1), cache)
        assert set(result.counts) == {len(units)}
        prefix_lengths = result.chars_in_first(np.arange(len(units) + 1))
        assert prefix_lengths.tolist() == np.cumsum([0, *map(len, units)]).tolist()


def test_shared_passage_is_summarized_once_regardless_of_offset():
    passage = prose("shared", 5_000)
    cache = ChunkCache()
    for seed in range(20):
        make_units([f"{prose(seed, seed)} {passage} {seed}"], cache)
    assert cache.summarized_bytes < 2 * len(passage.encode())


def test_cache_retains_hot_chunks_and_evicts_cold_chunks():
    hot_text = prose("common", 300)
    cold_text = prose("rare", 300)
    cache = ChunkCache(20_000)

    def measure_miss_bytes(text):
        before = cache.summarized_bytes
        make_units([text], cache)
        return cache.summarized_bytes - before

    assert measure_miss_bytes(cold_text) and measure_miss_bytes(hot_text)
    for seed in range(30):
        assert measure_miss_bytes(prose(seed, 300)) and not measure_miss_bytes(hot_text)
    assert measure_miss_bytes(cold_text)


def test_custom_rates_and_sentinels_round_trip(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs_df = documents(
        spark,
        enumerate_docs([f"<P> <|fim_ {prose(seed, 20)} |>" for seed in range(30)]),
    )
    result_df = with_infilling(
        docs_df, 7, infill_percent=100, suffix_first_percent=0, sentinels=sentinels
    )
    is_restored = restored_text(col("output"), col("form"), sentinels) == col("text")
    assert_rows(result_df.select("form", is_restored).distinct(), [("psm", True)])


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("aa", "b", "c"), ("ab", "bc", "d"), "ab "]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="two ways"):
        Sentinels(*[sentinel.strip() for sentinel in marks])


def test_handles_column_name_collisions_in_one_pass_without_shuffle(spark):
    extra_columns = {
        name: lit("mine") for name in ("doc", "cuts", "digest", "a.b", "FORM", "n")
    }
    result_df = with_infilling(
        documents(spark, [(1, "two words")]).withColumns(extra_columns),
        infill_percent=0,
    )
    assert_rows(
        result_df,
        [(1, "two words", *["mine"] * 4, 2, "plain", None, None, "two words")],
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1


def test_handles_empty_table(spark, tmp_path):
    assert_rows(
        queries.infilling_round_trip(spark, write_documents(spark, tmp_path, [])), []
    )
